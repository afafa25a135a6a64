"""Connected components of a graph too large for one machine, by randomised contraction.

In each round every node moves to the neighbour (or itself) with the smallest
hash.  Edges between the new places form the next, smaller graph.  A new hash
each round keeps long chains from shrinking slowly, so the number of rounds
grows with the logarithm of the graph.  Once the graph is down to a fixed small
size, one task joins what is left.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.session import reliable_checkpoint

#: A graph of at most so many edges is finished in one task (about 100 MB there).
LAST_EDGES = 500_000


def _join_up(batches):
    """(node, root) for every node of the edges read, by union-find."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(list(root), pa.int64()), pa.array([find(x) for x in root], pa.int64())],
                                     ["from", "to"])


def _ordered(links: DataFrame, a: str, b: str) -> DataFrame:
    return reliable_checkpoint(links.where(F.col(a) != F.col(b)).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def components(edges: DataFrame, last_edges: int = LAST_EDGES) -> DataFrame:
    """(``node``, ``depth``, ``place``) for every node of ``edges`` (long ``a``, ``b``) that has a neighbour.

    Two nodes are connected exactly if ``depth`` and ``place`` are equal.
    """
    links = _ordered(edges, "a", "b")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().select(
        "node", F.lit(0).alias("depth"), F.col("node").alias("place"))
    depth, left = 0, links.count()
    while left:
        depth += 1
        if left <= last_edges:
            moves, left = links.repartition(1).mapInArrow(_join_up, "from long, to long"), 0
        else:
            hashed = F.xxhash64(F.lit(depth), F.col("b"))  # of one long: a bijection, so places never clash
            both = links.union(links.select("b", "a"))
            moves = reliable_checkpoint(both.groupBy(F.col("a").alias("from")).agg(F.min(hashed).alias("to")).select(
                "from", F.least("to", F.xxhash64(F.lit(depth), F.col("from"))).alias("to")))
            links = _ordered(links.join(moves.toDF("a", "new_a"), "a").join(moves.toDF("b", "new_b"), "b"), "new_a", "new_b")
            left = links.count()
        # A node without edges in this round has reached its component's place.
        nodes = nodes.join(moves, (F.col("place") == F.col("from")) & (F.col("depth") == depth - 1), "left").select(
            "node", F.when(F.col("to").isNull(), F.col("depth")).otherwise(F.lit(depth)).alias("depth"),
            F.coalesce("to", "place").alias("place"))
    return nodes
