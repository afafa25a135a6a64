"""A Merkle manifest: digests that prove which rows a data set holds, down to each single row.

Every row is a leaf.  The leaves of a group (say, a source) are hashed in runs
of three, the results again, and so on to the group's subroot; the subroots are
hashed likewise to one root.  A row's proof is the list of its siblings on the
way up: with them the root can be recomputed from the row alone.

The tree is cut into superblocks of ``ARITY ** BLOCK_LEVELS`` neighbouring nodes.
On the way up each superblock is reduced to one node, and those nodes form the
next, smaller level.  On the way down each superblock is cogrouped with the one
row of outer siblings that all of its nodes share; its task reduces the local
levels once more, joins both parts of every proof and folds them.  No task
holds more than one superblock, however large a group is.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.session import reliable_checkpoint

ARITY = 3
BLOCK_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "before array<string>, after array<string>, subroot string, root string"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over the values, each as ``length:text``, or ``-`` where null, so that no two rows are written alike."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
               for v in values]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def _hash(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def height(nodes: int) -> int:
    """How many levels lie between so many nodes and their root."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def _layers(digests: list[str], levels: int) -> list[list[str]]:
    layers = [digests]
    for _ in range(levels):
        last = layers[-1]
        layers.append([_hash("".join(last[i:i + ARITY])) for i in range(0, len(last), ARITY)])
    return layers


def _siblings(layers: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """For every level the digests before and after the node at ``place`` or the one above it in the same run."""
    before, after = [], []
    for layer in layers[:-1]:
        start = place - place % ARITY
        before.append("".join(layer[start:place]))
        after.append("".join(layer[place + 1:start + ARITY]))
        place //= ARITY
    return before, after


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, the number of rows before it in its ``tree``, and ``n``, the tree's rows.

    Rows are spread by ranges of (tree, ``order``), so a large tree takes many
    tasks.  Only one row per tree and partition is needed to continue the count.
    """
    by = ["tree", *order]
    parts = reliable_checkpoint(rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first")).select(
        "tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("n"))
    return parts.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of every superblock level, from ``leaves`` up to one root per tree."""
    width = ARITY**BLOCK_LEVELS

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        n = int(rows["n"].iloc[0])
        digests = rows.sort_values("place")["digest"].tolist()
        root = _layers(digests, min(BLOCK_LEVELS, height(n)))[-1][0]
        return pd.DataFrame({"tree": [key[0]], "n": [-(-n // width)], "place": [key[1]], "digest": [root]})

    levels, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        blocks = levels[-1].select("tree", "n", "place", "digest", _block()).groupBy("tree", "block")
        levels.append(reliable_checkpoint(blocks.applyInPandas(reduce, "tree string, n long, place long, digest string")))
        most = -(-most // width)
    return levels


def _block() -> Column:
    return F.expr(f"place div {ARITY**BLOCK_LEVELS}").alias("block")


def _descend(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """``finish(rows, before, after, above)`` for every superblock of ``nodes``.

    ``before`` and ``after`` hold each row's siblings on its whole way to the root; ``above`` is the superblock's
    one row of ``outer``, which has the siblings from the superblock's own root on.
    """

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("place", ignore_index=True), above.iloc[0]
        layers = _layers(rows["digest"].tolist(), min(BLOCK_LEVELS, height(int(rows["n"].iloc[0]))))
        paths = [_siblings(layers, i) for i in range(len(rows))]
        return finish(rows, [b + list(above["before"]) for b, _ in paths], [a + list(above["after"]) for _, a in paths],
                      above)

    renamed = outer.withColumnsRenamed({"tree": "outer_tree", "block": "outer_block"})
    return nodes.withColumn("block", _block()).groupBy("tree", "block").cogroup(
        renamed.groupBy("outer_tree", "outer_block")).applyInPandas(join, schema)


def _next_outer(rows: pd.DataFrame, before: list, after: list, above: pd.Series) -> pd.DataFrame:
    """Each node as the root of a superblock one level down."""
    return pd.DataFrame({"tree": rows["tree"], "block": rows["place"], "before": before, "after": after,
                         "subroot": above["subroot"], "root": above["root"]})


def _next_tree(rows: pd.DataFrame, before: list, after: list, above: pd.Series) -> pd.DataFrame:
    """Each leaf of the upper tree as the subroot of a group's tree."""
    return pd.DataFrame({"tree": rows["group"], "block": 0, "before": before, "after": after,
                         "subroot": rows["digest"], "root": above["root"]})


def _fold(rows: pd.DataFrame, before: list, after: list, above: pd.Series) -> pd.DataFrame:
    """Each row's proof, and the root that it gives for the row as found now."""
    folded = []
    for node, left, right in zip(rows["found"], before, after):
        for b, a in zip(left, right):
            node = _hash(b + node + a)
        folded.append(node)
    return pd.DataFrame({
        "row_id": rows["row_id"], "leaf": rows["digest"], "subroot": above["subroot"], "root": above["root"],
        "proof_sha256": [_hash("".join(b + a for b, a in zip(left, right))) for left, right in zip(before, after)],
        "folded_root": folded, "verified": [f == above["root"] for f in folded]})


def _way_down(levels: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The outer siblings for the lowest of ``levels``, from those of the highest."""
    for nodes in reversed(levels[1:-1]):
        outer = reliable_checkpoint(_descend(nodes, outer, _next_outer, f"tree string, block long, {_PATH}"))
    return outer


def verify_rows(documents: DataFrame, *, now: dict[str, Column] | None = None, fields: tuple[str, ...] = FIELDS,
                group: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Every row's proof, and whether the row as found now still leads to the root.

    ``now`` gives the present values of fields that may have changed since the
    manifest was made, as columns over ``documents``.  Columns returned:
    ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a digest of the
    siblings on the way up), ``folded_root`` and ``verified``.

    Leaves ascend by ``doc_id`` in each group (null first, then by their digest),
    groups by name in byte order, rows without a group first.  Repeated rows are
    leaves of their own.  Nulls differ from empty texts.  An empty table has no
    root and gives no rows.
    """
    leaf = row_digest([F.col(f) for f in fields])
    found = row_digest([(now or {}).get(f, F.col(f)) for f in fields])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    levels = _grow(_placed(documents.select(
        tree, F.col(doc_id).alias("row_id"), leaf.alias("digest"), found.alias("found")), ["row_id", "digest"]))
    tops = _grow(_placed(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]))
    none = F.array().cast("array<string>")
    root = tops[-1].select("tree", F.lit(0).cast("long").alias("block"), none.alias("before"), none.alias("after"),
                           F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    outer = _descend(tops[0], _way_down(tops, root), _next_tree, f"tree string, block long, {_PATH}")
    kind = documents.schema[doc_id].dataType.simpleString()
    return _descend(levels[0], _way_down(levels, reliable_checkpoint(outer)), _fold,
                    f"row_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                    "verified boolean").withColumnRenamed("row_id", "doc_id")
