"""Near-duplicates by SimHash fingerprints, found with a generalised pigeonhole search.

Two fingerprints within ``d`` bits of each other cannot differ much in every
part of their bits: if the bits are cut into parts with thresholds ``t_i`` whose
sum of ``t_i + 1`` is ``d + 1``, some part differs in at most ``t_i`` bits.  The
parts hold correlated bits together, and a dynamic program gives each part the
threshold that leaves the fewest expected candidates.  Fingerprints that agree
in a part closely enough meet in a bucket and are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.llm.batches import annotate, free_name
from wattflow.llm.components import components
from wattflow.session import reliable_checkpoint

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Larger buckets are not compared pair by pair (see ``_links``).
PAIRWISE = 4096
#: Cost of comparing two fingerprints, in units of writing one bucket row.
COMPARE_COST = 0.02
_CHUNK = 1 << 16


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Bit j is set where over half of the shingle hashes have it; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    count = max(1, len(words) - size + 1)
    ends = starts[min(size, len(words)):]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, count, _CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[s:e - 1], HASH_SEED)
                  for s, e in zip(starts[k:min(k + _CHUNK, count)], ends[k:])]
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def add_fingerprint(documents: DataFrame, into: str, *, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with a struct column ``into`` whose ``bits`` is the fingerprint as a signed long."""
    return annotate(documents, text, into, [("bits", pa.int64())],
                    lambda: lambda texts: {"bits": [fingerprint(t, size) for t in texts]})


def _bit_pairs(fingerprints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits i and j set, for all i and j."""

    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8)
            bits = np.unpackbits(values, bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
        at = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel().astype(np.int64))], ["at", "n"])

    out = np.zeros(BITS * BITS)
    for r in fingerprints.select("bits").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        out[r[0]] = r[1]
    return out.reshape(BITS, BITS)


def _correlated_order(together: np.ndarray, n: int) -> list[int]:
    """All bits in an order that puts each next to the one it varies with most."""
    share = np.diag(together) / n
    spread = np.sqrt(share * (1 - share)) + 1e-9
    correlation = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    order = [0]
    while len(order) < BITS:
        left = [b for b in range(BITS) if b not in order]
        order.append(max(left, key=lambda b: correlation[order[-1], b]))
    return order


def _within(differs: np.ndarray, most: int) -> list[float]:
    """Probability that at most 0, 1, .. ``most`` of the bits differ, given each bit's own probability."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for q in differs:
        exactly = exactly * (1 - q) + np.concatenate([[0], exactly[:-1]]) * q
    return list(np.cumsum(exactly))


def plan_parts(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """The parts of the bits to search by, each with its threshold, at the least expected cost.

    For every number of parts, ``best[s]`` is the cheapest choice so far whose
    ``threshold + 1`` add up to ``s``; a part may also be left out.
    """
    share = np.diag(together) / n
    order, differs = _correlated_order(together, n), 2 * share * (1 - share)
    plans = []
    for parts in range(1, distance + 2):
        best: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in np.array_split(order, parts):
            chance = _within(differs[bits], distance)
            step = dict(best)
            for used, (cost, chosen) in best.items():
                for threshold in range(distance + 1 - used):
                    rows = n * len(_flips([int(b) for b in bits], threshold))
                    total = cost + rows + COMPARE_COST * n * n / 2 * chance[threshold]
                    if total < step.get(used + threshold + 1, (np.inf,))[0]:
                        step[used + threshold + 1] = (total, [*chosen, ([int(b) for b in bits], threshold)])
            best = step
        plans.append(best[distance + 1])
    return min(plans, key=lambda p: p[0])[1]


def _flips(bits: list[int], threshold: int) -> list[int]:
    """Bit masks such that two values within ``threshold`` bits share a value after one mask each."""
    masks = [0]
    for _ in range(-(-threshold // 2)):
        masks = sorted({m ^ (1 << b) for m in masks for b in bits} | set(masks))
    return masks


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _links(distance: int):
    """Links within the buckets of a partition sorted by bucket.

    Small buckets are compared pair by pair.  In a larger one each fingerprint
    is linked to the values at most half the distance away instead: two
    fingerprints within the distance share such a value, and two that share one
    are within it.  So no bucket is held in memory or costs its square.
    """
    near = np.array([_signed(m) for m in _flips(list(range(BITS)), distance)], np.int64)

    def spread(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(bits, len(near)), (bits[:, None] ^ near).ravel()

    def compare(part: np.ndarray, key: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1])])
        size = np.diff(np.r_[first, len(key)])
        place, sizes = np.arange(len(key)) - np.repeat(first, size), np.repeat(size, size)
        for k in np.flatnonzero(size > PAIRWISE):
            for s in range(first[k], first[k] + size[k], 1000):
                yield spread(bits[s:min(s + 1000, first[k] + size[k])])
        left = np.flatnonzero((sizes > 1) & (sizes <= PAIRWISE))
        for shift in range(1, PAIRWISE):
            left = left[place[left] + shift < sizes[left]]
            if not len(left):
                break
            a, b = bits[left], bits[left + shift]
            close = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
            yield a[close], b[close]

    def link(batches):
        held, crowded = [np.empty(0, np.int64)] * 3, None
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            if crowded is not None:  # the bucket that filled the last batch goes on
                more = int(((rows[0] == crowded[0]) & (rows[1] == crowded[1])).sum())
                for s in range(0, more, 1000):
                    yield _pairs(*spread(rows[2][s:min(s + 1000, more)]))
                rows = [r[more:] for r in rows]
                if not len(rows[0]):
                    continue
                crowded = None
            last = int(((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])).sum())
            if last > PAIRWISE:
                crowded, last = (rows[0][-1], rows[1][-1]), 0
            end = len(rows[0]) - last
            held = [r[end:] for r in rows]
            if end:
                yield from (_pairs(a, b) for a, b in compare(*[r[:end] for r in rows]) if len(a))
        if len(held[0]):
            yield from (_pairs(a, b) for a, b in compare(*held) if len(a))

    return link


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (long ``bits``) within ``distance`` bits.

    Some links may go by way of a value between two fingerprints, which is why
    ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError(f"distance must be even, not {distance}")
    n = fingerprints.count()
    if n < 2:
        return fingerprints.select(F.col("bits").alias("a"), F.col("bits").alias("b")).where("false")
    buckets = []
    for k, (bits, threshold) in enumerate(plan_parts(_bit_pairs(fingerprints), n, distance)):
        mask = _signed(sum(1 << b for b in bits))
        flips = F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in _flips(bits, threshold)]))
        rows = fingerprints.select("bits", flips.alias("flip"))
        buckets.append(rows.select(F.lit(k).cast("long").alias("part"),
                                   F.col("bits").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip")).alias("key"), "bits"))
    rows = buckets[0]
    for more in buckets[1:]:
        rows = rows.union(more)
    return rows.repartition("part", "key").sortWithinPartitions("part", "key").mapInArrow(
        _links(distance), "a long, b long")


def near_duplicate_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                          size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """For every document: its fingerprint and the smallest ``doc_id`` reachable over near-duplicate links.

    Columns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.
    Texts with equal fingerprints are linked; so are all texts without words,
    null ones included.  Only distinct fingerprints are searched and linked, so
    a group of copies costs as much as one text.
    """
    into = free_name(documents, "print")
    prints = reliable_checkpoint(add_fingerprint(
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), into, size=size).select(
        "doc_id", F.col(into)["bits"].alias("bits")))
    distinct = reliable_checkpoint(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    places = components(near_links(distinct, distance))
    linked = reliable_checkpoint(distinct.join(places, distinct["bits"] == places["node"]).select(
        "bits", "first_id", "depth", "place"))
    smallest = linked.groupBy("depth", "place").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(smallest, ["depth", "place"]).select("bits", "component_id")
    groups = distinct.join(moved, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                         size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows without an id cannot be told apart by it and stay.
    """
    groups = near_duplicate_groups(documents, doc_id=doc_id, text=text, size=size, distance=distance)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("dropped_id"))
    return documents.join(dropped, documents[doc_id] == dropped["dropped_id"], "left_anti")
