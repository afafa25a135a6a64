"""Similarity join of documents by the Jaccard similarity of their word shingles.

Two similar sets must share a token among the first few of each, its *prefix*,
if all sets sort their tokens alike.  The order puts tokens of few sets first,
so that most prefixes share nothing.  Frequent tokens come last and are indexed
only as combinations: a token of the class ``k`` counts from the ``k``-th one in
its cell on, the prefix is extended until enough tokens count, and every
``k``-combination in a cell is a key.  A pair that shares a key, and passes the
bounds on size, position and differing marks (see ``_marks``), is verified over
both whole sets.

Counting tokens costs most.  The order therefore begins with a quarter of all
possible tokens (by hash), which holds the prefix of nearly every set; only
sets for which it does not suffice look at their other tokens.

Links are needed only to tell which documents belong together.  Each key first
links its sets in a random chain.  Then only pairs that are still apart are
compared, so a large group of near copies is not compared pair by pair.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.llm.batches import annotate, free_name, text_bytes
from wattflow.llm.components import components
from wattflow.session import job_dir, reliable_checkpoint

SHINGLE_WORDS = 3
PERCENT = 90
#: Shares of all sets from which on a token is indexed in combinations, and of how many tokens.
#: At most 1000 times the mean set size can be that frequent; the list of them is broadcast.
CLASSES = ((1 / 1000, 2), (1 / 50, 3))
#: A token in fewer sets is never taken as frequent.
FREQUENT_FROM = 64
#: Shingles whose repeats are counted at a time when frequent ones are sought.
_CHUNK = 4_000_000
_FIRST_QUARTER = 1 << 62
#: 64-bit words of marks kept for each set.
_MARK_WORDS = 8


class _WordHashes(dict):
    """Hashes of words, kept while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def shingles(text: bytes, hashes: dict, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingles of ``text`` as ascending 64-bit hashes; all words make one if there are fewer than ``size``."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = len(words) - size + 1
    out = h[:count] + np.uint64(size)
    for k in range(1, size):
        out = _mixed(out) + h[k:k + count]
    return np.unique(_mixed(out))


def _names(tokens: np.ndarray) -> tuple[int, bytes]:
    """A short and a long name of a set."""
    name = xxhash.xxh3_128_digest(tokens.tobytes())
    return int.from_bytes(name[:8], "little", signed=True), name


def _marks(tokens: np.ndarray) -> list[int]:
    """512 marks, each set if an odd number of tokens falls on it.

    Tokens that two sets share cancel out, so the sets differ in at least as
    many tokens as in marks.
    """
    odd = np.bincount((tokens >> np.uint64(20)).astype(np.int64) % (64 * _MARK_WORDS), minlength=64 * _MARK_WORDS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64).tolist()


def _needed(n: int, percent: int) -> int:
    """Prefix length of a set of ``n`` tokens: one more than a similar set may lack."""
    return n * (100 - percent) // 100 + 1


def _cells(n: int) -> int:
    """Number of cells (a power of two) over which a set of ``n`` tokens spreads its frequent tokens."""
    return 1 << max(0, (n // 8).bit_length() - 1)


def _combined_keys(tokens: np.ndarray, classes: np.ndarray, n: int, wanted: int, percent: int) -> np.ndarray:
    """Keys for the frequent ``tokens`` (in order) of a set, so many of them that ``wanted`` tokens count.

    A larger similar set may use finer cells.  The prefix is long enough for
    those, and the keys come from this set's own, coarser cells.
    """
    fine, own, counted = _cells(n * 100 // percent), _cells(n), 0
    filled, members = defaultdict(int), defaultdict(list)
    for token, k in zip(tokens.tolist(), classes.tolist()):
        place = token >> 8
        members[k, place % own].append(token)
        filled[k, place % fine] += 1
        counted += filled[k, place % fine] >= k
        if counted == wanted:
            break
    chosen = [c for (k, _), cell in members.items() for c in combinations(cell, k)]
    return np.array([xxhash.xxh64_intdigest(np.array(c, np.uint64).tobytes()) for c in chosen], np.uint64)


def keys_of(tokens: np.ndarray, frequent: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, int, np.ndarray]:
    """The keys under which a set may be found, how many of its last ones its prefix does not need, and what is known
    of the tokens before each key: how many were considered if all are of the first quarter, minus the number of rare
    ones for a combined key, else 0."""
    n = len(tokens)
    needed = _needed(n, percent)
    at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
    common = frequent[at] == tokens if len(frequent) else np.zeros(n, bool)
    rare = tokens[~common]
    first = int(np.searchsorted(rare, np.uint64(_FIRST_QUARTER)))
    if first >= needed:
        return rare[:first], first - needed, np.full(first, first)
    if len(rare) >= needed:
        return rare, len(rare) - needed, np.zeros(len(rare), np.int64)
    order = np.lexsort((tokens[common], classes[at[common]]))
    more = _combined_keys(tokens[common][order], classes[at[common]][order], n, needed - len(rare), percent)
    return np.r_[rare, more], 0, np.repeat([0, -len(rare)], [len(rare), len(more)])


def _frequent_tokens(documents: DataFrame, n_sets: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent tokens, ascending, and the class of each.

    Every task reports the tokens that repeat among its texts.  Which tokens
    are found frequent affects only the speed.
    """

    def count(batches):
        hashes, held, total = _WordHashes(), [], 0

        def repeated():
            tokens, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(tokens[n > 3].view(np.int64)), pa.array(n[n > 3])], ["token", "n"])

        for batch in batches:
            for t in text_bytes(batch.column(0)):
                held.append(shingles(t, hashes, size))
                total += len(held[-1])
                if total > _CHUNK:
                    yield repeated()
                    held, total = [], 0
        if held:
            yield repeated()

    counts = documents.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= max(FREQUENT_FROM, n_sets * CLASSES[0][0])).toPandas()
    tokens, n = rows["token"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    classes = np.full(len(n), CLASSES[0][1])
    for share, k in CLASSES[1:]:
        classes[n >= max(FREQUENT_FROM, n_sets * share)] = k
    order = np.argsort(tokens)
    return tokens[order], classes[order]


def _keys(documents: DataFrame, smallest: int, size: int, percent: int, frequent) -> DataFrame:
    """(``key``, ``short``, ``spare``, ``seen``) for every distinct set that a task reads."""

    def run(batches):
        hashes, done = _WordHashes(), set()
        for batch in batches:
            keys, before, about = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [(0, 0, 0)]
            for t in text_bytes(batch.column(0)):
                tokens = shingles(t, hashes, size)
                short, _ = _names(tokens)
                if len(tokens) >= smallest and short not in done:
                    done.add(short)
                    found, spare, seen = keys_of(tokens, *frequent.value, percent)
                    keys.append(found)
                    before.append(seen)
                    about.append((len(found), short, spare))
            times, shorts, spares = np.array(about, np.int64).T
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(shorts, times)),
                pa.array(np.repeat(spares, times)), pa.array(np.concatenate(before))], ["key", "short", "spare", "seen"])

    return documents.select("text").mapInArrow(run, "key long, short long, spare long, seen long")


def _shared(rows: DataFrame) -> DataFrame:
    """Those ``rows`` whose key several sets have."""
    same = Window.partitionBy("key")
    return rows.withColumn("one", F.min("short").over(same)).withColumn("other", F.max("short").over(same)).where(
        F.col("one") != F.col("other")).drop("one", "other")


def _prefixes(rows: DataFrame) -> DataFrame:
    """(``key``, ``short``, ``skipped``) for the shared keys in each set's prefix.

    ``skipped`` tokens come before the key's.  If this is the first key that two
    sets share, they share none of those.
    """
    counted = _shared(rows.withColumn("sets", F.count("*").over(Window.partitionBy("key"))))
    late = ~F.col("key").between(0, _FIRST_QUARTER - 1)
    last = Window.partitionBy("short").orderBy(late.desc(), F.desc("sets"), F.desc("key"))
    ranked = counted.repartition("short").dropDuplicates(["short", "key"]).withColumn("rank", F.row_number().over(last))
    kept = ranked.where((F.col("rank") > F.col("spare")) | ((F.col("seen") <= 0) & ~late))
    return _shared(kept.select("key", "short", F.greatest(F.col("seen") - F.col("rank"), -F.col("seen"), F.lit(0)).alias("skipped")))


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether the sizes, positions and marks of two sets with a shared key allow the similarity."""
    sizes = 100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])
    marks = [F.bit_count(a["marks"][i].bitwiseXOR(b["marks"][i])) for i in range(_MARK_WORDS)]
    differing = F.greatest((a["skipped"] + b["skipped"]).cast("int"), reduce(Column.__add__, marks))
    return sizes & ((100 + percent) * differing <= (100 - percent) * (a["n"] + b["n"]))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` (``a``, ``b``) whose whole sets are similar enough."""
    both = pairs.distinct().join(sets.toDF("a", "tokens_a"), "a").join(sets.toDF("b", "tokens_b"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - common
    return reliable_checkpoint(both.where(100 * common >= percent * union).select("a", "b"))


def _groups(links: DataFrame) -> DataFrame:
    """(``node``, ``group``): the smallest node reachable from each linked node."""
    places = reliable_checkpoint(components(links))
    smallest = places.groupBy("depth", "place").agg(F.min("node").alias("group"))
    return places.join(smallest, ["depth", "place"]).select("node", "group")


def _chain(members: DataFrame, percent: int) -> DataFrame:
    """Each set with the next one of the same key, in an order that differs from key to key."""
    order = Window.partitionBy("key").orderBy(F.xxhash64("key", "node"), "node")
    me = F.struct("node", "n", "skipped", "marks")
    pairs = members.select(me.alias("me"), F.lag(me).over(order).alias("next"))
    return pairs.where(_may_link(F.col("me"), F.col("next"), percent)).select(
        F.least("me.node", "next.node").alias("a"), F.greatest("me.node", "next.node").alias("b")).where("a != b")


def _apart(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a key but are in different groups so far.

    In each key the largest group's members are compared with the others only.
    """
    placed = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")).repartition("key")
    size = F.count("*").over(Window.partitionBy("key", "group"))
    placed = placed.withColumn("size", size).withColumn(
        "main", F.max(F.struct("size", "group")).over(Window.partitionBy("key"))["group"])
    me = F.struct("node", "n", "skipped", "marks", "group")
    other = F.struct("node", "n", "skipped", "marks", "group", "main")
    left = placed.where(F.col("group") != F.col("main")).select("key", me.alias("me"))
    pairs = left.join(placed.select("key", other.alias("other")), "key").where(
        (F.col("me.group") != F.col("other.group")) & _may_link(F.col("me"), F.col("other"), percent)
        & ((F.col("other.group") == F.col("other.main")) | (F.col("me.node") < F.col("other.node"))))
    return pairs.select(F.least("me.node", "other.node").alias("a"), F.greatest("me.node", "other.node").alias("b"))


def similar_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """For every document: its number of distinct shingles and the smallest ``doc_id`` reachable over links.

    Two documents link if their sets' Jaccard similarity is at least ``percent``
    (80 to 99) hundredths.  Columns ``doc_id``, ``n_shingles`` and ``component_id``.
    Documents without words link with nothing.  Rows that share an id are one
    document.  A row without an id belongs to the group of its text's copies, and
    has no group if there are none with an id.
    """
    if not 80 <= percent <= 99:
        raise ValueError(f"percent must be from 80 to 99, not {percent}")
    spark = documents.sparkSession
    narrow = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    into = free_name(narrow, "found")

    def name():
        hashes = _WordHashes()

        def work(texts):
            sets = [shingles(t, hashes, size) for t in texts]
            names = [_names(s) for s in sets]
            return {"n": [len(s) for s in sets], "short": [s for s, _ in names], "name": [n for _, n in names],
                    "marks": [_marks(s) for s in sets]}

        return work

    prints = reliable_checkpoint(annotate(
        narrow, "text", into, [("n", pa.int64()), ("short", pa.int64()), ("name", pa.binary()),
                           ("marks", pa.list_(pa.int64()))], name).select(
        "doc_id", f"{into}.*"))
    sets = reliable_checkpoint(prints.where("n > 0").groupBy("name", "short", "n").agg(
        F.min("doc_id").alias("node"), F.first("marks").alias("marks")))
    smallest = percent // (100 - percent)  # smaller sets are similar to equal ones only
    frequent = spark.sparkContext.broadcast(_frequent_tokens(narrow, sets.count(), size))
    prefixes = _prefixes(_keys(narrow, smallest, size, percent, frequent))
    members = reliable_checkpoint(prefixes.join(sets.where("node IS NOT NULL"), "short").select(
        "key", "node", "n", "skipped", "marks"))

    folder = job_dir(spark, "shingle-join")
    members.select("node").distinct().write.parquet(f"{folder}/nodes")
    wanted = narrow.join(spark.read.parquet(f"{folder}/nodes"), F.col("doc_id") == F.col("node")).select("node", "text")

    def tokens():
        hashes = _WordHashes()
        return lambda texts: {"tokens": [shingles(t, hashes, size).view(np.int64) for t in texts]}

    annotate(wanted, "text", into, [("tokens", pa.list_(pa.int64()))], tokens).select(
        "node", f"{into}.tokens").write.parquet(f"{folder}/tokens")
    whole = spark.read.parquet(f"{folder}/tokens")
    links = _verified(_chain(members, percent), whole, percent)
    links = links.union(_verified(_apart(members, _groups(links), percent), whole, percent))

    named = sets.join(_groups(links), "node", "left").select("name", F.coalesce("group", "node").alias("group"))
    return prints.join(named, "name", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("doc_id")).alias(
            "component_id"))
