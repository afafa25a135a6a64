"""Ranked lexical search: the best documents for every query text, by NRA over impact-sorted lists.

Each task turns its documents into shards of a bounded number of postings.  In
a shard every query term has a list of documents in falling order of impact.
The lists are only read in sequence ("no random access"), level by level.  A
document that was met so far has a score between what its lists gave and that
sum plus the most that the unread rest of the other lists can still give.
Documents whose upper end is below the current last place are given up;
reading goes on until the intervals of all others have closed.  Every task
hands on its best documents for each query, and Spark ranks those.

Scores are sums over a query's terms, once each, of ``weight * impact``:
``weight = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
``impact = 1e9 * tf // (1000 * tf + 20 * m)`` with ``m = 50 + 50 * n * N // L``
for a document of ``n`` terms, where ``N`` documents hold ``L`` terms in all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wattflow.llm.batches import text_bytes
from wattflow.llm.contamination import words_of
from wattflow.session import reliable_checkpoint

TOP = 50
#: Distinct (query, term) rows held in memory and sent to the executors at a time (about
#: 100 MB).  More queries take further passes over the documents.
BLOCK_TERMS = 500_000
#: Words of query terms gathered before a shard is searched (about 150 MB).
SHARD_WORDS = 2_000_000
#: Share of a shard's postings that is left unread after each step.
UNREAD = (0.99, 0.9, 0.7, 0.4, 0.0)


class Queries(NamedTuple):
    """Queries by number: their terms, and each term's number and weight."""

    ids: list
    terms: list[np.ndarray]
    numbers: dict[bytes, int]


def _query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """Distinct (query, term) rows; texts that share an id make up one query."""

    def cut(batches):
        for batch in batches:
            words = [sorted(set(words_of(t))) for t in text_bytes(batch.column("text"))]
            at = np.repeat(np.arange(len(words)), [len(w) for w in words])
            yield pa.RecordBatch.from_arrays(
                [batch.column("query").take(pa.array(at)), pa.array([w for ws in words for w in ws], pa.binary())],
                ["query", "term"])

    narrow = queries.select(F.col(query_id).alias("query"), F.col(text).alias("text"))
    kind = narrow.schema["query"].dataType.simpleString()
    return narrow.mapInArrow(cut, f"query {kind}, term binary").distinct()


def _numbered(rows: list) -> Queries:
    """The collected (query, term) rows as numbers."""
    numbers: dict[bytes, int] = {}
    terms: dict = {}
    for r in rows:
        terms.setdefault(r["query"], []).append(numbers.setdefault(bytes(r["term"]), len(numbers)))
    return Queries(list(terms), [np.array(t) for t in terms.values()], numbers)


def _found(text: bytes, numbers: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """How many terms ``text`` has, and the numbers of those that a query asks for, repeats included."""
    words = words_of(text)
    found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
    return len(words), found[found >= 0]


def _statistics(documents: DataFrame, text: str, queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each query term the documents that hold it."""

    def count(batches):
        numbers = queries.value.numbers
        holding, filled, length = np.zeros(len(numbers), np.int64), 0, 0
        for batch in batches:
            for t in text_bytes(batch.column(0)):
                n, found = _found(t, numbers)
                holding[np.unique(found)] += 1
                filled += n > 0
                length += n
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, at]), pa.array(np.r_[filled, length, holding[at]])],
                                         ["term", "n"])

    totals = documents.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holding = np.zeros(len(queries.value.numbers) + 2, np.int64)  # the two totals come last
    for r in totals.collect():
        holding[r.term] = r.n
    return int(holding[-2]), int(holding[-1]), holding[:-2]


def nearest_first(lists: list[tuple[int, np.ndarray, np.ndarray]], n: int, levels: list[int], top: int,
                  floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents (0 .. ``n`` - 1) that may be among the ``top`` best, with their scores.

    ``lists`` holds a weight, documents and falling impacts for each term.
    Scores below ``floor`` are of no interest.  ``levels`` are the falling
    impacts down to which each step reads; the last one is 0.
    """
    total = sum(weight for weight, _, _ in lists)
    low, met = np.zeros(n, np.int64), np.zeros(n, np.int64)
    alive, places = np.ones(n, bool), [0] * len(lists)
    for level in levels:
        for k, (weight, docs, impacts) in enumerate(lists):
            end = len(impacts) - np.searchsorted(impacts[::-1], level, "left")
            read = slice(places[k], end)
            low[docs[read]] += weight * impacts[read]
            met[docs[read]] += weight
            places[k] = end
        if n > top:
            floor = max(floor, int(np.partition(low, n - top)[n - top]))
        high = low + (total - met) * level
        alive &= high >= floor
        if not (alive & (low < high)).any():
            break
    kept = np.flatnonzero(alive & (low > 0))
    return kept, low[kept]


class _Search:
    """One task's search: its shard so far, and the best documents of each query."""

    def __init__(self, queries: Queries, weights: np.ndarray, filled: int, length: int, top: int):
        self.queries, self.weights, self.filled, self.length, self.top = queries, weights, filled, length, top
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.ids)
        self._clear()

    def _clear(self) -> None:
        self.ids, self.lengths, self.found, self.words = [], [], [], 0

    def add(self, doc_id: int, text: bytes) -> None:
        n, found = _found(text, self.queries.numbers)
        if len(found):
            self.ids.append(doc_id)
            self.lengths.append(n)
            self.found.append(found)
            self.words += len(found)
        if self.words >= SHARD_WORDS:
            self.search()

    def search(self) -> None:
        """Ranks the shard's documents for every query and starts a new shard."""
        n = len(self.ids)
        if not n:
            return
        ids, size = np.array(self.ids, np.int64), np.array(self.lengths, np.int64)
        docs = np.repeat(np.arange(n), [len(f) for f in self.found])
        keys, tf = np.unique(np.concatenate(self.found) * n + docs, return_counts=True)
        terms, docs = keys // n, keys % n
        m = 50 + 50 * size * self.filled // self.length
        impacts = 1_000_000_000 * tf // (1000 * tf + 20 * m[docs])
        order = np.lexsort((-impacts, terms))
        terms, docs, impacts = terms[order], docs[order], impacts[order]
        starts = np.searchsorted(terms, np.arange(len(self.weights) + 1))
        levels = [*np.quantile(impacts, UNREAD[:-1]).astype(np.int64).tolist(), 0]
        for q, asked in enumerate(self.queries.terms):
            lists = [(int(self.weights[t]), docs[starts[t]:starts[t + 1]], impacts[starts[t]:starts[t + 1]])
                     for t in asked if starts[t] < starts[t + 1]]
            scores, found = self.best[q]
            floor = int(scores[-1]) if len(scores) == self.top else 1
            kept, more = nearest_first(lists, n, levels, self.top, floor)
            scores, found = np.r_[scores, more], np.r_[found, ids[kept]]
            first = np.lexsort((found, -scores))[:self.top]
            self.best[q] = scores[first], found[first]
        self._clear()

    def results(self, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        for query, (scores, found) in zip(self.queries.ids, self.best):
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(found), kind), pa.array(found), pa.array(scores)],
                                             ["query", "doc_id", "score"])


def search(documents: DataFrame, queries: DataFrame, *, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best documents of every query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Equal scores rank by ascending ``doc_id``.  Only documents that score above
    0 are listed, so a query without words, or an empty table, gives no rows.
    Null texts have no words.  Query rows that share an id are one query with the
    terms of all their texts; a null id counts as an id.  Documents without an
    id count in the statistics but are not ranked; repeated rows each take a rank.
    """
    spark = documents.sparkSession
    terms = reliable_checkpoint(_query_terms(queries, query_id, query_text))
    blocks = max(1, -(-terms.count() // block_terms))
    part = F.pmod(F.xxhash64("query"), F.lit(blocks))
    found = [_search_block(documents, spark.sparkContext.broadcast(_numbered(terms.where(part == b).collect())),
                           terms.schema["query"].dataType, top, doc_id, text) for b in range(blocks)]
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= top).select(F.col("query").alias(query_id), "rank", "doc_id", "score")


def _search_block(documents: DataFrame, queries, kind, top: int, doc_id: str, text: str) -> DataFrame:
    """Every task's best documents for the queries of one block."""
    filled, length, holding = _statistics(documents, text, queries)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    arrow_kind = to_arrow_type(kind)

    def run(batches):
        task = _Search(queries.value, weights, filled, length, top)
        for batch in batches:
            for i, t in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                task.add(i, t)
        task.search()
        yield from task.results(arrow_kind)

    named = documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return named.mapInArrow(run, f"query {kind.simpleString()}, doc_id long, score long")
