"""Toxicity scores by a vote of the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words of the
examples; a word counts the more, the more it tells the two classes apart.  The
examples lie in an inverted index.  The words that most examples share have a
dense row each, so that one matrix product handles them for many texts at a
time; every other word has a list of its examples.  The largest cosine in each
block of examples then bounds the block, and only blocks that can hold one of
the nearest examples are looked into.  The neighbours found are the exact
nearest ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.llm.batches import annotate, text_bytes
from wattflow.llm.contamination import words_of

#: Bound of the labelled rows that the index holds, drawn by hash.
MAX_EXAMPLES = 50_000
#: Words with a dense row in the index.
COMMON = 384
BLOCK = 64
#: Texts compared with the examples at a time.
TEXTS = 256
#: Words whose values are worked out at a time.
WORDS_TOGETHER = 20_000
NEIGHBOURS = 25
#: Weight of the corpus-wide rate in each vote; the nearest example has 1.
SMOOTHING = 1.0
#: Cosines that differ by less are equal.
EQUAL = 1e-5


@dataclass
class Words:
    """Numbered words; as one string until a task looks them up."""

    joined: bytes
    size: int

    @cached_property
    def terms(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.joined.split())}

    def numbers(self, words: Collection[bytes]) -> np.ndarray:
        """The number of each word, or -1."""
        return np.fromiter(map(self.terms.get, words, repeat(-1)), np.int32, len(words))


@dataclass
class ExampleIndex:
    """Distinct examples by word, with what each stands for.

    It is sent to every executor, so it holds word counts in the smallest
    integer type; the values of the unit vectors are worked out where they are used.
    """

    words: Words  # all words of the examples
    weight: np.ndarray  # of each word
    starts: np.ndarray  # where the examples of each word start in the next two, and their end
    rows: np.ndarray
    counts: np.ndarray  # how often the example has the word
    length: np.ndarray  # of each distinct vector before it is scaled to 1
    total: np.ndarray  # labelled rows behind each distinct vector
    toxic: np.ndarray  # of these, the toxic ones
    ids: np.ndarray  # smallest doc_id behind each distinct vector
    rate: float  # share of toxic rows among all examples
    blank_rate: float  # the same among examples without any word

    @cached_property
    def values(self) -> np.ndarray:
        """The value of each word in the unit vector of each of its examples."""
        values = np.empty(len(self.rows), np.float32)
        for first in range(0, len(self.weight), WORDS_TOGETHER):
            starts = self.starts[first:first + WORDS_TOGETHER + 1]
            own = slice(starts[0], starts[-1])
            weight = np.repeat(self.weight[first:first + WORDS_TOGETHER], np.diff(starts))
            values[own] = (1 + np.log(self.counts[own], dtype=float)) * weight / self.length[self.rows[own]]
        return values

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """The dense row of each word, or -1; and these rows, padded to whole blocks."""
        most = np.argsort(-np.diff(self.starts), kind="stable")[:COMMON]
        place = np.full(len(self.weight), -1)
        place[most] = np.arange(len(most))
        dense = np.zeros((len(most), -(-len(self.total) // BLOCK) * BLOCK), np.float32)
        for i, term in enumerate(most):
            own = slice(self.starts[term], self.starts[term + 1])
            dense[i, self.rows[own]] = self.values[own]
        return place, dense

    def cosines(self, texts: list[np.ndarray]) -> np.ndarray:
        """Cosines of texts, given as rows of (term, count), with all examples."""
        place, dense = self.common
        shared, rare = np.zeros((len(texts), len(dense)), np.float32), []
        for i, counts in enumerate(texts):
            term = counts[:, 0]
            value = (1 + np.log(counts[:, 1])) * self.weight[term]
            value /= np.linalg.norm(value)
            at = place[term]
            shared[i, at[at >= 0]] = value[at >= 0]
            rare.append((term[at < 0], value[at < 0]))
        found = shared @ dense
        sizes = [self.starts[term + 1] - self.starts[term] for term, _ in rare]
        most = max((int(n.sum()) for n in sizes), default=0)
        rows, products = np.empty(most, np.intp), np.empty(most)
        for own, (term, value), size in zip(found, rare, sizes):
            n = 0
            for start, end in zip(self.starts[term].tolist(), self.starts[term + 1].tolist()):
                part = slice(n, n := n + end - start)
                rows[part], products[part] = self.rows[start:end], self.values[start:end]
            products[:n] *= np.repeat(value, size)
            own += np.bincount(rows[:n], products[:n], len(own))
        return found

    def nearest(self, cosines: np.ndarray, k: int) -> np.ndarray:
        """The nearest vectors that stand for at least ``k`` examples, nearest first; ties at the end all count."""
        blocks = cosines.reshape(-1, BLOCK)
        largest = blocks.max(1)
        floor = np.partition(largest, -k)[-k] - EQUAL if len(largest) > k else 0.0
        open_ = np.flatnonzero(largest >= floor)
        block, inside = np.nonzero((blocks[open_] >= floor) & (blocks[open_] > 0))
        rows = open_[block] * BLOCK + inside
        rows = rows[np.lexsort((self.ids[rows], -np.round(cosines[rows], 5)))]
        enough = np.searchsorted(np.cumsum(self.total[rows]), k)
        return rows[cosines[rows] >= cosines[rows[enough]] - EQUAL] if enough < len(rows) else rows

    def votes(self, texts: list[np.ndarray], k: int) -> list[tuple[float, list[int]]]:
        """Toxic share of each text's nearest examples, and the ids of the nearest three.

        Examples are weighted by their squared cosine as a share of the largest
        one, so words that no example has do not matter.
        """
        out = []
        for cosines in self.cosines(texts):
            rows = self.nearest(cosines, k)
            weight = (cosines[rows].astype(float) / cosines[rows].max()) ** 2
            score = ((weight * self.toxic[rows]).sum() + SMOOTHING * self.rate) / (
                (weight * self.total[rows]).sum() + SMOOTHING)
            out.append((float(score), [int(i) for i in self.ids[rows[:3]]]))
        return out


def _example_words(examples: DataFrame) -> Words:
    """All words of the examples, in order."""

    def cut(batches):
        for batch in batches:
            found = set().union(*(words_of(t) for t in text_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary())], ["word"])

    words = examples.select("text").mapInArrow(cut, "word binary").distinct().toArrow().column(0).combine_chunks()
    words = words.take(pc.sort_indices(words))
    joined = pc.binary_join_element_wise(words, pa.scalar(b""), pa.scalar(b" ")) if len(words) else words
    return Words(bytes(_content(joined)), len(words))


def _content(column: pa.Array) -> pa.Buffer | bytes:
    """All values of a binary column, one after the other, without an object for each."""
    if not len(column):
        return b""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:]
    return column.buffers()[2].slice(ends[0], ends[len(column)] - ends[0])


def _document_counts(documents: DataFrame, text: str, words, size: int) -> tuple[np.ndarray, int]:
    """In how many of all documents each of the broadcast ``words`` occurs, and the number of documents."""

    def count(batches):
        seen = np.zeros(size + 2, np.int64)  # the last two: all documents, and those with other words
        for batch in batches:
            seen[size] += batch.num_rows
            for t in text_bytes(batch.column(0)):
                seen[words.value.numbers(set(words_of(t)))] += 1
        term = np.flatnonzero(seen[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(seen[term])], ["term", "n"])

    found = documents.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 1, np.int64)
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return counts[:-1], int(counts[-1])


def _term_counts(text: bytes, words: Words) -> bytes:
    """Rows of (term, count) as bytes, in the order of the terms."""
    found = Counter(words_of(text))
    rows = np.column_stack([words.numbers(found), np.fromiter(found.values(), np.int32, len(found))])
    rows = rows[rows[:, 0].argsort()]
    return rows[rows[:, 0].searchsorted(0):].tobytes()


def _parsed(counts: pa.Buffer | bytes) -> np.ndarray:
    return np.frombuffer(counts, np.int32).reshape(-1, 2)


def _chi_square(toxic: np.ndarray, n: np.ndarray, all_toxic: float, everything: int) -> np.ndarray:
    """Association of each word with the label: ``toxic`` of the ``n`` texts that have it are toxic."""
    off = toxic * everything - n * all_toxic
    return off * off * everything / np.maximum(all_toxic * (everything - all_toxic) * n * (everything - n), 1.0)


def build_index(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                label: str = "toxic", learn: Column | None = None, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """The index of the labelled documents for which ``learn`` holds, at most ``max_examples`` of them.

    A word's weight is its inverse document frequency in all ``documents``,
    times one plus its chi-square value with the label.  Copies of an example
    count once in the latter.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    if learn is not None:
        known = known.where(learn)
    known = known.groupBy(F.col(doc_id).alias("id")).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    known = known.orderBy(F.xxhash64(F.col("id").cast("string"), F.lit("example")), "id").limit(max_examples)
    examples = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id")
    words = _example_words(examples)
    shared = documents.sparkSession.sparkContext.broadcast(words)
    having, n_documents = _document_counts(documents, text, shared, words.size)

    def shrink(batches):
        for batch in batches:
            rows = [_term_counts(t, shared.value) for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.int64()), batch.column("toxic"),
                                              pa.array(rows, pa.binary())], ["id", "toxic", "counts"])

    found = examples.mapInArrow(shrink, "id long, toxic int, counts binary").groupBy("counts").agg(
        F.count("*").alias("total"), F.sum("toxic").alias("toxic"), F.min("id").alias("id")).orderBy("id").toArrow()
    total, toxic, ids = (found.column(c).to_numpy() for c in ("total", "toxic", "id"))
    counts = found.column("counts").combine_chunks()
    size = pc.binary_length(counts).to_numpy(zero_copy_only=False) // 8
    pairs = _parsed(_content(counts))
    shared.unpersist()
    rate = float(toxic.sum() / total.sum()) if len(total) else 0.0
    some = size > 0
    blank_rate = float(toxic[~some].sum() / total[~some].sum()) if (~some).any() else rate
    total, toxic, ids = total[some], toxic[some], ids[some]
    ends = np.cumsum(size[some])
    examples_of, toxic_of = np.zeros(words.size, np.int64), np.zeros(words.size)
    for start, end, share in zip(ends - size[some], ends, toxic / total):
        examples_of[pairs[start:end, 0]] += 1
        toxic_of[pairs[start:end, 0]] += share
    chi = _chi_square(toxic_of, examples_of, float((toxic / total).sum()), len(total))
    weight = ((np.log((n_documents + 1) / (having + 1)) + 1) * (1 + chi)).astype(np.float32)
    starts = np.r_[0, np.cumsum(examples_of)]
    largest = int(pairs[:, 1].max()) if len(pairs) else 0
    rows = np.empty(len(pairs), np.min_scalar_type(len(total)))
    free, counts, length = starts[:-1].copy(), np.empty(len(pairs), np.min_scalar_type(largest)), np.empty(len(total))
    for row, (start, end) in enumerate(zip(ends - size[some], ends)):
        term, n = pairs[start:end].T
        length[row] = np.linalg.norm((1 + np.log(n)) * weight[term])
        rows[free[term]], counts[free[term]] = row, n
        free[term] += 1
    return ExampleIndex(words, weight, starts, rows, counts, length, total, toxic, ids, rate, blank_rate)


def score_toxicity(documents: DataFrame, index: ExampleIndex, into: str, *, text: str = "text",
                   neighbours: int = NEIGHBOURS) -> DataFrame:
    """``documents`` with a struct column ``into``: ``score`` (0 to 1) and ``evidence``, the nearest examples' ids.

    A text without any of the examples' words, such as a null or empty one, gets
    the toxic share of the examples that have none either, and no evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def start():
        def score(texts: list[bytes]) -> dict[str, list]:
            own = shared.value
            counts = [_term_counts(t, own.words) for t in texts]
            votes = {b"": (own.blank_rate, [])}
            new = [c for c in dict.fromkeys(counts) if c]
            for i in range(0, len(new), TEXTS):
                part = new[i:i + TEXTS]
                votes.update(zip(part, own.votes([_parsed(c) for c in part], neighbours)))
            return {"score": [votes[c][0] for c in counts], "evidence": [votes[c][1] for c in counts]}

        return score

    return annotate(documents, text, into, [("score", pa.float64()), ("evidence", pa.list_(pa.int64()))], start)
