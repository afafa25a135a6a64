"""Benchmark decontamination: a prefix-filtered join of documents and test items.

A benchmark item is cut into windows of consecutive words.  A document is
contaminated where a whole window occurs in it.  All words of a window must be
present for that, so it is enough to look for one of them: its rarest word in
the corpus, the window's *prefix token*.  Where a document has a prefix token,
its place in the window fixes where the window would have to start.  Windows
that would stick out at either end are skipped, and the rest are compared word
by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.llm.batches import annotate, free_name, text_bytes

WINDOW_WORDS = 10
#: Windows held in memory and sent to the executors at a time (about 200 MB).  A
#: larger benchmark takes one pass over the documents for each such block.
BLOCK_WINDOWS = 500_000


def _word_bytes() -> bytes:
    """Byte table: A-Z to lower case; digits, letters and non-ASCII bytes stay; the rest are blanks."""
    table = bytearray(b" " * 256)
    for kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(0x80, 0x100)):
        for c in kept:
            table[c] = c
    for c in range(ord("A"), ord("Z") + 1):
        table[c] = c + 32
    return bytes(table)


WORD_BYTES = _word_bytes()


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, letters and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Distinct (item, window) rows; ``window`` is the words joined by blanks.

    An item of fewer words than ``size`` is one window; an item without words has none.
    """

    def cut(batches):
        for batch in batches:
            ids, windows = [], []
            for item, t in zip(batch.column("item").to_pylist(), text_bytes(batch.column("text"))):
                words = words_of(t)
                for i in range(max(1, len(words) - size + 1) if words else 0):
                    ids.append(item)
                    windows.append(b" ".join(words[i:i + size]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.binary())],
                                             ["item", "window"])

    narrow = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                          F.col(text).alias("text"))
    return narrow.mapInArrow(cut, "item string, window binary").distinct()


def _corpus_counts(documents: DataFrame, text: str, vocabulary) -> dict[bytes, int]:
    """How often each word of the broadcast ``vocabulary`` occurs in all documents."""

    def count(batches):
        wanted, found = vocabulary.value, Counter()
        for batch in batches:
            for t in text_bytes(batch.column(0)):
                found.update(filter(wanted.__contains__, words_of(t)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()),
                                          pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = documents.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def _prefix_index(rows: list, counts: dict[bytes, int]) -> dict:
    """Prefix token -> [(its place in the window, the window's words, item ids)]."""
    items = defaultdict(list)
    for r in rows:
        items[bytes(r.window)].append(r.item)
    index = defaultdict(list)
    for window, ids in items.items():
        words = window.split(b" ")
        place = min(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i], i))
        index[words[place]].append((place, words, ids))
    return dict(index)


def _occurrences(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges of ``words`` that hold a whole window, and the items they come from."""
    ranges, items = [], set()
    for i in [i for i, w in enumerate(words) if w in index]:
        for place, window, ids in index[words[i]]:
            start, end = i - place, i - place + len(window)
            if start >= 0 and end <= len(words) and words[start:end] == window:
                ranges.append((start, end))
                items.update(ids)
    return ranges, items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


SPAN = pa.struct([pa.field("first_word", pa.int32()), pa.field("end_word", pa.int32())])
FIELDS = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.string()))]


def find_contamination(documents: DataFrame, benchmark: DataFrame, into: str, *, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``documents`` with a struct column ``into``: the benchmark windows that each text holds.

    ``n_words`` and ``n_hit`` count the document's words and those inside any
    occurrence; ``spans`` are the hit word ranges (end exclusive), merged where
    they touch; ``items`` are the ids of the items found, sorted as strings.

    A null or empty text has no words and no hits.  Repeated documents and
    repeated items are each judged on their own; an item without an id is
    listed as an empty string.  An empty benchmark marks nothing.
    """
    spark = documents.sparkSession
    windows = item_windows(benchmark, item_id, item_text, window)
    blocks = max(1, -(-windows.count() // block_windows))
    part = F.pmod(F.xxhash64("item", "window"), F.lit(blocks))
    out, names = documents, []
    for block in range(blocks):
        rows = windows.where(part == block).collect()
        vocabulary = spark.sparkContext.broadcast({w for r in rows for w in bytes(r.window).split(b" ")})
        index = spark.sparkContext.broadcast(_prefix_index(rows, _corpus_counts(documents, text, vocabulary)))
        names.append(free_name(out, f"{into}_{block}" if blocks > 1 else into))
        out = annotate(out, text, names[-1], FIELDS, lambda index=index: _marker(index.value))
    if blocks == 1:
        return out
    return _unite(out, names, into)


def _marker(index: dict):
    def mark(texts: list[bytes]) -> dict[str, list]:
        out = {name: [] for name, _ in FIELDS}
        for t in texts:
            words = words_of(t)
            ranges, items = _occurrences(words, index)
            spans = _merged(ranges)
            out["n_words"].append(len(words))
            out["n_hit"].append(sum(end - start for start, end in spans))
            out["spans"].append([{"first_word": start, "end_word": end} for start, end in spans])
            out["items"].append(sorted(items))
        return out

    return mark


def _unite(df: DataFrame, names: list[str], into: str) -> DataFrame:
    """One result column from those of several benchmark blocks."""
    spans = F.array_sort(F.flatten(F.array(*[F.col(n)["spans"] for n in names])))
    empty = F.array().cast("array<struct<first_word:int,end_word:int>>")

    def joined(done, span):
        last = F.element_at(done, -1)
        apart = (F.size(done) == 0) | (span["first_word"] > F.try_element_at(done, F.lit(-1))["end_word"])
        longer = F.struct(last["first_word"].alias("first_word"),
                          F.greatest(last["end_word"], span["end_word"]).alias("end_word"))
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))

    merged = F.aggregate(spans, empty, joined)
    hit = F.aggregate(merged, F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names]))))
    return df.withColumn(into, F.struct(F.col(names[0])["n_words"].alias("n_words"), hit.alias("n_hit"),
                                        merged.alias("spans"), items.alias("items"))).drop(*names)
