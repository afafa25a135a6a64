"""Removal of passages that repeat across or within documents, by prefix doubling.

A passage is a repeat if its ``length`` bytes also start at an earlier place.
Places are named by what follows them, and names double their reach: the name
of 2h bytes is made from the names of h bytes here and h bytes further on.
Places leave as soon as their name is unique:

1. Names of 32 bytes are made in place.  Every window of ``length`` bytes is
   represented by the smallest 32-byte name inside it, which equal windows
   share.  Spark sorts these few places by name; most are unique and leave.
2. Places with equal names are told apart by the name of all bytes that their
   windows reach.  If that is equal too, all windows of the later place repeat.
3. Only where the reach differs, at the edges of passages, are the windows
   named and compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.llm.batches import text_bytes
from wattflow.session import job_dir

LENGTH = 100
FIRST = 32
#: Windows handled at a time; the place of a window inside a chunk fits into ``_PLACE_BITS``.
_PLACE_BITS = 20
_CHUNK = 1 << _PLACE_BITS

_U = np.uint64
_BYTE_NAMES = np.random.default_rng(2024).integers(0, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of two named strings, one after the other."""
    x = (left ^ (left >> _U(31))) * _U(0x9E3779B97F4A7C15) + (right ^ (right >> _U(29))) * _U(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> _U(32))


def _double(names: np.ndarray, now: int, wanted: int) -> np.ndarray:
    """Names of ``wanted`` bytes at every place, from those of ``now`` bytes."""
    while now < wanted:
        step = min(now, wanted - now)
        names, now = _pair(names[:-step], names[step:]), now + step
    return names


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    now = 1
    while now < width:
        step = min(now, width - now)
        values, now = np.minimum(values[:-step], values[step:]), now + step
    return values


def _places(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(name, reach name, first window, number of windows) of the places that represent a text's windows."""
    width = length - FIRST + 1
    for s in range(0, len(data) - length + 1, _CHUNK - length):
        part = data[s:s + _CHUNK - 1]
        names = _double(_BYTE_NAMES[part], 1, FIRST)
        longer = _double(names, FIRST, 2 * FIRST)
        order = (names >> _U(_PLACE_BITS) << _U(_PLACE_BITS)) | np.arange(len(names), dtype=np.uint64)
        least = _smallest(order, width)[:_CHUNK - length]  # equal names: the first place
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        count = np.diff(np.r_[first, len(least)])
        end = first + count - 1 + length - 2 * FIRST
        reach = _pair(_pair(longer[first], longer[(first + end) // 2]), _pair(longer[end], count.astype(np.uint64)))
        yield names[(least[first] & _U(_CHUNK - 1)).astype(np.int64)], reach, first + s, count


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64, copy=False)) for c in columns],
                                      ["name", "reach", "doc", "start", "n"])


def _joined(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows, with those that follow on from each other made one."""
    order = np.lexsort((start, doc))
    doc, start, n = doc[order], start[order], n[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])][:len(doc)])
    return doc[first], start[first], np.add.reduceat(n, first) if len(first) else n


def _name_places(length: int):
    """Places of all texts.  Those that repeat an earlier one of the same batch are settled here, with ``n`` below zero."""

    def run(batches):
        for batch in batches:
            found = []
            for doc, text in zip(batch.column("doc").to_pylist(), text_bytes(batch.column("text"))):
                for name, reach, start, n in _places(np.frombuffer(text, np.uint8), length):
                    found.append((name.view(np.int64), reach.view(np.int64), np.full(len(n), doc), start, n))
            if not found:
                continue
            name, reach, doc, start, n = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((start, doc, reach, name))
            name, reach, doc, start, n = (c[order] for c in (name, reach, doc, start, n))
            again = np.r_[False, (name[1:] == name[:-1]) & (reach[1:] == reach[:-1])]
            same = np.r_[False, (doc[1:] == doc[:-1]) & (start[1:] == start[:-1])]
            first = ~again
            yield _rows(name[first], reach[first], doc[first], start[first], n[first])
            if (again & ~same).any():
                own = _joined(*(c[again & ~same] for c in (doc, start, n)))
                spread = _pair(own[0].astype(np.uint64), own[1].astype(np.uint64)).view(np.int64)
                yield _rows(spread, np.zeros_like(spread), own[0], own[1], -own[2])

    return run


def _rank(batches):
    """Rows sorted by name, reach, document and start: repeats (``n`` below zero) and places still to be compared.

    Of places with one name and one reach, all but the first repeat it.  The
    first ones are compared further if the name has several reaches.  Only the
    last row, and the first place of its name, are kept from batch to batch.
    """
    last, waiting = None, None
    for batch in batches:
        name, reach, doc, start, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        settled = n < 0
        if settled.any():
            yield _rows(*(c[settled] for c in (name, reach, doc, start, n)))
            name, reach, doc, start, n = (c[~settled] for c in (name, reach, doc, start, n))
        if not len(name):
            continue
        before = last or (~name[0], 0, 0, 0)
        changed = [c != np.r_[b, c[:-1]] for c, b in zip((name, reach, doc, start), before)]
        first = changed[0] | changed[1]
        repeat = ~first & (changed[2] | changed[3])
        group = np.cumsum(changed[0])
        reaches = np.bincount(group, weights=first)
        open_ = first & ((group == 0) | (reaches[group] > 1))
        if waiting is not None and reaches[0]:
            yield waiting
        if group[-1] or reaches[0]:
            waiting = None
        if group[-1] and reaches[-1] == 1:
            at = np.flatnonzero(changed[0])[-1]
            waiting = _rows(*(c[at:at + 1] for c in (name, reach, doc, start, n)))
        last = name[-1], reach[-1], doc[-1], start[-1]
        yield _rows(*(c[open_] for c in (name, reach, doc, start, n)))
        yield _rows(*(c[repeat] for c in (name, reach, doc, start)), -n[repeat])


def _cut(length: int):
    """The bytes that the windows of each open place reach."""

    def run(batches):
        for batch in batches:
            names, docs, starts, bytes_ = [], [], [], []
            for doc, text, places in zip(batch.column("doc").to_pylist(), text_bytes(batch.column("text")),
                                         batch.column("places").to_pylist()):
                for p in places:
                    names.append(p["name"])
                    docs.append(doc)
                    starts.append(p["start"])
                    bytes_.append(text[p["start"]:p["start"] + p["n"] - 1 + length])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(docs, pa.int64()),
                                              pa.array(starts, pa.int64()), pa.array(bytes_, pa.binary())],
                                             ["name", "doc", "start", "bytes"])

    return run


def _compare(length: int):
    """Windows that repeat an earlier one under the same name, from rows sorted by name, document and start."""

    def repeats(rows: pa.Table) -> pa.RecordBatch:
        name, doc, start = (rows.column(c).to_numpy() for c in ("name", "doc", "start"))
        texts = rows.column("bytes").to_pylist()
        size = np.array([len(t) for t in texts])
        names = _double(_BYTE_NAMES[np.frombuffer(b"".join(texts), np.uint8)], 1, length)
        count = size - length + 1
        row = np.repeat(np.arange(len(size)), count)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        window = names[np.repeat(np.cumsum(size) - size, count) + inside]
        order = np.lexsort((window, name[row]))  # stable: the earliest of equal windows stays first
        w, r, at = window[order], row[order], start[row[order]] + inside[order]
        head = np.r_[True, (w[1:] != w[:-1]) | (name[r][1:] != name[r][:-1])]
        leader = np.flatnonzero(head)[np.cumsum(head) - 1]
        again = (doc[r] != doc[r][leader]) | (at != at[leader])
        own = _joined(doc[r][again], at[again], np.ones(int(again.sum()), np.int64))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in own], ["doc", "start", "n"])

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            names = batch.column("name").to_numpy()
            if not len(names):
                continue
            cut = int(np.searchsorted(names, names[-1]))
            if cut or (held and held[-1].column("name")[-1].as_py() != names[-1]):
                yield repeats(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield repeats(pa.Table.from_batches(held))

    return run


def _remove(length: int):
    def run(batches):
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept")}
            for text, runs in zip(text_bytes(batch.column("text")), batch.column("runs").to_pylist()):
                kept, end, removed, spans = [], 0, 0, 0
                for s, n in sorted((r["start"], r["n"]) for r in runs or ()):
                    if s > end or not spans:
                        kept.append(text[end:s])
                        spans, end = spans + 1, s
                    removed += max(0, s + n - 1 + length - end)
                    end = max(end, s + n - 1 + length)
                kept.append(text[end:])
                for c, v in zip(out, (len(text), removed, spans, b"".join(kept))):
                    out[c].append(v)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *[pa.array(out[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")],
                 pa.array(out["kept"], pa.binary()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in out["kept"]], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return run


def remove_repeats(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or sooner in the same one.
    Overlapping repeats count, and all strings are judged on the input.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept`` (the bytes left) and ``kept_sha256``.

    ``length`` must lie between 64 and 128.  A null text is empty.  A document
    without an id has no place in the order and stays whole.  Rows that repeat
    an id must repeat its text, and get the same result.
    """
    if not 2 * FIRST <= length <= 4 * FIRST:
        raise ValueError(f"length must lie between {2 * FIRST} and {4 * FIRST}, not {length}")
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    known, unknown = rows.where("doc is not null"), rows.where("doc is null")
    place = "name long, reach long, doc long, start long, n long"
    path = job_dir(spark, "repeats")
    known.mapInArrow(_name_places(length), place).repartition("name").sortWithinPartitions(
        "name", "reach", "doc", "start").mapInArrow(_rank, place).write.parquet(path)
    ranked = spark.read.schema(place).parquet(path)
    edges = ranked.where("n > 0").groupBy("doc").agg(F.collect_list(F.struct("name", "start", "n")).alias("places"))
    windows = known.join(edges, "doc").select("doc", "text", "places").mapInArrow(
        _cut(length), "name long, doc long, start long, bytes binary").repartition("name").sortWithinPartitions(
        "name", "doc", "start").mapInArrow(_compare(length), "doc long, start long, n long")
    repeats = ranked.where("n < 0").select("doc", "start", (-F.col("n")).alias("n")).union(windows)
    runs = repeats.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    # Both joins read the documents by the same exchange, so their texts are shuffled once.
    judged = known.join(runs, "doc", "left").select("doc", "text", "runs")
    whole = unknown.select("doc", "text", F.lit(None).cast(judged.schema["runs"].dataType).alias("runs"))
    return judged.union(whole).mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
