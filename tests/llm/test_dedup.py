"""Exact copies, near-duplicates and repeated passages against brute-force versions."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wattflow.llm import components, exact_dedup, repeats, simhash

# All texts below are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, digest int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(40)]
    rows = []
    for i in range(150):
        text = rng.choice(texts)
        if i % 3 == 0:
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(words) + text[at:]
        rows.append((i, text, "en", 1))
    rows += [(900, None, None, None), (901, "", "en", 2), (902, "Ä one", "de", 3), (903, "one two", "en", 4),
             (904, "ab " * 400, "en", 5), (905, "x" * 5000, None, 6), (906, "\n\t ", "en", 7)]
    return rows


def test_exact_copies(spark, docs):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in docs:
        groups.setdefault(text or "", []).append(i)
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.copy_groups(frame).collect()}
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert got == want
    kept = exact_dedup.drop_copies(frame)
    assert kept.columns == frame.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[0]) == sorted(
        (r for r in docs if want[r[0]][2]), key=lambda r: r[0])


def test_exact_copies_keep_one_row_of_repeated_rows_and_of_rows_without_id(spark):
    rows = [(1, "a", "en", 1), (1, "a", "en", 1), (None, "b", "en", 1), (None, None, "en", 1)]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "b"), (1, "a")]


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs):
    prints = {i: plain_fingerprint(t or "") for i, t, *_ in docs}
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            best = min(smallest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= best < smallest[i]
            smallest[i] = min(best, smallest[i])
    frame = spark.createDataFrame(docs, SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(frame).collect()}
    assert got == {i: (f"{prints[i]:016x}", smallest[i]) for i in prints}
    kept = simhash.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


@pytest.mark.parametrize("pairwise", [2, 4096])
def test_links_connect_all_close_fingerprints_in_small_and_crowded_buckets(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(20)]
    values = sorted({b ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for b in base for _ in range(15)})
    batches = simhash._links(2)
    import pyarrow as pa
    rows = pa.record_batch({"part": pa.array([0] * len(values)), "key": pa.array([0] * len(values)), "bits": pa.array(values)})
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for links in batches([rows.slice(0, 7), rows.slice(7, 50), rows.slice(57)]):
        for a, b in zip(links.column("a").to_pylist(), links.column("b").to_pylist()):
            root[find(a)] = find(b)
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                assert find(a) == find(b)


def test_thresholds_cover_the_distance():
    together = np.full((64, 64), 2500.0) + np.eye(64) * 2500
    for n in (10_000, 10**9):
        parts = simhash.plan_parts(together * n / 10_000, n, 2)
        assert sum(threshold + 1 for _, threshold in parts) == 3


@pytest.mark.parametrize("last_edges", [0, 1000])
def test_components(spark, last_edges):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (102, 100), (7, 7), (200, 200)]
    rows = components.components(spark.createDataFrame(edges, "a long, b long"), last_edges).collect()
    groups: dict[tuple, set[int]] = {}
    for r in rows:
        groups.setdefault((r.depth, r.place), set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(31)), [100, 101, 102]]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.copy_groups(empty).count() == 0
    assert exact_dedup.drop_copies(empty).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_passages(spark, docs):
    seen, want = set(), {}
    for i, text, *_ in sorted(docs):
        data = (text or "").encode()
        hit = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                hit[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        left = bytes(c for c, h in zip(data, hit) if not h)
        want[i] = (len(data), sum(hit), sum(1 for run in bytes(hit).split(b"\0") if run), left)
    frame = spark.createDataFrame([*docs, (None, docs[0][1], "en", 0)], SCHEMA).repartition(4)
    rows = repeats.remove_repeats(frame).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows if r.doc_id is not None} == want
    assert [bytes(r.kept) for r in rows if r.doc_id is None] == [docs[0][1].encode()]
    assert all(r.kept_sha256 == hashlib.sha256(r.kept).hexdigest() for r in rows)


def test_repeats_across_chunks_of_a_long_text(spark, monkeypatch):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefghij ", k=700))
    text = "".join(rng.choices("klmnopq ", k=900)) + passage + "".join(rng.choices("rstuv ", k=333)) + passage
    places = []
    for bits in (9, 20):
        monkeypatch.setattr(repeats, "_PLACE_BITS", bits)
        monkeypatch.setattr(repeats, "_CHUNK", 1 << bits)
        found = list(repeats._places(np.frombuffer(text.encode(), np.uint8), 100))
        places.append(sum(int(n.sum()) for *_, n in found))
        assert [int(s) for *_, start, n in found for s in start][0] == 0
    assert places[0] == places[1] == len(text) - 99
