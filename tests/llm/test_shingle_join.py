"""The shingle join against comparing all pairs."""

import random

import numpy as np
import pytest

from wattflow.llm import shingle_join


def plain_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(docs, percent):
    sets = {i: plain_set(t) for i, t in docs}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                group[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def near_copies(seed):
    """Made-up texts: near copies of all degrees, passages that many share, copies, and odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(600)]
    shared = [" ".join(rng.choices(words, k=25)) for _ in range(3)]
    docs = []
    for base in range(25):
        text = rng.choices(words, k=rng.choice([4, 9, 11, 14, 25, 60, 130]))
        if base % 3 == 0:
            text += rng.choice(shared).split()
        for _ in range(rng.choice([1, 2, 3, 9])):
            changed = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 40)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            docs.append((len(docs), " ".join(changed)))
    hot = rng.choices(words, k=90)
    for _ in range(60):
        changed = list(hot)
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(90)] = rng.choice(words)
        docs.append((len(docs), " \n".join(changed)))
    return docs + [(900, None), (901, ""), (902, " \t"), (903, "one"), (904, "ONE"), (905, "Ä b"), (906, "ä b"),
                   (907, "again and again " * 3000), (908, docs[0][1].upper())]


@pytest.mark.parametrize("frequent, percent", [(64, 90), (4, 90), (3, 80)])
def test_groups(spark, monkeypatch, frequent, percent):
    monkeypatch.setattr(shingle_join, "FREQUENT_FROM", frequent)
    docs = near_copies(frequent)
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, found string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(
        frame.repartition(3), percent=percent).collect()}
    assert got == plain_groups(docs, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key_however_frequent_their_tokens_are(percent):
    rng = np.random.default_rng(5)
    for n in [*range(4, 40), 100, 143, 145, 400]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))
            lost = rng.integers(0, n * (100 - percent) // 100 + 1)
            b = np.unique(np.r_[rng.permutation(a)[lost:], rng.integers(0, 2**63, rng.integers(0, 1 + n // 9)).astype(np.uint64)])
            if 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
                continue
            frequent = np.unique(rng.permutation(np.union1d(a, b))[:rng.integers(0, 2 * n)])
            classes = 2 + (frequent % np.uint64(6) // np.uint64(4)).astype(int)
            # Without counts no key can be left out, so all are compared.
            one, other = (shingle_join.keys_of(s, frequent, classes, percent)[0] for s in (a, b))
            assert len(np.intersect1d(one, other))


def test_odd_rows(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "alone"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = shingle_join.similar_groups(frame).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)], key=repr)
    assert shingle_join.similar_groups(frame.where("false")).count() == 0
