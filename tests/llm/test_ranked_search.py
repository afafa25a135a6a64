"""Ranked search against scoring every document for every query."""

import math
import random
import re

import pytest

from wattflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def best_documents(docs, queries, top):
    """(query, rank, doc_id, score) by scoring all pairs."""
    terms = {i: terms_of(t) for i, t in docs}
    filled, length = sum(bool(t) for t in terms.values()), sum(map(len, terms.values()))
    asked = {}
    for q, text in queries:
        asked.setdefault(q, set()).update(terms_of(text))
    rows = []
    for q, words in asked.items():
        scores = []
        for i, found in terms.items():
            score = 0
            for w in words & set(found):
                df = sum(w in t for t in terms.values())
                m = 50 + (50 * len(found) * filled) // length
                tf = found.count(w)
                score += math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) * (
                    10**9 * tf // (1000 * tf + 20 * m))
            if score:
                scores.append((-score, i))
        rows += [(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def rows():
    # Texts made up for the test: common and rare words, copies (ties), and odd ones.
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeÄ7", k=rng.randint(1, 4))) for _ in range(150)]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 151), k=rng.randint(1, 80)))) for i in range(300)]
    docs += [(300 + i, docs[i % 7][1].upper() + "!") for i in range(60)]
    docs += [(900, None), (901, ""), (902, "?? --"), (903, "Don't [stop] at 7:30_x"), (904, "ab " * 5000)]
    queries = [(q, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for q in range(12)]
    queries += [(50, None), (51, "nowhere"), (None, "don stop x"), (3, "ab 7"), (3, "ab 7")]
    return docs, queries


@pytest.mark.parametrize("shard, block", [(2_000_000, 500_000), (300, 40)])
def test_best_documents(spark, rows, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", shard)
    docs, queries = rows
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, query string")
    asked = spark.createDataFrame([(q, t, 0) for q, t in queries], "item_id long, text string, rank int")
    got = ranked_search.search(frame.repartition(3), asked, top=10, block_terms=block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == best_documents(docs, queries, 10)


def test_empty_tables_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one"), (5, "one"), (6, "three")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert [(r["rank"], r.doc_id) for r in ranked_search.search(docs, asked).orderBy("rank").collect()] == [(1, 5), (2, 5)]
    assert ranked_search.search(docs.where("false"), asked).count() == 0
    assert ranked_search.search(docs, asked.where("false")).count() == 0
