"""The Merkle manifest against one built on plain lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from wattflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place int"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree_of(digests):
    """The root, and each leaf's [(before, after)] on the way up."""
    at, paths = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for k, i in enumerate(at):
            start = i // 3 * 3
            paths[k].append(("".join(digests[start:i]), "".join(digests[i + 1:start + 3])))
            at[k] = i // 3
        digests = [h("".join(digests[i:i + 3])) for i in range(0, len(digests), 3)]
    return digests[0], paths


def expected(rows, text_now):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0], leaf_of(r))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf_of(r) for r in groups[s]]) for s in names}
    root, tops = tree_of([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for r, path in zip(groups[s], trees[s][1]):
            node = leaf_of((*r[:4], text_now(r)))
            for before, after in path + top:
                node = h(before + node + after)
            out.append((r[0], leaf_of(r), trees[s][0], root, h("".join(b + a for b, a in path + top)), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_over_one_or_many_superblocks(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    # Rows made up for the test: a large source, small ones, none, nulls, repeated rows and clashing names.
    rows = [(i, "hot", "en", i, f"line {i}\nend" if i % 4 else None, "t", 1) for i in range(100)]
    rows += [(200 + i, f"s{i % 11}", None, None, "ä\n" * (i % 3), None, None) for i in range(40)]
    rows += [(500, None, "de", 3, "", "t", 0), (501, None, "de", 3, "a\nb", "t", 0), (7, "hot", "en", 7, "line 7\nend", "t", 1)]
    rows += [(600, "", "de", 3, "x", "t", 0), (601, "É", "de", 3, "\n", "t", 0)]
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = manifest.verify_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), now={"text": changed}).collect()
    want = expected(rows, lambda r: r[4].replace("\n", "") if r[4] and r[0] % 2 == 0 else r[4])
    assert sorted(map(tuple, got)) == want
    assert {r.verified for r in got} == {True, False}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None, None, None)], SCHEMA)
    row = manifest.verify_rows(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == h("1:1----") and row.verified
    assert row.proof_sha256 == h("")
    assert manifest.verify_rows(one.where("false")).count() == 0
