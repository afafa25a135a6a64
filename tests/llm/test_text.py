"""Contamination, classifiers, page text, pieces, licences and token totals on small tables."""

import os
import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattflow.llm import contamination, licenses, main_text, pieces, quality, token_counts, toxicity

# All texts below are made up for the tests.
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("block_windows", [1000, 7])
def test_contamination_against_brute_force(spark, block_windows):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(12)] + ["É", "9"]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 16)))) for i in range(9)] + [(20, None), (21, "..."), (0, "W1")]
    docs = []
    for i in range(60):
        parts = rng.choices(words, k=rng.randint(0, 30))
        if i % 2:
            parts[3:3] = rng.choice(items[:9])[1].upper().replace("É", "É").split()
        docs.append((i, ", ".join(parts)))
    docs += [(99, None), (100, "")]
    want = {}
    for i, text in docs:
        own, hit, found = contamination.words_of((text or "").encode()), set(), set()
        for item, t in items:
            w = contamination.words_of((t or "").encode())
            for window in {tuple(w[k:k + 10]) for k in range(max(1, len(w) - 9))} if w else ():
                for s in range(len(own) - len(window) + 1):
                    if tuple(own[s:s + len(window)]) == window:
                        hit.update(range(s, s + len(window)))
                        found.add(str(item))
        want[i] = (len(own), len(hit), sorted(found))
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("found", F.lit("clash"))
    out = contamination.find_contamination(frame, spark.createDataFrame(items, "item_id long, text string"), "result",
                                           block_windows=block_windows).collect()
    assert {r.doc_id: (r.result.n_words, r.result.n_hit, r.result["items"]) for r in out} == want


def test_empty_benchmark_marks_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = contamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string"), "r").first()
    assert (row.r.n_words, row.r.n_hit) == (2, 0)


def _corpus(spark, bad, n=300):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghi", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=60)).capitalize() + "."
        rows.append((i, bad(rng, text) if i % 4 == 0 else text, int(i % 4 != 0), int(i % 4 == 0)))
    docs = spark.createDataFrame([*[(i, t) for i, t, *_ in rows], (None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good, toxic) for i, _, good, toxic in rows], "doc_id long, quality int, toxic int")
    return docs, labels, {i: good for i, _, good, _ in rows}


def test_quality_of_held_out_texts(spark):
    docs, labels, good = _corpus(spark, lambda rng, text: text.upper().replace(" ", "!! "))
    scorer = quality.fit_quality(docs, labels, learn=F.col("doc_id") < 200)
    rows = quality.score_quality(docs, scorer, "q").collect()
    held = [(r.q.score >= 0.5) == bool(good[r.doc_id]) for r in rows if r.doc_id in good and r.doc_id >= 200]
    assert len(rows) == docs.count() and all(0 <= r.q.score <= 1 for r in rows)
    assert sum(held) / len(held) > 0.95


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels), "q").first().q.score == pytest.approx(0.5)
    assert toxicity.score_toxicity(docs, toxicity.build_index(docs, labels), "t").first().t.score == 0


def test_toxicity_of_held_out_texts_and_exact_neighbours(spark):
    insults = ["zork", "blarg", "fneep", "quag"]
    docs, labels, good = _corpus(spark, lambda rng, text: " ".join([text, *rng.choices(insults, k=3)]))
    index = toxicity.build_index(docs, labels, learn=F.col("doc_id") < 200)
    rows = [r for r in toxicity.score_toxicity(docs, index, "t").collect() if r.doc_id in good and r.doc_id >= 200]
    assert all((r.t.score >= 0.3) == (not good[r.doc_id]) for r in rows)
    assert all(set(r.t.evidence) <= {i for i in range(200) if good[i] == good[r.doc_id]} for r in rows if not good[r.doc_id])
    assert all(r.t.evidence and set(r.t.evidence) <= set(range(200)) for r in rows)
    vectors = np.zeros((len(index.total), len(index.weight)))
    vectors[index.rows, np.repeat(np.arange(len(index.weight)), np.diff(index.starts))] = index.values
    for row in docs.where("doc_id >= 200 and doc_id < 300").collect():
        counts = Counter(index.words.terms[w] for w in contamination.words_of(row.text.encode()) if w in index.words.terms)
        vector = np.zeros(len(index.weight))
        for term, n in counts.items():
            vector[term] = (1 + np.log(n)) * index.weight[term]
        every = vectors @ (vector / np.linalg.norm(vector))
        cosines = index.cosines([np.array(list(counts.items()))])[0]
        assert cosines[:len(every)] == pytest.approx(every, abs=1e-5)
        order = (-every).argsort(kind="stable")
        need = index.total[order].cumsum().searchsorted(5)
        least = every[order[min(need, len(order) - 1)]]
        found = set(index.nearest(cosines, 5))
        assert {i for i in range(len(every)) if every[i] > least + 3e-5} <= found
        assert found <= {i for i in range(len(every)) if every[i] > 0 and every[i] >= least - 3e-5}


def test_toxicity_index_is_sent_in_few_bytes(spark):
    docs, labels, _ = _corpus(spark, lambda rng, text: text + " zork")
    index = toxicity.build_index(docs, labels)
    assert len(pickle.dumps(index)) < 7 * len(index.rows)
    lengths = np.bincount(index.rows, index.values.astype(float) ** 2)
    assert lengths == pytest.approx(np.ones(len(index.total)), abs=1e-5)


def test_toxicity_knows_rare_insults_beside_many_copies_of_a_long_text(spark):
    copied = " ".join(f"plain{i}" for i in range(600))
    rows = [(i, copied, 0) for i in range(400)]
    rows += [(400 + i, f"some words about day {i}", 0) for i in range(300)]
    rows += [(700 + i, f"some words about day {i} you zork", 1) for i in range(12)]
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in rows], (2000, "other words you zork"), (2001, "other words about day")],
                                 "doc_id long, text string")
    index = toxicity.build_index(docs, spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int"))
    found = {r.doc_id: r.t.score for r in toxicity.score_toxicity(docs, index, "t").where("doc_id >= 2000").collect()}
    assert len(index.words.terms) > 900 and found[2000] > 0.3 > found[2001]


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><div class="top menu"><a>Home</a> <a>News</a></div>
{open}<h1>A  title</h1><p>First &amp; <b>lo</b>ng paragraph<br>goes on here.<p>Short.{inner}<ul><li>One<li>Two</ul>{close}
<div id=comments><p>I like this page very much, thank you</p></div><footer>&copy; me</footer></body>"""


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<div class=text>", "</div>")])
def test_main_text(tags):
    page = PAGE.format(open=tags[0], close=tags[1], inner="<form>Your mail <input> <button>Go</button></form><aside>Ad</aside>")
    assert main_text.main_text(page) == "A title First & long paragraph goes on here. Short. One Two"


LONG = "A sentence of the article that goes on for a while. " * 20


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article><p>{}</article></div>", "<div id=page class=no-sidebar><p>{}</div>",
    "<div class=sidebar><article><p>{}</article></div>", "<form action=x><div><p>{}</div></form>",
    "<html><head><title>T</title><meta charset=utf-8><body><p>{}</body>", "<head><title>T</title><p>{}"])
def test_main_text_inside_wrappers_and_after_an_open_head(page):
    assert main_text.main_text(page.format(LONG)) == LONG.strip()


def test_main_text_beside_article_cards():
    cards = "".join(f"<article><h3>Other {i}</h3><p>Read on</article>" for i in range(4))
    assert main_text.main_text(f"<body><div><h1>Title</h1><p>{LONG}</div><section>{cards}</section>") == f"Title {LONG.strip()}"


@pytest.mark.parametrize("tags", [("<div>", "</div>"), ("<body>", "</body>")])
def test_main_text_goes_on_after_an_aside(tags):
    aside = "<aside><h3>More</h3><ul><li><a>One</a><li><a>Two</a></ul></aside>"
    page = f"{tags[0]}<p>{LONG * 4}</p>{aside}<p>The end is short.</p><p>Bye.</p>{tags[1]}"
    assert main_text.main_text(page) == f"{LONG * 4}The end is short. Bye."


@pytest.mark.parametrize("block, stays", [
    ('<p title="a hidden cost">{}</p>', True), ('<div class="flex hidden md:block">{}</div>', True),
    ('<div class="header"><h1>{}</h1></div>', True), ("<p hidden>{}</p>", False), ("<p hidden=''>{}</p>", False),
    ('<p data-x="1" style="color: red; display : none">{}</p>', False), ("<p aria-hidden=true>{}</p>", False),
    ('<p data-note="display: none">{}</p>', True), ("<p aria-hidden='false'>{}</p>", True)])
def test_only_hidden_blocks_are_left_out(block, stays):
    page = f"<body><nav>menu</nav><article>{block.format('Own words.')}<p>{LONG * 3}</p></article></body>"
    assert ("Own words." in main_text.main_text(page)) == stays


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "a < b"), (4, "<p>open"), (5, "<nav>menu")], "page_id long, html string")
    rows = main_text.extract_main_text(pages, "r").collect()
    assert {r.page_id: (r.r.text, r.r.n_chars) for r in rows} == {
        1: ("", 0), 2: ("", 0), 3: ("a < b", 5), 4: ("open", 4), 5: ("", 0)}


def test_pieces_round_trip_and_chunks_give_the_same_pieces(spark):
    import sentencepiece

    vocabulary = pieces.Vocabulary.load(MODEL)
    rng = random.Random(6)
    texts = ["", None, " ", "Hello  world \n", "▁ literal", "日本語 émoji 🙂", "x" * 300, "the quick brown fox " * 40,
             "".join(rng.choices("ab the ing 日\n", k=700)), "representation" * 60]
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string")
    whole = pieces.encode(docs, vocabulary, "ids")
    split = pieces.encode(docs, vocabulary, "ids", chunk_chars=50)
    first = {r.doc_id: r.ids for r in whole.collect()}
    rows = pieces.decode(split, vocabulary, "ids", "back").collect()
    assert len(rows) == len(texts) + 1
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in rows:
        assert r.back == (r.text or "")
        assert r.ids == first[r.doc_id]
        if "▁" not in r.back:
            assert r.ids == model.encode(r.back)


def test_chunks_cut_anywhere_give_the_model_s_ids():
    import sentencepiece

    vocabulary, model = pieces.Vocabulary.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(8)
    words = ["representation", "internationalisation", "the", "日本語", "aaaa", "\n", "12345", "🙂", "e", ""]
    for size in (16, 19, 33, 70):
        for glue in ("", " "):
            text = glue.join(rng.choices(words, k=80))
            whole = " " + text
            starts = [*range(0, len(whole) - size + 1, size), len(whole)]
            chunks = [(whole[max(s - vocabulary.reach, 0):s], whole[s:e], whole[e:e + vocabulary.reach])
                      for s, e in zip(starts, starts[1:])]
            states = pieces.boundary_states([vocabulary.transfer(*c) for c in chunks])
            found = [i for c, a, b in zip(chunks, states, states[1:]) for i in vocabulary.between(*c, a, b)]
            assert found == vocabulary.encode(text) == model.encode(text)
            assert [i for part in vocabulary.join(whole) for i in vocabulary.ids(part)] == found


def test_repeated_words_are_encoded_once():
    import sentencepiece

    vocabulary, model = pieces.Vocabulary.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    given = []

    class Counted:
        def encode(self, texts, **options):
            given.extend(texts)
            return model.encode(texts, **options)

    vocabulary.model = Counted()
    rng = random.Random(9)
    words = ["the", "representation", "日本語", "🙂", "\n", "a\nb", "", "1,234", "\0"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))).encode() for _ in range(300)] + [b"", b" ", b"the ", b"  the  "]
    for _ in range(2):
        assert [ids.tolist() for ids in vocabulary.encode_all(texts)] == [model.encode(t.decode()) for t in texts]
    assert sum(map(len, given)) < 1000
    odd = "▁ the ▁▁x".encode()
    assert vocabulary.decode_all(pa.array(vocabulary.encode_all([odd, b"the"]), pa.list_(pa.int32()))) == [odd, b"the"]


def test_licenses(spark):
    apache = licenses.TEMPLATES[1][1].split(" ")
    wrapped = "\n".join(" ".join(apache[i:i + 9]) for i in range(0, len(apache), 9))
    rows = [(1, "Some text.\nreleased under the MIT license\nMore."), (2, f"Intro\n\n{wrapped}\n\nEnd"), (3, None), (4, ""),
            (5, "The license of this film was released last year."), (1, "Released under the MIT License.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.kind, r.position, r.license) for r in found) == Counter(
        [(1, "line", 1, "MIT"), (1, "line", 0, "MIT"), (2, "block", 1, "Apache-2.0"),
         (2, "line", 2, "Apache-2.0")])  # the first line of the notice is itself one


def test_token_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    counter = token_counts.byte_pair_counter(RANKS)
    store = token_counts.TokenTotals(spark, str(tmp_path), "v1", counter)
    schema = "doc_id long, text string, source string, lang string"
    assert store.totals().count() == 0
    first = spark.createDataFrame([(1, "one two", "a", "en"), (2, "three", "a", "en"), (3, None, None, "de"), (None, "x", "b", "en")], schema)
    assert store.apply("first", first)
    assert not store.apply("first", first)
    assert store.apply("second", spark.createDataFrame([(1, "one two three four", "b", "en")], schema),
                       spark.createDataFrame([(2,), (77,)], "doc_id long"))
    count = lambda text: counter()([text.encode()])["tokens"][0]
    assert {(r.source, r.lang, r.documents, r.tokens, r.characters) for r in store.totals().collect()} == {
        (None, "de", 1, 0, 0), ("b", "en", 2, count("one two three four") + count("x"), 19)}
    assert count("one two three four") == 4
