"""Text quality from trusted positives and unlabelled web text.

Only good examples are trusted; no list of bad ones is needed.  A logistic
model over text-shape features is fitted by minimising the non-negative
unbiased risk of positive-unlabelled learning::

    prior * E_pos[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_pos[loss(-)])

``prior`` is the share of good texts in the corpus.  The second term estimates
the risk on bad texts from the unlabelled ones; it cannot truly be negative, so
where a batch drives it below zero the step goes the other way, which keeps
the model from overfitting.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.llm.batches import annotate, text_bytes

#: Bounds of the rows that the model is fitted on: trusted positives, and unlabelled documents.
SAMPLE_POSITIVES = 10_000
SAMPLE_UNLABELLED = 20_000
EPOCHS = 60
BATCHES = 20

#: Byte classes whose pairs describe the shape of a text; the last is everything not named.
CLASSES = [b" ", b"\t\r\n\x0b\x0c", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".", b",;:", b"!?",
           b"|", b"'\"-()", bytes(range(0x80, 0x100))]
N_CLASSES = len(CLASSES) + 1
WORD_FEATURES = 5
N_FEATURES = N_CLASSES * N_CLASSES + WORD_FEATURES


def _class_table() -> np.ndarray:
    table = np.full(256, N_CLASSES - 1, np.int32)
    for k, members in enumerate(CLASSES):
        table[list(members)] = k
    return table


CLASS_OF = _class_table()


def features(text: bytes) -> np.ndarray:
    """Shares of byte-class pairs, then length, repetition and word-length measures; all zero for an empty text."""
    out = np.zeros(N_FEATURES, np.float32)
    words = text.split()
    if not words:
        return out
    kinds = CLASS_OF[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_CLASSES + kinds[1:], minlength=N_CLASSES * N_CLASSES)
    out[:-WORD_FEATURES] = np.sqrt(pairs / max(1, len(text) - 1))
    n = len(words)
    out[-WORD_FEATURES:] = (np.log1p(n) / 10, sum(map(eq, words, words[1:])) / n, len(set(words)) / n,
                            np.log1p(n) * len(set(words)) / n / 10, min(len(text) / n, 50) / 50)
    return out


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = EPOCHS,
                     seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic model with the least non-negative risk (Adam steps)."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    centre, scale = both.mean(0), both.std(0) + 1e-3
    positive, unlabelled = (positive - centre) / scale, (unlabelled - centre) / scale
    positive, unlabelled = (np.c_[np.clip(x, -8, 8), np.ones(len(x))] for x in (positive, unlabelled))
    w = np.zeros(positive.shape[1])
    first, second, step = np.zeros_like(w), np.zeros_like(w), 0
    for _ in range(epochs):
        for p, u in zip(np.array_split(rng.permutation(len(positive)), BATCHES),
                        np.array_split(rng.permutation(len(unlabelled)), BATCHES)):
            if not len(p) or not len(u):
                continue
            xp, xu = positive[p], unlabelled[u]
            sp, su = _sigmoid(xp @ w), _sigmoid(xu @ w)
            bad_risk = -np.log(1 - su + 1e-9).mean() + prior * np.log(1 - sp + 1e-9).mean()
            good = prior * (xp.T @ (sp - 1)) / len(p)
            bad = xu.T @ su / len(u) - prior * (xp.T @ sp) / len(p)
            gradient = (good + bad if bad_risk >= 0 else -bad) + 1e-4 * w
            step += 1
            first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
            w -= 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1] / scale, float(w[-1] - (w[:-1] * centre / scale).sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sampled_features(documents: DataFrame, text: str) -> np.ndarray:
    def measure(batches):
        for batch in batches:
            rows = [features(t).tobytes() for t in text_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["features"])

    rows = documents.select(text).mapInArrow(measure, "features binary").collect()
    return np.frombuffer(b"".join(bytes(r.features) for r in rows), np.float32).reshape(-1, N_FEATURES).astype(float)


def _sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest hash of ``key``: the same ones at every run."""
    return df.orderBy(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), key).limit(n)


def fit_quality(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", learn: Column | None = None, positives: int = SAMPLE_POSITIVES,
                unlabelled: int = SAMPLE_UNLABELLED) -> Callable[[], Callable]:
    """A scorer for ``score_quality``, learnt from the labelled rows for which ``learn`` holds.

    The prior is the share of good texts among all those labelled rows.  The
    model sees at most ``positives`` trusted texts and ``unlabelled`` documents,
    drawn by hash from the whole corpus.  Without any trusted text or document
    every score is the prior, or 0.5 if that is unknown too.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    if learn is not None:
        known = known.where(learn)
    mean = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    prior = min(0.99, max(0.01, 0.5 if mean is None else mean))
    trusted = _sample(known.where(F.col(label) == 1).select(doc_id).distinct(), doc_id, positives)
    good = _sampled_features(documents.select(doc_id, text).join(F.broadcast(trusted), doc_id), text)
    drawn = _sample(documents.select(doc_id), doc_id, unlabelled).distinct()
    any_text = _sampled_features(documents.select(doc_id, text).join(F.broadcast(drawn), doc_id), text)
    if len(good) and len(any_text):
        weights, bias = fit_non_negative(good, any_text, prior)
    else:
        weights, bias = np.zeros(N_FEATURES), float(np.log(prior / (1 - prior)))

    def start():
        def score(texts: list[bytes]) -> dict[str, list]:
            return {"score": [float(_sigmoid(features(t) @ weights + bias)) for t in texts]}

        return score

    return start


def score_quality(documents: DataFrame, scorer: Callable, into: str, *, text: str = "text") -> DataFrame:
    """``documents`` with a struct column ``into`` whose ``score`` (0 to 1) is higher for better texts.

    Null and empty texts get the score of a text without any features.
    """
    return annotate(documents, text, into, [("score", pa.float64())], scorer)
