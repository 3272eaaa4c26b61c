"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (three and four
bytes within a word, with its edges), and a linear softmax on top gives a
probability for each language.  Both are trained together by stochastic
gradient descent.  Probabilities are calibrated on texts that training did not
see, and so is the confidence below which a text counts as none of the
languages.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerline.llm import tables
from ledgerline.llm.memory import releasing

UNDETERMINED = "und"
BUCKETS = 1 << 16
# Training texts per language at most; the fit needs no more, whatever the size of the corpus.
TEXTS_PER_LANGUAGE = 1_500
# ASCII letters are lower-cased, other ASCII characters separate words, other bytes stay.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
# Characters of a batch that are hashed at a time, to bound memory.
_CHUNK = 1 << 22


def subwords(text: bytes) -> np.ndarray:
    """Buckets of the subwords of a UTF-8 text, one for each place where one starts."""
    raw = _FOLD[np.frombuffer(b" " + text + b"    ", np.uint8)].astype(np.uint32)
    a, b, c, d = raw[:-3], raw[1:-2], raw[2:-1], raw[3:]
    three = (a << 16 | b << 8 | c) * np.uint32(0x9E3779B1)
    four = ((a << 24 | b << 16 | c << 8 | d) ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B)
    inside = (b != 32) & ((a != 32) | (c != 32))
    return np.concatenate([three[inside] >> 16, four[inside & (c != 32)] >> 16]).astype(np.int64)


@dataclass
class LanguageModel:
    """Scores of each bucket for each language, and the calibration."""

    languages: list[str]
    scores: np.ndarray  # buckets x languages: embeddings times output weights
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0  # a text whose calibrated probability is below counts as none of the languages

    def logits(self, text: bytes) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for start in range(0, len(text) or 1, _CHUNK):
            found = subwords(text[start:start + _CHUNK])
            n += len(found)
            counts = np.bincount(found, minlength=BUCKETS) if len(found) > BUCKETS else None
            total += self.scores[found].sum(axis=0) if counts is None else counts @ self.scores
        return total / max(n, 1) + self.bias

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        p = _softmax(self.logits(text) * self.sharpness)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dims: int = 16, epochs: int = 4,
          rate: float = 2.0, rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit embeddings and output weights to texts given as (buckets, counts).

    Every fifth text is kept for calibration: the sharpness that fits its
    labels best, and the confidence that all but the share ``rejected`` of
    the rightly predicted texts reach.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dims))
    weights, bias = np.zeros((dims, len(languages))), np.zeros(len(languages))
    target = np.array([languages.index(label) for label in labels])
    order = rng.permutation(len(texts))
    kept, fitted = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 5 else order
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fitted):
            found, counts = texts[i]
            share = counts / counts.sum()
            mean = share @ embeddings[found]
            error = _softmax(mean @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
            embeddings[found] -= step * np.outer(share, back)
    scores = embeddings @ weights
    logits = np.array([(texts[i][1] / texts[i][1].sum()) @ scores[texts[i][0]] + bias for i in kept])
    rows = np.arange(len(kept))
    sharpness = min((0.25, 0.5, 1, 2, 4, 8), key=lambda s: -np.log(
        _softmax(logits * s)[rows, target[kept]].clip(1e-12)).sum())
    p = _softmax(logits * sharpness)
    right = p.max(axis=1)[p.argmax(axis=1) == target[kept]]
    least = float(np.quantile(right, rejected)) if len(right) else 0.0
    return LanguageModel(languages, scores.astype(np.float32), bias, sharpness, least)


def fit(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on a sample of ``docs`` (doc_id, text, lang) of at most ``texts_per_language`` texts a language.

    Rows are chosen by a hash of ``doc_id``.  One task learns from the bucket
    counts of the sampled texts, which are bounded however long a text is, and
    only the model reaches Spark's driver.  Rows without a language or without
    subwords teach nothing.
    """
    labelled = docs.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return train([], [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("lang")]).select("doc_id", "lang", F.col("text").cast("binary"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [np.unique(subwords(text), return_counts=True) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "found": [a.astype(np.int32) for a, _ in pairs],
                                "counts": [b.astype(np.int32) for _, b in pairs]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (found := [batch[batch["found"].map(len) > 0] for batch in batches]):
            return
        rows = pd.concat(found).sort_values("doc_id")
        yield pd.DataFrame({"model": [pickle.dumps(train(list(zip(rows["found"], rows["counts"])), list(rows["lang"])))]})

    counted = sample.mapInPandas(releasing(features), "doc_id long, lang string, found array<int>, counts array<int>")
    learned = counted.repartition(1).mapInPandas(releasing(learn), "model binary").first()
    return pickle.loads(learned["model"]) if learned else train([], [])


def language(text: str, model: LanguageModel) -> Column:
    """Language of the text column as a struct: lang, score (0 to 1) and sure.

    Text that is NULL or has no letter is ``und`` with score 0.  ``sure`` is
    false for it and for texts below the model's least confidence.
    """
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.predict(t) if t is not None else (UNDETERMINED, 0.0) for t in texts]
            yield pd.DataFrame({"lang": [lang for lang, _ in found], "score": [p for _, p in found],
                                "sure": [lang != UNDETERMINED and p >= model.least for lang, p in found]})

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text).cast("binary"))
    return F.pandas_udf(releasing(predict), "lang string, score double, sure boolean")(lettered)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, sure.

    The model learns from the documents that are not held out.
    """
    docs = tables.read(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure"))
