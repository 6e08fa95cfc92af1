"""Quality classifier learned from positive and unlabelled documents.

Only good documents are marked as such; the rest of the web text is a blend of
good and bad. The unbiased risk of a classifier can still be written down: with
class prior p it is p * (loss of the positives as positive) plus the loss of
the unlabelled texts as negative, less p * (loss of the positives as negative).
The second part estimates a loss, so it cannot truly be below zero; when it falls there the
fit has begun to memorise, and the step goes the other way.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.text import FEATURES, in_blocks, ngram_frequencies, read, remainder

SURFACE = 16
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LETTERS = UPPER + UPPER.lower()


def _count(raw: bytes, which: bytes) -> int:
    return len(raw) - len(raw.translate(None, which))


def surface(text: str) -> list[float]:
    """Shares and averages, all roughly between 0 and 1, that tell running prose from menus, noise and repetition."""
    raw = text.encode("utf-8", "replace")
    words, lines = raw.split(), [x for x in text.split("\n") if x.strip()]
    n, size = max(len(words), 1), max(len(raw), 1)
    counts = Counter(words)
    letters = _count(raw, ASCII_LETTERS)
    upper = _count(raw, UPPER)
    return [
        np.log1p(len(words)) / 10, letters / size, upper / max(letters, 1),
        _count(raw, b"0123456789") / size, _count(raw, b"#*$%&|<>") / size * 5,
        _count(raw, b".,;:") / n, _count(raw, b"!?") / n,
        len(raw) / n / 20, len(counts) / n, max(counts.values(), default=0) / n,
        sum(c for c in counts.values() if c > 1) / n, len(lines) / n,
        len(set(lines)) / max(len(lines), 1), sum(x.rstrip()[-1] in ".!?…。！？\"'»”)" for x in lines) / max(len(lines), 1),
        (raw.count(b"http") + raw.count(b"@")) / n, 1.0 if not words else 0.0,
    ]


def features(text: str | None) -> np.ndarray:
    text = text or ""
    return np.append(ngram_frequencies(text, letters_only=False), np.float32(surface(text)))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that a text is a good one; NULL counts as an empty text."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            parts = [np.stack([features(x) for x in block]) @ self.weights + self.bias for block in in_blocks(texts)]
            margin = np.concatenate(parts).astype(float) if parts else np.zeros(0)
            return pd.Series(1 / (1 + np.exp(-np.clip(margin, -40, 40))))

        return scored(text)


def _sample(docs: DataFrame, keys: DataFrame, key: str, text: str, size: int) -> np.ndarray:
    """Features of the documents with the ``size`` keys of smallest hash."""
    packed = F.pandas_udf(lambda texts: texts.map(lambda x: features(x).astype(np.float16).tobytes()), "binary")
    chosen = keys.select(F.col(key).alias("key")).distinct().orderBy(F.xxhash64("key"), "key").limit(size)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    rows = [bytes(r.x) for r in texts.limit(size).select(packed("text").alias("x")).collect()]
    return np.frombuffer(b"".join(rows), np.float16).reshape(-1, FEATURES + SURFACE).astype(np.float32)


def fit_quality(docs: DataFrame, good: DataFrame, prior: float, key: str = "doc_id", text: str = "text",
                positives: int = 2000, unlabelled: int = 4000, steps: int = 400) -> QualityModel:
    """Minimise the non-negative risk over bounded samples of good and of all documents.

    ``good`` holds the keys of documents known to be good; all of ``docs`` are the unlabelled set, ``prior`` being
    the share of good ones among them. Without positives or documents, every text scores the prior.
    """
    prior = float(np.clip(prior, 0.01, 0.99))
    p, u = _sample(docs, good, key, text, positives), _sample(docs, docs, key, text, unlabelled)
    weights, bias = np.zeros(FEATURES + SURFACE, np.float32), float(np.log(prior / (1 - prior)))
    if not len(p) or not len(u):
        return QualityModel(weights, bias, prior)
    middle, spread = u.mean(0), np.append(np.full(FEATURES, 0.02, np.float32), np.maximum(u[:, FEATURES:].std(0), 0.02))
    p, u = (p - middle) / spread, (u - middle) / spread
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        at_p, at_u = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) for x in (p, u))
        as_negative = np.logaddexp(0, u @ weights + bias).mean() - prior * np.logaddexp(0, p @ weights + bias).mean()
        pull = lambda x, g: np.append(x.T @ g, g.sum()) / len(x)
        slope = pull(u, at_u) - prior * pull(p, at_p)
        slope = prior * pull(p, at_p - 1) + slope if as_negative >= 0 else -slope
        slope[:-1] += 1e-3 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.01 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - float(move[-1])
    return QualityModel(weights / spread, bias - float(middle @ (weights / spread)), prior)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from the labels of three quarters of the documents.

    The positives are the documents labelled good; the unlabelled set is all documents of that part, whatever
    their label. The share of good ones among the labelled rows is the class prior.
    """
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = remainder("doc_id", 4) == 2
    known = labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    model = fit_quality(docs.where(~held_out), known.where("quality = 1"), 0.5 if prior is None else prior)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
