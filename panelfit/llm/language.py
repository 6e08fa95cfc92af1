"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One logistic classifier per bit, over
hashed character pairs and triples, tells which side of that bit a text is
on. Decoding adds up, for every language, the logistic losses of its whole
codeword, so that a confident bit outweighs doubtful ones; the language with
the smallest loss wins. A text whose two best codewords lie close together is
flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.llm.text import FEATURES, in_blocks, ngram_frequencies, read, remainder

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
RESULT = "lang_pred string, score double, runner_up string, ambiguous boolean"


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """Codewords of +1 and -1, one row per language.

    Up to seven languages get every distinct way to cut them in two; more get
    the best of 200 random codes by least distance between two codewords.
    """
    if languages <= 7:
        cuts = np.arange(1, 2 ** max(languages - 1, 0))
        return np.where(cuts >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, best, width = np.random.default_rng(seed), None, 8 * int(np.ceil(np.log2(languages)))
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, width))
        apart = (width - code @ code.T) // 2 + width * np.eye(languages, dtype=int)
        if best is None or apart.min() > best[0]:
            best = apart.min(), code
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    margin: float

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best and second-best language, probability of the best, and whether they are close."""
        bits = features @ self.weights + self.bias
        loss = np.stack([np.logaddexp(0, -bits * word).sum(1) for word in self.code], 1)
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        chance /= chance.sum(1, keepdims=True)
        order = np.argsort(-chance, 1, kind="stable")
        first, second = order[:, 0], order[:, min(1, len(self.languages) - 1)]
        rows = np.arange(len(features))
        close = (chance[rows, first] - chance[rows, second] < self.margin) & (len(self.languages) > 1)
        return first, second, chance[rows, first], close

    def predict(self, text: Column) -> Column:
        """Struct of ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` for a text column.

        NULL and texts without a letter are ``und`` with score 0 and not ambiguous.
        """

        @F.pandas_udf(RESULT)
        def predicted(texts: pd.Series) -> pd.DataFrame:
            out = []
            for block in in_blocks(texts):
                known = [i for i, x in enumerate(block) if x is not None and LETTER.search(x)]
                rows = [(UNDETERMINED, 0.0, None, False)] * len(block)
                if known and self.languages:
                    found = self.decode(np.stack([ngram_frequencies(block[i]) for i in known]))
                    for i, a, b, p, close in zip(known, *found):
                        rows[i] = self.languages[a], float(p), self.languages[b] if a != b else None, bool(close)
                out += rows
            return pd.DataFrame(out, columns=["lang_pred", "score", "runner_up", "ambiguous"])

        return predicted(text)


def _training_rows(texts: pd.Series) -> pd.Series:
    """Features of each whole text and of a short passage from its middle, as 16-bit floats."""

    def both(text: str) -> bytes:
        words = text.split()
        some = " ".join(words[len(words) // 2 :][: 3 + len(text) % 10])
        return np.stack([ngram_frequencies(text), ngram_frequencies(some)]).astype(np.float16).tobytes()

    return texts.map(both)


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                  per_language: int = 600, margin: float = 0.1, steps: int = 300) -> LanguageModel:
    """Fit the classifiers on at most ``per_language`` texts of each language, chosen by a hash of the key.

    Rows with a NULL label or text, or a text without a letter, teach nothing. The sample is all that reaches the
    driver: two rows of 8 KB for each text.
    """
    rank = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    keys = usable.select(F.col(key).alias("key"), F.col(label).alias("label"))
    # Only a few times the wanted number of keys are ranked, however frequent a language is.
    share = keys.groupBy("label").agg((F.lit(4.0 * per_language) / F.count("*")).alias("share"))
    drawn = keys.join(F.broadcast(share), "label").where(F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    chosen = drawn.distinct().withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= per_language)
    texts = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    features = F.pandas_udf(_training_rows, "binary")
    sample = texts.join(F.broadcast(chosen.select("key", "label")), ["key", "label"]).where("text IS NOT NULL")
    rows = sample.select("label", features("text").alias("x")).toPandas()
    languages = sorted(rows["label"].unique())
    code = codewords(len(languages))
    weights, bias = np.zeros((FEATURES, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    if len(rows) and code.shape[1]:
        x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
        which = np.repeat(np.searchsorted(languages, rows["label"]), 2)
        share = 1 / np.bincount(which)[which]
        share = (share / share.sum()).astype(np.float32)[:, None]
        target = code[which].astype(np.float32)
        for step in range(steps):  # gradient descent on the logistic losses of all bits at once
            pull = share * target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30)))
            weights += 60 * (x.T @ pull - 1e-6 * weights)
            bias += pull.sum(0)
    return LanguageModel(languages, code, weights, bias, margin)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key and what ``LanguageModel.predict`` says of its whole text."""
    return docs.select(F.col(key), model.predict(F.col(text)).alias("said")).select(key, "said.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = remainder("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runner_up", "ambiguous")
