"""Token counts of whole texts under a public tokenizer, without shuffling a single word.

Every tokenizer here splits at white space first, so a text's count is the sum
over its white-space-separated words. Two tiers hold the counts of words: a
broadcast table of the words that are frequent in the corpus, and a bounded
cache in each worker for the rest. Only what both miss is encoded.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelfit.llm.text import read

#: Controls that Python takes for white space and Unicode does not.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


class TokenLengths(dict):
    """Tokens per word: the frequent words always, others up to ``limit`` at a time."""

    def __init__(self, definition: str, frequent: tuple[str, ...], limit: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit
        self.frequent = {word: self.encoded(word) for word in frequent}
        self.update(self.frequent)

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        n = self.encoded(word)
        if len(word) <= 64:
            if len(self) >= self.limit + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if SEPARATORS.search(text):
            return self.encoded(text)
        return sum(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def token_lengths(definition: str, frequent: tuple[str, ...]) -> TokenLengths:
    """One table per worker process, kept from task to task."""
    return TokenLengths(definition, frequent)


def frequent_words(docs: DataFrame, text: str = "text", share: float = 1e-5) -> tuple[str, ...]:
    """Words that make up at least ``share`` of some batch of texts, at most ``1 / share`` of them.

    A word with that share of the corpus has it in at least one batch, so none is missed.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: Counter[str] = Counter()
            for x in batch["text"].dropna():
                words.update(x.split())
            least = max(2, share * words.total())
            yield pd.DataFrame([(w, n) for w, n in words.items() if n >= least and len(w) <= 64], columns=["word", "n"])

    found = docs.select(F.col(text).alias("text")).mapInPandas(counted, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(int(1 / share))
    return tuple(r.word for r in top.collect())


def token_counter(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """Column with the number of tokens of ``text``; NULL counts as an empty text.

    The tokenizer's definition and the frequent words are broadcast, so workers need no file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tables = docs.sparkSession.sparkContext.broadcast((f.read(), frequent_words(docs, text)))

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        lengths = token_lengths(*tables.value)
        return pd.Series([lengths.count(x) for x in texts], dtype="int64")

    return counted(F.col(text))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                    limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = read(spark, data_dir, "documents")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", n_bytes, token_counter(docs, path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
