"""Line-first cleaning: drop the lines that fail a rule, then the documents that lose too much.

A web page is seldom bad as a whole. Each line is held against rules for
punctuation, navigation and boilerplate; the failing ones go. What is left
decides about the document: one that loses more than a given share of its
characters was mostly furniture.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.text import read

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"
#: A line may end in one of these marks, with closing quotes or brackets after it.
SENTENCE_END = regex.compile(r"[.!?…。！？:;।؟][\"'”’»)\]]*\s*$")
NAVIGATION_MARK = regex.compile(r"(?:^|\s)(?:\||»|›|>|•|·|/|::)(?=\s|$)")
#: Phrases of page furniture that do not occur in running prose.
BOILERPLATE = regex.compile(
    r"(?i)\b(?:all rights reserved|privacy policy|terms of (?:use|service)|cookie policy|accept (?:all )?cookies|"
    r"enable javascript|click here|sign up|log ?in|subscribe to our|share on (?:facebook|twitter)|back to top|"
    r"skip to (?:main )?content|read more|lorem ipsum)\b"
)
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
OUTCOME = "n_lines long, n_failed_lines long, lost_share double, clean_text string"


def failed_rule(line: str) -> str | None:
    """Name of the first rule that a line breaks: punctuation, navigation or boilerplate.

    Blank lines break none.
    """
    raw = line.encode("utf-8", "replace")
    words = len(raw.split())
    if not words:
        return None
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    if len(NAVIGATION_MARK.findall(line)) * 8 >= words + 8:
        return "navigation"
    if symbols * 10 > len(raw) or line.count("!") * 4 > words + 4 or words < 4 and not SENTENCE_END.search(line):
        return "punctuation"
    if words < 30 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words inside repeated runs of three words."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(" \t\n\r\x0b\x0c"):
            repeated_lines += line in seen
            seen.add(line)
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    repeated_words = 0
    if len(words) > 2 and len(ids) < len(words):
        pairs = np.unique(codes[:-1] * len(ids) + codes[1:], return_inverse=True)[1]
        _, at, n = np.unique(pairs[:-1] * len(ids) + codes[2:], return_inverse=True, return_counts=True)
        starts = np.flatnonzero(n[at] > 1)
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[starts + k] = True
        repeated_words = int(covered.sum())
    blank = len(raw) - len(raw.translate(None, SPACE))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), len(text) - blank, symbols, repeated_lines, repeated_words


def cleaned(text: str) -> tuple[int, int, float, str]:
    """Lines with a word, how many of them fail, the share of characters lost, and the text without them."""
    lines = text.split("\n")
    verdicts = Counter()
    kept, lost, total = [], 0, 0
    for line in lines:
        size = len(line.strip())
        failed = failed_rule(line)
        total += size
        verdicts["lines"] += size > 0
        if failed:
            verdicts["failed"] += 1
            lost += size
        else:
            kept.append(line)
    return verdicts["lines"], verdicts["failed"], lost / max(total, 1), "\n".join(kept)


def apply_line_rules(text: Column) -> Column:
    """Struct with the measures of a whole text and the outcome of the line rules; NULL counts as empty."""

    @F.pandas_udf(f"{MEASURES}, {OUTCOME}")
    def applied(texts: pd.Series) -> pd.DataFrame:
        rows = [measures(x or "") + cleaned(x or "") for x in texts]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in f"{MEASURES}, {OUTCOME}".split(", ")])

    return applied(text)


def filter_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50,
                     max_repeated: float = 0.5, max_lost: float = 0.5) -> DataFrame:
    """One row per document: measures, line outcome, ``base_failed`` and ``kept``.

    A document fails outright with fewer than ``min_words`` words or more than ``max_repeated`` of them in
    repeated runs; otherwise it is kept if its failing lines hold no more than ``max_lost`` of its characters.
    """
    found = docs.select(F.col(key), apply_line_rules(F.col(text)).alias("found")).select(key, "found.*")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost_share") <= max_lost))


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its lines; the cleaned texts themselves are left out of this report."""
    return filter_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_failed_lines", "lost_share")
