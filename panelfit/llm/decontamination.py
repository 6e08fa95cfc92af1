"""Find passages of test sets in training documents with an FM-index per shard.

Texts become sequences of words. A shard's words are indexed by the
Burrows-Wheeler transform with a wavelet matrix for ranks; every test window
is looked up at once by backward search, its occurrences are located through
sampled suffix positions, and overlapping occurrences merge into spans.

Before indexing, words that no test item has become separators, and stretches
too short for any window go. That loses no occurrence and leaves little text
to index.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelfit.llm.text import read
from panelfit.session import materialize

WINDOW = 13
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes(c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
WORD = regex.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")
RESULT = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class FMIndex:
    """Full-text index over a sequence of small positive integers; 0 separates stretches."""

    def __init__(self, symbols: np.ndarray, step: int = 16):
        text = np.append(symbols.astype(np.int64) + 1, 0)
        order = self._suffixes(text)
        self.last = text[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(text)))
        self.sampled = order % step == 0
        self.position = order[self.sampled]
        self.sample_rank = np.append(0, np.cumsum(self.sampled))
        self.levels, column = [], self.last
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = column >> bit & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)).astype(np.int32), len(text) - int(ones.sum())))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling."""
        rank, width = np.unique(text, return_inverse=True)[1], 1
        while True:
            after = np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))
            key = rank * (len(text) + 1) + after
            order = np.argsort(key, kind="stable")
            fresh = np.append(0, np.cumsum(np.diff(key[order]) > 0))
            rank = np.empty_like(fresh)
            rank[order] = fresh
            if fresh[-1] == len(text) - 1:
                return order
            width *= 2

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = symbol >> bit & 1 == 1
            at = np.where(up, zeros + ones[at], at - ones[at])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return at - start

    def find(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of all patterns (rows, padded on the left), as pattern numbers and text positions."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        for back in range(1, patterns.shape[1] + 1):
            on = np.flatnonzero((lengths >= back) & (low < high))
            symbol = patterns[on, -back].astype(np.int64) + 1
            known = symbol < len(self.before) - 1
            low[on[~known]] = high[on[~known]] = 0
            on, symbol = on[known], symbol[known]
            low[on] = self.before[symbol] + self.rank(symbol, low[on])
            high[on] = self.before[symbol] + self.rank(symbol, high[on])
        counts = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(patterns)), counts)
        row = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        walked, found = np.zeros_like(row), np.zeros_like(row)
        left = np.arange(len(row))
        while len(left):
            here = row[left]
            done = self.sampled[here]
            found[left[done]] = self.position[self.sample_rank[here[done]]] + walked[left[done]]
            left, here = left[~done], here[~done]
            row[left] = self.before[self.last[here]] + self.rank(self.last[here], here)
            walked[left] += 1
        return which, found


class ItemWindows:
    """The distinct windows of a set of test items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            seq = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(len(seq) - width + 1, min(len(seq), 1))):
                owners.setdefault(tuple(seq[at : at + width]), set()).add(item)
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.patterns = np.zeros((len(owners), width), np.int64)
        for row, window in enumerate(owners):
            self.patterns[row, width - len(window) :] = window
        self.owners = [sorted(x) for x in owners.values()]

    def search(self, shard: list[list[bytes]]) -> list[tuple[list[dict], list[str]]]:
        """Merged spans of words and the items found, for each text of a shard."""
        sizes = np.array([len(x) + 1 for x in shard])
        starts = np.cumsum(sizes) - sizes
        codes = np.zeros(int(sizes.sum()), np.int64)
        for at, words in zip(starts, shard):
            codes[at : at + len(words)] = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], codes > 0, [0]]).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        long = end - begin >= (self.lengths.min() if len(self.lengths) else len(codes) + 1)
        begin, end = begin[long], end[long]
        out: list[tuple[list[dict], list[str]]] = [([], []) for _ in shard]
        if not len(begin):
            return out
        size = end - begin + 1  # each stretch with the separator after it
        origin = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
        which, at = FMIndex(codes[origin]).find(self.patterns, self.lengths)
        at = origin[at]
        cover = np.bincount(at, minlength=len(codes) + 1) - np.bincount(at + self.lengths[which], minlength=len(codes) + 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(cover) > 0, [0]]).astype(np.int8)))
        for b, e in edges.reshape(-1, 2):
            doc = int(np.searchsorted(starts, b, "right")) - 1
            out[doc][0].append({"start": int(b - starts[doc]), "end": int(e - starts[doc])})
        pairs = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, which]), axis=1).T
        items: dict[int, set[str]] = {}
        for doc, window in pairs.tolist():
            items.setdefault(doc, set()).update(self.owners[window])
        for doc, found in items.items():
            out[doc][1].extend(sorted(found))
        return out


def _searched(windows, text: Column, shard_words: int) -> Column:
    @F.pandas_udf(RESULT)
    def searched(texts: pd.Series) -> pd.DataFrame:
        rows, shard, size = [], [], 0

        def flush() -> None:
            rows.extend((len(w), *found) for w, found in zip(shard, windows.value.search(shard)))
            shard.clear()

        for x in texts:
            words = words_of(x)
            if shard and size + len(words) > shard_words:
                flush()
                size = 0
            shard.append(words)
            size += len(words)
        if shard:
            flush()
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return searched.asNondeterministic()(text)  # so that a filter on the result doesn't search twice


def find_passages(docs: DataFrame, tests: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, shard_words: int = 250_000,
                  block_bytes: int = 32_000_000) -> DataFrame:
    """Add a column ``found`` to documents: words in all, merged spans of words inside test windows, items found.

    A window is ``window`` consecutive words of an item; a shorter item is one window, an empty one none. Items of
    NULL text are ignored; those with a NULL id mark spans under the name ``null``. Test sets larger than
    ``block_bytes`` are searched block by block, so that what is broadcast stays bounded. An input column named
    ``found`` (or, with several blocks, ``more``) is replaced.
    """
    sc = docs.sparkSession.sparkContext
    tests = tests.select(F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("item"), F.col(item_text).alias("text"))
    tests = tests.where("text IS NOT NULL")
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    out = docs
    for k in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        windows = sc.broadcast(ItemWindows([tuple(r) for r in rows], window))
        found = _searched(windows, F.col(text), shard_words)
        if k:
            out = materialize(out).withColumn("more", found)  # one block in memory at a time
            found = F.struct(F.col("found.n_words").alias("n_words"),
                             _merged(F.concat("found.spans", "more.spans")).alias("spans"),
                             F.array_union("found.items", "more.items").alias("items"))
        out = out.withColumn("found", found)
    return out.drop("more") if blocks > 1 else out


def _merged(spans: Column) -> Column:
    """Union of spans of words, in order."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        before = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
                      F.concat(before, F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def n_hit() -> Column:
    """Words of a document inside test windows."""
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(least: int = 20) -> Column:
    """Whether at least one in ``least`` words of a document lies inside test windows."""
    return (n_hit() > 0) & (least * n_hit() >= F.col("found.n_words"))


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the given spans of words and what stands between those words."""

    def cut(text: str | None, found) -> str | None:
        if text is None or not len(found):
            return text
        at = [m.span() for m in WORD.finditer(text)]
        parts, done = [], 0
        for s in found:
            parts.append(text[done : at[s["start"]][0]])
            done = at[s["end"] - 1][1]
        return "".join([*parts, text[done:]])

    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is copied from the benchmark's items, and from which."""
    found = find_passages(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    names = F.sha2(F.array_join(F.array_sort("found.items"), ","), 256)
    return found.select("doc_id", "found.n_words", n_hit().alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        names.alias("items_sha256"), contaminated().alias("contaminated"))
