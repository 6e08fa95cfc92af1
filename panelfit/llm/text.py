"""What the corpus jobs share: reading tables, keyed splits, word hashes and hashed n-gram features."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.sources import table_path

#: Hashed n-gram features per text.
FEATURES = 4096


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def remainder(key: str, modulus: int) -> Column:
    """CRC-32 of the key's text modulo ``modulus``: a split that depends on nothing but the key."""
    return F.crc32(F.col(key).cast("string")) % modulus


class WordHashes(dict):
    """64-bit hashes of words, remembered for up to ``limit`` of them (a bounded cache per task)."""

    def __init__(self, seed: int = 0, limit: int = 400_000):
        super().__init__()
        self.seed, self.limit = seed, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word, self.seed)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of MurmurHash3), so that sums of hashes spread evenly."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; a shorter text has one shingle, an empty one none."""
    n = max(len(hashes) - width + 1, min(len(hashes), 1))
    out = np.zeros(n, np.uint64)
    for k in range(min(width, len(hashes))):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return out


def ngram_frequencies(text: str, letters_only: bool = True) -> np.ndarray:
    """Square roots of the relative frequencies of hashed character pairs and triples (a unit vector, or zeros).

    With ``letters_only`` case is folded and whatever is not a letter counts as a space.
    """
    codes = np.frombuffer(f" {text.lower() if letters_only else text} ".encode("utf-32-le", "replace"), np.uint32)
    if letters_only:
        codes = np.where(_letters()[codes], codes, np.uint32(32))
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.bincount(pairs * np.uint32(0x165667B1) >> shift, minlength=FEATURES)
    counts += np.bincount(triples * np.uint32(0x165667B1) >> shift, minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def slices(batches: Iterable, size: int = 500):
    """Cut data frames into smaller ones, so that what a task derives from them stays small."""
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch[at : at + size]


def in_blocks(rows: Iterable, size: int = 256):
    """Cut a sequence into lists of at most ``size``, so that dense features never exist for a whole batch."""
    rows = list(rows)
    for at in range(0, len(rows), size):
        yield rows[at : at + size]
