"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most r of their 64 bits differ in at most
r/2 bits in one of their halves. So each fingerprint sends out every variant of each
half within that radius; the halves of two near fingerprints meet in the same
variant. What meets is verified on all 64 bits, and the links that hold make
up the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.components import connected_components
from panelfit.llm.text import read
from panelfit.session import materialize

HALF = 32


def simhash(text: str | None, width: int = 3) -> int:
    """64-bit fingerprint: each bit is the majority of that bit over the XXH64 hashes of all word shingles.

    A text shorter than a shingle counts as one; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 50_000):
        ones += np.unpackbits(hashes[at : at + 50_000].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""
    return F.pandas_udf(lambda texts: pd.Series([simhash(x, width) for x in texts], dtype="int64"), "long")(text)


def meeting_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links within each run of equal keys, as positions.

    Every pair of a run is compared, at growing distance within it, but only pairs that are not connected yet
    become links: a run of n fingerprints gives n - 1 links at most.
    """
    root = np.arange(len(keys))
    at, gap, links = root[:-1], 1, []
    while len(at := at[at + gap < len(keys)]) and len(at := at[keys[at] == keys[at + gap]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= max_bits]
        near = near[root[near] != root[near + gap]]
        for i in near.tolist():
            a, b = sorted((root[i], root[i + gap]))
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + gap))
        while len(near) and (root != root[root]).any():
            root = root[root]
        gap += 1
    found = np.array(links, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _verified(max_bits: int):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last run of a batch may go on in the next
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            keys = rows["variant"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held, rows = rows[cut:], rows[:cut]
            yield linked(rows)
        if held is not None:
            yield linked(held)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        a, b = meeting_links(rows["variant"].to_numpy(), rows["print"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return verify


def _ball(half: Column, radius: int, tag: int) -> Column:
    """All variants of half a fingerprint within ``radius`` bits, marked with which half it is."""
    flips = [tag + sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(HALF), n)]
    return F.transform(F.lit(flips).cast("array<long>"), half.bitwiseXOR)


def group_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Add ``component`` to rows of ``id`` and ``print``: the smallest id reachable over links of ``max_bits``.

    Documents of equal fingerprint are one node throughout, however many they are.
    """
    nodes = materialize(prints.groupBy("print").agg(F.min("id").alias("id")))
    low, high = F.col("print").bitwiseAND((1 << HALF) - 1), F.shiftrightunsigned("print", HALF)
    halves = F.concat(_ball(low, max_bits // 2, 0), _ball(high, max_bits // 2, 1 << HALF))
    variants = nodes.select("id", "print", F.explode(halves).alias("variant"))
    meeting = variants.repartition("variant").sortWithinPartitions("variant")
    groups = connected_components(meeting.mapInPandas(_verified(max_bits), "a long, b long"))
    named = nodes.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "print")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Key, ``print`` and ``component`` of every document with a non-NULL integer key.

    Texts without words, NULL among them, share fingerprint zero and so one group. Repeated rows stay repeated.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), fingerprint(F.col(text), width).alias("print"))
    return group_fingerprints(materialize(rows), max_bits).select(F.col("id").alias(key), "print", "component")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document (3-word shingles, up to 3 differing bits)."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
