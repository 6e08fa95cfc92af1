"""Interleave the sources of a corpus so that every stretch of it has the target mix.

Each source is cut into blocks of about equal size. In a fair schedule of one
slot per block, block i of a source with weight w is released at slot i / w and
due by slot (i + 1) / w. Serving the released block with the earliest deadline
keeps every source within one block of its due share at all times, however
long the corpus.

A source that runs out leaves its slots empty; the others go on at their
relative weights. Every document appears exactly once.

Texts are never shuffled. Documents fall into small cells by a hash; the sizes
of the cells, of which there are about ``CELLS`` to a block, are all that the
schedule needs, and what it gives back to each document.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.text import read
from panelfit.session import materialize

#: A corpus has no more blocks than this, apart from one begun for each source; blocks of a larger one are larger.
MOST_BLOCKS = 100_000
CELLS = 2
PLACE = ("block", "release", "deadline", "slot")


def fair_schedule(weights: Sequence[float], blocks: Sequence[int]) -> list[np.ndarray]:
    """The slots of each source's blocks: of the blocks released, the one with the earliest deadline comes first."""
    total = float(sum(weights))
    pace = [total / w for w in weights]
    slots = [np.zeros(n, np.int64) for n in blocks]
    waiting = [(0, k, 0) for k, n in enumerate(blocks) if n]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, k, i = heapq.heappop(waiting)
            heapq.heappush(ready, (due(pace[k], i), k, i))
        _, k, i = heapq.heappop(ready)
        slots[k][i] = slot
        if i + 1 < blocks[k]:
            heapq.heappush(waiting, (released(pace[k], i + 1), k, i + 1))
        slot += 1
    return slots


def released(pace, block):
    """First slot for a block of a source that is due one every ``pace`` slots."""
    return np.floor(block * pace).astype(np.int64)


def due(pace, block):
    """The slot by which the block has to have been served."""
    return np.ceil((block + 1) * pace).astype(np.int64)


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, key: str = "doc_id", text: str = "text",
                source: str = "source", block_bytes: int = 65_536, tempering: float = 0.5) -> DataFrame:
    """Add ``block``, ``release``, ``deadline`` and ``slot`` to documents; ordering by ``slot`` gives the mix.

    ``weights`` names the target share of every source (NULL is a source too); without them a source's weight is
    its size to the power ``tempering``. Blocks hold ``block_bytes`` of text, or more if there would be over
    ``MOST_BLOCKS`` of them, in an order shuffled by a hash; a longer document takes up the blocks it covers. NULL counts
    as empty text, and repeated rows stay together. Columns with the names of the new ones are replaced, all others
    kept.
    """
    spark, kept = docs.sparkSession, [c for c in docs.columns if c.lower() not in PLACE]
    name = F.col(source).cast("string").alias("name")
    at = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key), F.col(text)), 11) / F.lit(float(1 << 53))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    sized = materialize(docs.select(name, at.alias("at"), size.alias("size")))
    totals = sized.groupBy("name").agg(F.sum("size").alias("size")).toPandas()
    names = [None if pd.isna(s) else s for s in totals["name"]]
    weights = dict(zip(names, totals["size"] ** tempering)) if weights is None else weights
    if unknown := [s for s in names if s not in weights]:
        raise ValueError(f"no weight for the sources {sorted(map(str, unknown))[:5]}")
    if any(weights[s] <= 0 for s in names):
        raise ValueError("weights must be positive")
    block_bytes = max(block_bytes, -(-int(totals["size"].sum()) // MOST_BLOCKS))
    sources = [(s, k, int(n) * CELLS // block_bytes + 1) for k, (s, n) in enumerate(zip(names, totals["size"]))]
    sources = F.broadcast(spark.createDataFrame(sources, "name string, number int, cells long"))

    def in_cells(rows: DataFrame) -> DataFrame:
        numbered = rows.alias("r").join(sources.alias("s"), F.col("r.name").eqNullSafe(F.col("s.name")))
        return numbered.select("r.*", "number", F.floor(F.col("at") * F.col("cells")).alias("cell"))

    cells = in_cells(sized).groupBy("number", "cell").agg(F.sum("size").alias("size")).toPandas().sort_values(["number", "cell"])
    begin = cells.groupby("number")["size"].cumsum() - cells["size"]
    cells["block"] = begin // block_bytes
    blocks = (cells.groupby("number")["block"].max() + 1).tolist()
    slots = fair_schedule([weights[s] for s in names], blocks)
    pace = np.array([sum(weights[s] for s in names) / weights[s] for s in names])[cells["number"]]
    cells["release"], cells["deadline"] = released(pace, cells["block"]), due(pace, cells["block"])
    cells["slot"] = np.concatenate([np.zeros(0, np.int64), *[s[cells["block"][cells["number"] == k]] for k, s in enumerate(slots)]])
    plan = spark.createDataFrame(cells[["number", "cell", *PLACE]], "number int, cell long, block long, release long, deadline long, slot long")
    whole = in_cells(docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), name, at.alias("at")))
    return whole.join(F.broadcast(plan), ["number", "cell"]).select("doc.*", *PLACE)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the mix of all sources by the square root of their size."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", *PLACE)
