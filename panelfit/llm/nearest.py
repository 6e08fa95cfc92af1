"""The best matches of many query vectors among all vectors, exactly, by tiled matrix products.

Vectors are packed into tiles. A cell of the search holds a few tiles of
queries and a shard of the others, and finds the best matches of each query in
each tile with one matrix product. The short lists of the shards are then
merged in a tree. Components are made whole numbers first, so that scores are
exact and ties are real, whatever the order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.text import read
from panelfit.session import materialize

#: Components in a tile of vectors, and in one of queries.
TILE, QUERY_TILE = 1 << 18, 1 << 14
#: Tiles of vectors in a shard, tiles of queries that meet it in one cell, and short lists that are merged at a time.
SHARD, GROUP, FAN_IN = 64, 16, 16
#: Below this, whole numbers are exact in floating point.
EXACT = 2.0**53


def _packed(components: int, levels: int):
    """Tiles of whole-numbered vectors of one length in order of their ids, without repeated rows."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch = batch.sort_values("id", kind="stable")
            lengths = batch["vector"].map(len).to_numpy(np.int64)
            for length in np.unique(lengths):
                alike, step = batch[lengths == length], max(1, components // max(length, 1))
                for at in range(0, len(alike), step):
                    ids = alike["id"].to_numpy(np.int64)[at : at + step]
                    with np.errstate(over="ignore"):
                        x = np.floor(np.stack(alike["vector"][at : at + step]).astype(np.float64) * levels)
                    once = ~pd.DataFrame({"id": ids, "x": [row.tobytes() for row in x]}).duplicated().to_numpy()
                    ids, x = (a[once & np.isfinite(x).all(1)] for a in (ids, x))
                    kind = "f4" if np.abs(x).max(initial=0) <= 1 << 24 else "f8"
                    yield pd.DataFrame({"tile": [tile], "length": [length], "kind": [kind], "ids": [ids.tobytes()], "x": [x.astype(kind).tobytes()]})
                    tile += 1

    return pack


def _unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row.ids, np.int64)
    return ids, np.frombuffer(row.x, row.kind).reshape(len(ids), row.length).astype(np.float64)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-numbered rows as 64-bit integers; those beyond the range take its nearest end."""
    with np.errstate(over="ignore", invalid="ignore"):
        products, sizes = a @ b.T, [np.sqrt((x * x).sum(1)) for x in (a, b)]
        unsure = np.argwhere(np.outer(*sizes) >= EXACT) if sizes[0].max(initial=0) * sizes[1].max(initial=0) >= EXACT else ()
        products = products.astype(np.int64)
    ends = np.iinfo(np.int64)
    for i, j in unsure:
        exact = sum(int(x) * int(y) for x, y in zip(a[i], b[j]))
        products[i, j] = min(max(exact, ends.min), ends.max)
    return products


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Mask of the ``k`` highest values of each row; of equal ones, the leftmost."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
    above, level = scores > least, scores == least
    return above | (level & (np.cumsum(level, axis=1, dtype=np.int32) <= k - above.sum(1, keepdims=True)))


def _merged(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query, with their ``rank``; ties go to the smaller id, repeated rows count once."""
    rows = rows.iloc[np.lexsort((rows["id"], ~rows["score"], rows["query"]))]
    rows = rows[~rows.duplicated(["query", "id", "score"])]
    rows = rows.assign(rank=rows.groupby("query").cumcount() + 1)
    return rows[rows["rank"] <= k]


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                 levels: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query``, ``rank`` from 1, ``id`` and ``score``.

    Components x count as floor(``levels`` * x). Ties go to the smaller id. A query does not match rows with its own id
    and is compared with vectors of its own length. Keys must be integers; rows that repeat id and vector
    count once. NULL keys, NULL vectors and vectors with NULL or infinite components or NaN take no part.
    """

    def tiles(rows: DataFrame, components: int) -> DataFrame:
        rows = rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
        return materialize(rows.mapInPandas(_packed(components, levels), "tile long, length long, kind string, ids binary, x binary"))

    asked, others = tiles(queries.select(key, vector).distinct(), QUERY_TILE), tiles(vectors, TILE)
    n = others.count()
    shards = max(-(-n // SHARD), min(n, vectors.sparkSession.sparkContext.defaultParallelism), 1)
    groups = max(-(-asked.count() // GROUP), 1)

    def dealt(tiles: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part: Column = F.pmod(F.xxhash64("tile"), F.lit(parts)).cast("long").alias(own)
        return tiles.select("*", part, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"tile": [], "shard": [], "query": [], "id": [], "score": []}, dtype=np.int64)]
        for q in left.itertuples():
            names, x = _unpacked(q)
            lists = []
            for c in right.itertuples():
                ids, y = _unpacked(c)
                scores, own = inner_products(x, y), names[:, None] == ids
                scores[own] = np.iinfo(np.int64).min
                i, j = np.nonzero(best_columns(scores, k) & ~own)
                lists.append(pd.DataFrame({"tile": q.tile, "shard": q.shard, "query": names[i], "id": ids[j], "score": scores[i, j]}))
            if lists:
                found.append(_merged(pd.concat(lists), k).drop(columns="rank"))
        return pd.concat(found)

    cell = ["length", "group", "shard"]
    lists = dealt(asked, "group", groups, "shard", shards).groupBy(cell).cogroup(
        dealt(others, "shard", shards, "group", groups).groupBy(cell)).applyInPandas(search, "tile long, shard long, query long, id long, score long")
    schema = "tile long, shard long, query long, id long, score long, rank int"
    while True:
        shards = -(-shards // FAN_IN)
        lists = lists.groupBy("tile", F.floor(F.col("shard") / FAN_IN).alias("part")).applyInPandas(
            lambda rows: _merged(rows, k).assign(shard=rows["shard"] // FAN_IN), schema)
        if shards == 1:
            return lists.select("query", "rank", "id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, among all embeddings, of every hundredth one."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = best_matches(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
