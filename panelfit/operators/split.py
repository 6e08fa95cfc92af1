"""Repeatable train/test splits, folds and samples, from key hashes or by whole groups.

``DataFrame.randomSplit`` depends on partitioning and row order; these
assignments depend only on each row's key (:mod:`panelfit.functions.keyhash`),
so they are stable across runs, engines and cluster sizes, and adding rows
never moves an existing row. They are projections: no shuffle, no sort. Only
folds of whole groups depend on the other rows, since they have to be of like size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.columns import ROW_KEY
from panelfit.functions.keyhash import fraction_threshold, key_bucket, key_fold
from panelfit.operators.ranking import ranked


def with_bucket(
    df: DataFrame, salt: str = "split", key: Sequence[str] = ROW_KEY, seed: int = 42, name: str = "bucket"
) -> DataFrame:
    return df.withColumn(name, key_bucket(salt, key, seed))


def with_part(
    df: DataFrame, train_fraction: float = 0.8, salt: str = "split", key: Sequence[str] = ROW_KEY, seed: int = 42
) -> DataFrame:
    """Add ``bucket`` and ``part`` ('train' when bucket < fraction * 10000, else 'test')."""
    bound = fraction_threshold(train_fraction)
    bucket = key_bucket(salt, key, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "part", F.when(F.col("bucket") < bound, F.lit("train")).otherwise(F.lit("test"))
    )


def keyed_split(
    df: DataFrame, train_fraction: float = 0.8, salt: str = "split", key: Sequence[str] = ROW_KEY, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(train, test) by key hash: a row is in training when its bucket is below fraction * 10000."""
    bound = fraction_threshold(train_fraction)
    bucket = key_bucket(salt, key, seed)
    return df.where(bucket < bound), df.where(bucket >= bound)


def split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, keys: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Two-way split: by key hash when ``keys`` is given (repeatable), else ``randomSplit``.

    ``randomSplit`` depends on partitioning and row order, so only keyed
    splits can be reproduced by another engine or another cluster size.
    """
    total = float(sum(weights))
    if keys is None:
        train, test = df.randomSplit([w / total for w in weights], seed)
        return train, test
    return keyed_split(df, weights[0] / total, "split", keys, seed)


def keyed_sample(
    df: DataFrame, fraction: float, salt: str = "sample", key: Sequence[str] = ROW_KEY, seed: int = 42
) -> DataFrame:
    """Rows whose key-hash bucket is below fraction * 10000; membership is a property of the key alone."""
    return df.where(key_bucket(salt, key, seed) < fraction_threshold(fraction))


def with_fold(
    df: DataFrame, k: int, salt: str = "fold", key: Sequence[str] = ROW_KEY, seed: int = 42, name: str = "fold"
) -> DataFrame:
    """Add an int fold 0..k-1 from the key hash, usable as CrossValidator's foldCol."""
    if k < 2:
        raise ValueError("k-fold needs at least two folds")
    return df.withColumn(name, key_fold(k, salt, key, seed))


def with_group_fold(df: DataFrame, k: int, group: str, name: str = "fold") -> DataFrame:
    """Add an int fold 0..k-1 that all rows of a group share, for tests on groups a model has never seen.

    Groups are dealt to the folds in order of their size, so the sizes of any two folds differ by no more than the
    largest group has rows.
    """
    sizes = df.groupBy(F.col(group).alias("_group")).count()
    dealt = ranked(sizes, [F.desc("count"), F.asc("_group")], "_place")
    folds = dealt.select("_group", F.pmod("_place", F.lit(k)).cast("int").alias(name))
    return df.join(folds, F.col(group).eqNullSafe(F.col("_group"))).select(*df.columns, name)
