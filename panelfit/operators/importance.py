"""How much a fitted model relies on each feature: its error once that feature's values are shuffled.

Works for any model, linear or trees, and needs no further fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.operators.ranking import ranked


def with_shuffled_features(rows: DataFrame, features: Sequence[str], key: Sequence[str], by: str, seed: int = 42) -> DataFrame:
    """Every row as it is (``shuffled`` is NULL) and once per feature, with that feature taken from another row.

    Rows of a group of ``by`` are put in random order, and each takes the values of the next one, the last those of
    the first. ``key`` has to tell the rows of a group apart, so that the order is repeatable.
    """
    order = [F.asc(by), F.xxhash64(*key, F.lit(seed)), *[F.asc(c) for c in key]]
    placed = ranked(rows, order, "_place")
    groups = placed.groupBy(F.col(by).alias("_by")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    placed = placed.join(groups, F.col(by).eqNullSafe(F.col("_by")))
    before = F.col("_first") + F.pmod(F.col("_place") - F.col("_first") - 1, F.col("_n"))
    lent = placed.select(before.alias("_place"), *[F.col(c).alias(f"_lent_{c}") for c in features])
    copies = placed.join(lent, "_place").withColumn("shuffled", F.explode(F.array(F.lit(None).cast("string"), *map(F.lit, features))))
    swapped = {c: F.when(F.col("shuffled") == c, F.col(f"_lent_{c}")).otherwise(F.col(c)) for c in features}
    return copies.select(*[swapped[c].alias(c) if c in swapped else c for c in rows.columns], "shuffled")


def shuffle_importance(scored: DataFrame, by: str, error: str) -> DataFrame:
    """``error`` of each group's rows as they are, and by how much its mean grows for every shuffled feature.

    ``scored`` are the rows of :func:`with_shuffled_features` with the error of their prediction.
    """
    means = scored.groupBy(by, "shuffled").agg(F.avg(error).alias("_mean"))
    plain = means.where("shuffled IS NULL").select(F.col(by).alias("_by"), F.col("_mean").alias("error"))
    grown = means.where("shuffled IS NOT NULL").join(plain, F.col(by).eqNullSafe(F.col("_by")))
    return grown.select(by, F.col("shuffled").alias("feature"), "error", (F.col("_mean") - F.col("error")).alias("importance"))
