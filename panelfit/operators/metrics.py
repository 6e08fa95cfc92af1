"""Regression metrics as single aggregations.

RMSE, R-squared and mean error come from one pass (count, sum of squared
errors, mean and population variance of the label), overall or per group,
instead of one scoring pass per metric. R-squared is 1 - SSE/SST with SST
about the mean of the evaluated rows: it may be negative, and it is NaN for
a perfect fit of a constant label and -infinity for an imperfect one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _r2(sse: Column, sst: Column) -> Column:
    return (
        F.when(sst > 0, F.lit(1.0) - sse / sst)
        .when(sse > 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def regression_metrics(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """n, rmse, r2 and mean_error (mean of prediction - label), overall or per ``by`` group."""
    err = F.col(prediction) - F.col(label)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
        F.avg(err).alias("mean_error"),
    ]
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return grouped.select(
        *by,
        "n",
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        _r2(F.col("_sse"), F.col("_sst")).alias("r2"),
        "mean_error",
    )


def evaluate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> tuple[float, float, int]:
    """(rmse, r2, n) of scored rows; raises on an empty input, like MLlib's evaluator."""
    row = regression_metrics(scored, label, prediction).first()
    if row is None or row["n"] == 0:
        raise ValueError("cannot evaluate an empty set of predictions")
    return float(row["rmse"]), float(row["r2"]), int(row["n"])


# ---------------------------------------------------------------- uncertainty

REPLICATES = 4000


def _poisson(*key: Column | str) -> Column:
    """A Poisson(1) number that depends on nothing but ``key``."""
    uniform = F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))
    reached, probability = 0.0, math.exp(-1)
    count = F.lit(0)
    for k in range(1, 18):
        reached += probability
        probability /= k
        count = count + F.when(uniform >= reached, 1).otherwise(0)
    return count


def resampled_metrics(
    scored: DataFrame, predictions: Sequence[str], key: Sequence[str], label: str = "label", replicates: int = REPLICATES
) -> DataFrame:
    """RMSE and R-squared of each prediction column over test sets drawn anew from ``scored`` with replacement.

    One row per draw (``replicate``), with ``rmse_<column>`` and ``r2_<column>``; all columns of a draw are measured on the same
    rows. How often a row is in a draw is a Poisson number from the hash of its ``key``, so draws need no random
    access: each task adds up what it holds, and one aggregation serves all draws.
    """
    y = F.col(label)
    center = scored.agg(F.avg(y)).first()[0] or 0.0
    errors = {p: (F.col(p) - y) * (F.col(p) - y) for p in predictions}
    rows = scored.select(*key, (y - center).alias("_y"), *[e.alias(f"_e_{p}") for p, e in errors.items()])
    drawn = rows.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    drawn = drawn.withColumn("_w", _poisson(*key, "replicate")).where("_w > 0")
    sums = drawn.groupBy("replicate").agg(
        F.sum("_w").alias("_n"), F.sum(F.col("_w") * F.col("_y")).alias("_sum"),
        F.sum(F.col("_w") * F.col("_y") * F.col("_y")).alias("_squares"),
        *[F.sum(F.col("_w") * F.col(f"_e_{p}")).alias(f"_sse_{p}") for p in predictions],
    )
    sst = F.col("_squares") - F.col("_sum") * F.col("_sum") / F.col("_n")
    measured = [
        column for p in predictions for column in (
            F.sqrt(F.col(f"_sse_{p}") / F.col("_n")).alias(f"rmse_{p}"), _r2(F.col(f"_sse_{p}"), sst).alias(f"r2_{p}"))
    ]
    return sums.select("replicate", *measured)


def interval(values: Sequence[float], level: float = 0.95) -> tuple[float, float]:
    """Bounds that leave out the same share of ``values`` at either end; (NaN, NaN) if there are none."""
    tail = (1 - level) / 2
    low, high = np.quantile(values, [tail, 1 - tail]) if len(values) else (math.nan, math.nan)
    return float(low), float(high)
