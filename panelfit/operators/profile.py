"""Data profiles: missing values, label shape and label quantiles.

Each profile is one aggregation over the input (with map-side partial
aggregation), followed by a ``stack`` that turns the single wide result row
into one row per column or scale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.functions.labels import log1p_label

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs and infinities (the last two are 0 for non-floating columns)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = df.columns
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    for i, name in enumerate(names):
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if name in floating:
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"nan{i}"))
            aggs.append(F.count(F.when(F.abs(c) == float("inf"), 1)).alias(f"inf{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nan{i}"))
            aggs.append(F.lit(0).cast("bigint").alias(f"inf{i}"))
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{name}', `n{i}`, `nan{i}`, `inf{i}`" for i, name in enumerate(names))
    stacked = F.expr(f"stack({len(names)}, {rows}) as (column_name, nulls, nans, infinities)")
    return wide.select(stacked, F.col("_rows").alias("rows")).select(
        "column_name", "rows", "nulls", "nans", "infinities"
    )


def label_skew_summary(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Per level: n, mean, sample stddev and population skewness of the label, raw and on the log1p scale.

    Rows count when the label is finite and positive. Both scales come from
    one aggregation per level.
    """
    parts = []
    for level, df in frames.items():
        x = F.col(label)
        positive = df.where(x.isNotNull() & ~F.isnan(x) & (x < float("inf")) & (x > 0))
        parts.append(positive.select(F.lit(level).alias("level"), x.alias("raw"), log1p_label(x).alias("log1p")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    aggs = []
    for scale in ("raw", "log1p"):
        aggs += [
            F.count(scale).alias(f"n_{scale}"),
            F.avg(scale).alias(f"mean_{scale}"),
            F.stddev_samp(scale).alias(f"sd_{scale}"),
            F.skewness(scale).alias(f"skew_{scale}"),
        ]
    wide = union.groupBy("level").agg(*aggs)
    stacked = F.expr(
        "stack(2, 'raw', n_raw, mean_raw, sd_raw, skew_raw, 'log1p', n_log1p, mean_log1p, sd_log1p, skew_log1p)"
        " as (scale, n, mean, stddev, skewness)"
    )
    return wide.select("level", stacked)


def approx_label_quantiles(
    frames: Mapping[str, DataFrame],
    label: str,
    probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of the finite label per level.

    ``percentile_approx`` keeps a bounded sketch per group and task, so it
    never gathers a level's values in one place; with accuracy A each
    returned value's rank is within n / A of the exact rank.
    """
    parts = []
    for level, df in frames.items():
        x = F.col(label)
        keep = df.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        parts.append(keep.select(F.lit(level).alias("level"), x.alias("x")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    per_level = union.groupBy("level").agg(F.percentile_approx("x", probs, accuracy).alias("values"))
    return per_level.select(
        "level", F.explode(F.arrays_zip(probs.alias("p"), F.col("values").alias("value"))).alias("pv")
    ).select("level", F.col("pv.p").alias("p"), F.col("pv.value").alias("value"))


# Width of a price class of the weighted median, on the logarithmic scale.
CLASS_WIDTH = 0.02


def weighted_median(rows: DataFrame, by: Sequence[str], value: str, weight: str) -> DataFrame:
    """Per group, the lowest ``value`` such that rows up to it hold at least half of the weight.

    Values and weights have to be positive. A first pass weighs classes of values and finds the one with the median;
    only the values of that class are then put in order. So no task has to sort a whole group.
    """
    by = list(by)
    classed = rows.select(*by, value, weight, F.floor(F.log(value) / CLASS_WIDTH).alias("_class"))
    group = Window.partitionBy(*by)
    weights = classed.groupBy(*by, "_class").agg(F.sum(weight).alias("_weight"))
    weights = weights.withColumn("_total", F.sum("_weight").over(group)).withColumn(
        "_below", F.sum("_weight").over(group.orderBy("_class")) - F.col("_weight")
    )
    middle = (2 * F.col("_below") < F.col("_total")) & (2 * (F.col("_below") + F.col("_weight")) >= F.col("_total"))
    middle = weights.where(middle).drop("_weight")
    values = classed.join(middle, [*by, "_class"]).groupBy(*by, "_below", "_total", value).agg(F.sum(weight).alias("_weight"))
    upto = F.col("_below") + F.sum("_weight").over(group.orderBy(value))
    reached = values.withColumn("_upto", upto).where(2 * F.col("_upto") >= F.col("_total"))
    return reached.groupBy(*by).agg(F.min(value).alias(value))
