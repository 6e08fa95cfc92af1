"""Forecasts of sale prices, and how same-period estimation differs from forecasting.

A forecast for a month uses only what was known 12 months before: the model of
every origin month learns from the pairs of months that had both passed by
then. All of these models come from one aggregation, as the statistics of the
single months add up.

The keyed split mixes months, so a model is tested on months it has seen
(other regions of the same month). Splitting by time (train on periods
before a cutoff, test on the rest) measures how well the same model carries
forward. Both fits come from sufficient statistics, one aggregation each.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.columns import CORE_FEATURES, LIST_PRICE, ROW_KEY, SALE_PRICE
from panelfit.functions.keyhash import fraction_threshold, key_bucket
from panelfit.functions.labels import finite
from panelfit.operators.linear import fit_linear, moments
from panelfit.operators.metrics import evaluate, regression_metrics
from panelfit.operators.prepare import finite_cases
from panelfit.plans.audits import SERIES
from panelfit.plans.ingest import current_panel
from panelfit.session import materialize, run_folder
from panelfit.sources.sinks import publish_edition, write_parquet, write_report

CUTOFF = dt.date(2021, 1, 1)


def split_evaluation(rows: DataFrame, features, cutoff: dt.date, train_fraction: float = 0.8) -> list[tuple]:
    """(split, n_train, n_test, rmse, r2) of least squares under a keyed split and a time split."""
    keyed_train = key_bucket("split", ROW_KEY) < fraction_threshold(train_fraction)
    before = F.col("period_begin") < F.lit(cutoff)
    out = []
    for name, is_train in ((f"keyed_{int(train_fraction * 100)}_{int(round((1 - train_fraction) * 100))}", keyed_train),
                           (f"before_{cutoff.isoformat()}", before)):
        train, test = rows.where(is_train), rows.where(~is_train)
        stats = moments(train, features, "label")[None]
        model = fit_linear(stats, features)
        rmse, r2, n_test = evaluate(test.withColumn("prediction", model.predict()))
        out.append((name, stats.n, n_test, rmse, r2))
    return out


def time_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood least squares scored on a keyed 80/20 split and on periods from 2021 after training before."""
    current = current_panel(spark, data_dir, "neighborhood", [SALE_PRICE, *CORE_FEATURES])
    rows = finite_cases(current, [SALE_PRICE, *CORE_FEATURES]).select(
        *ROW_KEY, *CORE_FEATURES, F.col(SALE_PRICE).alias("label")
    )
    rows = materialize(rows)
    return spark.createDataFrame(
        split_evaluation(rows, CORE_FEATURES, CUTOFF),
        "split string, n_train bigint, n_test bigint, rmse double, r2 double",
    )


# ---------------------------------------------------------------- 12 months ahead

HORIZON = 12
FIRST_ORIGIN = dt.date(2016, 1, 1)
SIGNALS = ("gap", "trend", "list_gap", "season_sin", "season_cos")
# Logarithms of price ratios beyond this come from corrupt prices.
LARGEST_CHANGE = 1.0


def _usable(name: str) -> Column:
    return F.when(finite(name) & (F.col(name) > 0), F.col(name))


def _bounded(change: Column) -> Column:
    """A logarithmic change within the plausible range; 0 where it is unknown."""
    bounded = F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), change))
    return F.when(change.isNull(), 0.0).otherwise(bounded)


def price_signals(current: DataFrame) -> DataFrame:
    """Rows with a usable price, what their series shows by that month, and the price 12 months later if known.

    ``level`` is the logarithm of the median price of the last 12 months. It hides single corrupt or chance prices,
    so the other signals are measured from it. A series has one row a month, which bounds its windows.
    """
    month = F.year("period_begin") * 12 + F.month("period_begin")
    rows = current.select(
        *SERIES, "period_begin", month.alias("month"), _usable(SALE_PRICE).alias("price"), _usable(LIST_PRICE).alias("list_price")
    )
    series = Window.partitionBy(*SERIES).orderBy("month")
    angle = F.month("period_begin") * (2 * np.pi / 12)
    rows = rows.where("price IS NOT NULL").withColumns({
        "actual": F.max("price").over(series.rangeBetween(HORIZON, HORIZON)),
        "level": F.log(F.percentile("price", F.lit(0.5)).over(series.rangeBetween(-11, 0))),
    })
    return rows.withColumns({
        "gap": _bounded(F.log("price") - F.col("level")),
        "trend": _bounded(F.col("level") - F.max("level").over(series.rangeBetween(-12, -12))),
        "list_gap": _bounded(F.log("list_price") - F.col("level")),
        "season_sin": F.sin(angle),
        "season_cos": F.cos(angle),
        "change": _bounded(F.log("actual") - F.col("level")),
    })


def forecast_prices(signals: DataFrame, since: dt.date = FIRST_ORIGIN) -> DataFrame:
    """A forecast for 12 months after every row of :func:`price_signals` from ``since`` on.

    The model of a month is a least-squares fit to all pairs of months of which the later one is not after it. Where no
    pair exists yet, the level of the last 12 months is the forecast.
    """
    pairs = signals.where("actual IS NOT NULL").withColumn("known_from", F.col("month") + HORIZON)
    by_month = moments(pairs, SIGNALS, "change", by="known_from", shift=[0.0] * (len(SIGNALS) + 1))
    origins = signals.where(F.col("period_begin") >= F.lit(since))
    models, known = [], None
    months = [row["month"] for row in origins.select("month").distinct().collect()]
    for month in sorted({*by_month, *months}):
        if month in by_month:
            known = by_month[month] if known is None else known.merge(by_month[month])
        if known is not None:
            model = fit_linear(known, SIGNALS)
            models.append((month, float(model.intercept), *map(float, model.coefficients)))
    weights = [f"weight_{name}" for name in SIGNALS]
    schema = ", ".join(["month int", "intercept double", *[f"{w} double" for w in weights]])
    fitted = origins.join(signals.sparkSession.createDataFrame(models, schema), "month", "left")
    change = F.col("intercept")
    for name, weight in zip(SIGNALS, weights):
        change = change + F.col(name) * F.col(weight)
    return fitted.select(
        "table_id", "period_duration", "property_type_id", "is_seasonally_adjusted",
        F.add_months("period_begin", HORIZON).alias("target_period"), F.col("price").alias("last_price"), "actual",
        F.exp(F.col("level") + _bounded(change)).alias("prediction"),
    )


def neighborhood_price_forecast(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each neighborhood's median sale price 12 months ahead, for past months and beyond the last one.

    The forecasts and a report of their RMSE and R-squared, over the months whose price is known, are written as the
    new edition of ``folder`` (a run folder by default).
    """
    current = current_panel(spark, data_dir, "neighborhood", [SALE_PRICE, LIST_PRICE])
    forecasts = forecast_prices(materialize(price_signals(current)))

    def write(edition: str) -> None:
        write_parquet(forecasts, f"{edition}/forecasts")
        written = spark.read.parquet(f"{edition}/forecasts").where("actual IS NOT NULL")
        write_report(regression_metrics(written, label="actual"), f"{edition}/report")

    edition = publish_edition(spark, folder or run_folder(spark, "neighborhood_price_forecast"), write)
    return spark.read.schema(forecasts.schema).parquet(f"{edition}/forecasts")
