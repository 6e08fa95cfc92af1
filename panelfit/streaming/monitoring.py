"""Watches a saved forecast of sale prices while publications arrive.

The model is fitted once on the history and saved. Every arriving row is scored
and merged, with its price, into a current-version table. The forecast made for
a month and the price published for that month later (or, for a late row,
earlier) meet when the report is read, so neither waits in memory for the other
for a year, and a row that is restated or arrives twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.columns import CORE_FEATURES, NATURAL_KEY, SALE_PRICE, VERSION_COLUMN, market_schema
from panelfit.functions.labels import finite
from panelfit.operators.linear import LinearModel, fit_linear, load_linear, moments, save_linear
from panelfit.operators.prepare import finite_cases
from panelfit.operators.ranking import exact_medians
from panelfit.operators.versions import VersionedTable
from panelfit.session import materialize
from panelfit.streaming.ingest import ingest_available

HORIZON = 12
OUTCOME = "outcome"
SERIES = tuple(c for c in NATURAL_KEY if c != "period_begin")

SCORED_SCHEMA = T.StructType(
    [f for f in market_schema("neighborhood").fields if f.name in (*NATURAL_KEY, SALE_PRICE, VERSION_COLUMN)]
    + [T.StructField("forecast", T.DoubleType())]
)


def target_period() -> Column:
    return F.add_months("period_begin", HORIZON)


def outcomes(current: DataFrame) -> DataFrame:
    """Usable prices, under the month for which a forecast was made ``HORIZON`` months before."""
    usable = current.where(finite(SALE_PRICE) & (F.col(SALE_PRICE) > 0))
    return usable.select(*SERIES, F.col("period_begin").alias("target_period"), F.col(SALE_PRICE).alias(OUTCOME))


def save_forecast_model(current: DataFrame, path: str) -> None:
    """Fit the price ``HORIZON`` months later to the core features by least squares, and save the model."""
    rows = finite_cases(current, CORE_FEATURES).withColumn("target_period", target_period())
    pairs = materialize(rows.join(outcomes(current), [*SERIES, "target_period"]).select(*CORE_FEATURES, OUTCOME))
    save_linear(pairs.sparkSession, fit_linear(moments(pairs, CORE_FEATURES, OUTCOME)[None], CORE_FEATURES), path)


def _scored(rows: DataFrame, model: LinearModel) -> DataFrame:
    complete = F.lit(True)
    for name in CORE_FEATURES:
        complete = complete & finite(name)
    return rows.withColumn("forecast", F.when(complete, model.predict()))


def score_arrivals(
    spark: SparkSession, source: str, model_path: str, table: str, checkpoint: str, max_files_per_trigger: int = 1
) -> None:
    """Score what has arrived with the saved model and merge it into ``table``; a later call goes on from there."""
    model = load_linear(spark, model_path)
    ingest_available(
        spark, source, table, checkpoint, market_schema("neighborhood"), max_files_per_trigger,
        prepare=lambda rows: _scored(rows, model), stored=SCORED_SCHEMA,
    )


def forecast_errors(spark: SparkSession, table: str) -> DataFrame:
    """Per month: how many forecasts were made for it, how many have met their price, and how far off those were."""
    current = materialize(VersionedTable(spark, table, SCORED_SCHEMA, NATURAL_KEY).read())
    made = current.where("forecast IS NOT NULL").withColumn("target_period", target_period())
    met = made.join(outcomes(current), [*SERIES, "target_period"], "left")
    met = materialize(met.select("target_period", (F.col("forecast") - F.col(OUTCOME)).alias("error")))
    summary = met.groupBy("target_period").agg(
        F.count("*").alias("forecasts"), F.count("error").alias("matched"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("error").alias("mean_error"),
    )
    off = met.where("error IS NOT NULL").select("target_period", F.abs("error").alias("median_error"))
    return summary.join(exact_medians(off, "target_period", "median_error"), "target_period", "left")
