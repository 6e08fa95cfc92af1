"""Neighborhoods grouped by how their buyers behave.

Investors who know one market look for others like it. Prices do not show that:
how long homes stay on the market and how often buyers pay more than was asked do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.functions.labels import finite
from panelfit.plans.ingest import current_panel
from panelfit.session import materialize

MEASURES = ("months_of_supply", "median_dom", "avg_sale_to_list", "sold_above_list", "price_drops", "off_market_in_two_weeks")
SEGMENTS = 5
#: Starts from different seeds; the tightest grouping wins.
STARTS = 4
YEAR = 2022


def market_profiles(current: DataFrame, year: int = YEAR) -> DataFrame:
    """Mean of each measure over a region's all-residential months of a year; regions that lack one are left out."""
    months = current.where((F.col("property_type_id") == -1) & ~F.col("is_seasonally_adjusted"))
    months = months.where(F.col("period_begin").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    return months.groupBy("table_id").agg(*[F.avg(F.when(finite(m), F.col(m))).alias(m) for m in MEASURES]).dropna()


def segment_profiles(profiles: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Add ``segment``: k groups of like profiles, numbered from the one where most homes sell above their list price.

    Measures weigh alike whatever their unit. With no more than k different profiles, each is a segment of its own.
    """
    profiles = materialize(profiles)
    different = profiles.select(*MEASURES).distinct()
    spread = profiles.agg(*[F.stddev_pop(m).alias(m) for m in MEASURES]).first().asDict()
    if different.count() <= k:
        grouped = profiles.withColumn("_group", F.struct(*MEASURES))
    else:
        scaled = [F.when(F.lit(spread[m] > 0), F.col(m) / F.lit(spread[m] or 1.0)).otherwise(0.0).alias(f"_{m}") for m in MEASURES]
        vectors = VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="_vector").transform(profiles.select("*", *scaled))
        vectors = materialize(vectors.select(*profiles.columns, "_vector"))
        means = KMeans(k=k, featuresCol="_vector", predictionCol="_group", maxIter=200, tol=1e-9)
        fits = [means.copy().setSeed(seed).fit(vectors) for seed in range(1, STARTS + 1)]
        best = max(fits, key=lambda m: (sum(n > 0 for n in m.summary.clusterSizes), -m.summary.trainingCost))
        grouped = best.transform(vectors).drop("_vector")
    keenness = grouped.groupBy("_group").agg(F.avg("sold_above_list").alias("_keen"))
    numbered = keenness.select("_group", F.row_number().over(Window.orderBy(F.desc("_keen"), "_group")).alias("segment"))
    return grouped.join(F.broadcast(numbered), "_group").select("table_id", "segment", *MEASURES)


def buyer_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of neighborhoods by supply, time on market and competition among buyers in 2022."""
    return segment_profiles(market_profiles(current_panel(spark, data_dir, "neighborhood", MEASURES)))
