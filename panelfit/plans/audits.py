"""Data-quality audits of the current panel, per (region, property type) series.

``median_sale_price_yoy`` is published as the relative change of the sale
price against the same region, property type and month one year earlier.
The consistency audit recomputes it and lists rows where the published and
recomputed values disagree, so restated or corrupted prices (which make both
the level and the change wrong) can be traced. The outlier audit flags
prices far from their own series' median, such as values published 100
times too large or 1000 times too small, before they reach training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.columns import ROW_KEY, SALE_PRICE
from panelfit.functions.labels import finite
from panelfit.plans.ingest import current_panel
from panelfit.plans.sql_text import current_rows

YOY = "median_sale_price_yoy"
SERIES = ("table_id", "property_type_id", "is_seasonally_adjusted", "period_duration")
RELATIVE_TOLERANCE = 1e-6


def with_prior_year(current: DataFrame, value: str) -> DataFrame:
    """Add ``prior_<value>`` and ``prior_exists`` from the same series' row exactly 12 months earlier.

    A range window over the month index of each (region, property type)
    series finds the prior-year row without a self-join; a series holds at
    most one row per month, so no window partition can grow beyond the
    calendar.
    """
    month_index = F.year("period_begin") * 12 + F.month("period_begin")
    year_before = Window.partitionBy(*SERIES).orderBy(month_index).rangeBetween(-12, -12)
    return current.withColumn(f"prior_{value}", F.max(value).over(year_before)).withColumn(
        "prior_exists", F.count(F.lit(1)).over(year_before) > 0
    )


def yoy_consistency(current: DataFrame, tolerance: float = RELATIVE_TOLERANCE) -> DataFrame:
    """Rows whose published year-over-year sale-price change disagrees with the recomputed one.

    status: 'mismatch' (both present, relative difference above
    ``tolerance``), 'unpublished' (recomputable but not published) or
    'unsupported' (published but the prior-year price is absent, missing or
    zero).
    """
    framed = with_prior_year(current, SALE_PRICE)
    prior = F.col(f"prior_{SALE_PRICE}")
    recomputable = F.col("prior_exists") & finite(SALE_PRICE) & finite(prior) & (prior != 0)
    recomputed = F.when(recomputable, F.col(SALE_PRICE) / prior - F.lit(1.0))
    published = F.when(finite(YOY), F.col(YOY))
    scored = framed.select(
        *ROW_KEY,
        SALE_PRICE,
        prior.alias(f"prior_{SALE_PRICE}"),
        published.alias("published_yoy"),
        recomputed.alias("recomputed_yoy"),
    )
    pub, rec = F.col("published_yoy"), F.col("recomputed_yoy")
    differs = F.abs(pub - rec) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(rec))
    status = (
        F.when(pub.isNotNull() & rec.isNotNull() & differs, F.lit("mismatch"))
        .when(pub.isNull() & rec.isNotNull(), F.lit("unpublished"))
        .when(pub.isNotNull() & rec.isNull(), F.lit("unsupported"))
    )
    return scored.withColumn("status", status).where(F.col("status").isNotNull())


def yoy_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood rows whose published sale-price change against the prior year cannot be reproduced."""
    current = current_panel(spark, data_dir, "neighborhood", [SALE_PRICE, YOY])
    return yoy_consistency(current)


YOY_DISAGREEMENTS_SQL = f"""
WITH cur AS ({current_rows('neighborhood_market')}),
paired AS (
  SELECT c.table_id, c.period_begin, c.property_type_id, c.is_seasonally_adjusted, c.median_sale_price,
         p.median_sale_price AS prior_median_sale_price,
         p.table_id IS NOT NULL AS prior_exists,
         CASE WHEN isfinite(c.median_sale_price_yoy) THEN c.median_sale_price_yoy END AS published_yoy
  FROM cur c LEFT JOIN cur p
    ON p.table_id = c.table_id AND p.property_type_id = c.property_type_id
   AND p.is_seasonally_adjusted = c.is_seasonally_adjusted AND p.period_duration = c.period_duration
   AND year(p.period_begin) * 12 + month(p.period_begin) = year(c.period_begin) * 12 + month(c.period_begin) - 12),
scored AS (
  SELECT table_id, period_begin, property_type_id, is_seasonally_adjusted, median_sale_price,
         prior_median_sale_price, published_yoy,
         CASE WHEN prior_exists AND isfinite(median_sale_price) AND isfinite(prior_median_sale_price)
                   AND prior_median_sale_price <> 0
              THEN median_sale_price / prior_median_sale_price - 1.0 END AS recomputed_yoy
  FROM paired)
SELECT * FROM (
  SELECT *, CASE
      WHEN published_yoy IS NOT NULL AND recomputed_yoy IS NOT NULL
           AND abs(published_yoy - recomputed_yoy) > {RELATIVE_TOLERANCE} * greatest(1.0, abs(recomputed_yoy))
        THEN 'mismatch'
      WHEN published_yoy IS NULL AND recomputed_yoy IS NOT NULL THEN 'unpublished'
      WHEN published_yoy IS NOT NULL AND recomputed_yoy IS NULL THEN 'unsupported' END AS status
  FROM scored) WHERE status IS NOT NULL
"""


# ---------------------------------------------------------------- price outliers

OUTLIER_FACTOR = 20.0


def with_series_median(current: DataFrame, value: str = SALE_PRICE) -> DataFrame:
    """Add ``series_median``, the median of the series' usable prices; NULL where the row's own price is not usable.

    A series holds at most one current row per month, so each window
    partition is bounded by the calendar (and small enough for the sketch
    behind ``percentile_approx`` to be exact).
    """
    usable = finite(value) & (F.col(value) > 0)
    median = F.percentile_approx(F.when(usable, F.col(value)), 0.5, 10000).over(Window.partitionBy(*SERIES))
    return current.withColumn("series_median", F.when(usable, median))


def outlier_flag(value: str = SALE_PRICE, factor: float = OUTLIER_FACTOR) -> Column:
    """'too_large' or 'too_small' for a price more than ``factor`` times off its ``series_median``, else NULL."""
    ratio = F.col(value) / F.col("series_median")
    return F.when(ratio > factor, F.lit("too_large")).when(ratio < 1.0 / factor, F.lit("too_small"))


def price_outliers(current: DataFrame, value: str = SALE_PRICE, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Rows whose price is more than ``factor`` times above or below the median of their own series."""
    return with_series_median(current, value).select(
        *ROW_KEY, "region", value, "series_median", (F.col(value) / F.col("series_median")).alias("ratio"),
        outlier_flag(value, factor).alias("flag"),
    ).where(F.col("flag").isNotNull())


def price_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current neighborhood rows whose sale price is over 20 times above or below its series median."""
    current = current_panel(spark, data_dir, "neighborhood", ["region", SALE_PRICE])
    return price_outliers(current)


PRICE_OUTLIERS_SQL = f"""
WITH cur AS ({current_rows('neighborhood_market')}),
usable AS (SELECT * FROM cur WHERE isfinite(median_sale_price) AND median_sale_price > 0),
medians AS (
  SELECT *, quantile_disc(median_sale_price, 0.5) OVER (
      PARTITION BY table_id, property_type_id, is_seasonally_adjusted, period_duration) AS series_median
  FROM usable)
SELECT * FROM (
  SELECT table_id, period_begin, property_type_id, is_seasonally_adjusted, region, median_sale_price, series_median,
         median_sale_price / series_median AS ratio,
         CASE WHEN median_sale_price / series_median > {OUTLIER_FACTOR} THEN 'too_large'
              WHEN median_sale_price / series_median < 1.0 / {OUTLIER_FACTOR} THEN 'too_small' END AS flag
  FROM medians) WHERE flag IS NOT NULL
"""
