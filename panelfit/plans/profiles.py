"""Market profiles: sale-price skew and percentiles per level, and metro price indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.columns import NATURAL_KEY, SALE_PRICE
from panelfit.functions.labels import finite
from panelfit.operators.profile import approx_label_quantiles as quantiles_of, label_skew_summary as skew_of
from panelfit.plans.audits import OUTLIER_FACTOR, outlier_flag, with_prior_year, with_series_median
from panelfit.plans.ingest import current_panel
from panelfit.plans.sql_text import column_list, current_rows

TYPED_LEVELS = ("state", "county", "neighborhood")


def _current_levels(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {level: current_panel(spark, data_dir, level, [SALE_PRICE]).select(SALE_PRICE) for level in TYPED_LEVELS}


def _positive_values_sql() -> str:
    parts = [
        f"SELECT '{level}' AS level, median_sale_price AS x FROM ({current_rows(level + '_market')}) "
        "WHERE isfinite(median_sale_price) AND median_sale_price > 0"
        for level in TYPED_LEVELS
    ]
    return "\nUNION ALL\n".join(parts)


SALE_PRICE_SKEW_SQL = f"""
WITH vals AS ({_positive_values_sql()}),
scaled AS (SELECT level, 'raw' AS scale, x FROM vals
           UNION ALL SELECT level, 'log1p' AS scale, ln(1 + x) AS x FROM vals),
moments AS (SELECT level, scale, avg(x) AS mu, var_pop(x) AS vp FROM scaled GROUP BY level, scale)
SELECT s.level, s.scale, count(*) AS n, avg(s.x) AS mean, stddev_samp(s.x) AS stddev,
       avg(power(s.x - m.mu, 3)) / power(m.vp, 1.5) AS skewness
FROM scaled s JOIN moments m ON s.level = m.level AND s.scale = m.scale
GROUP BY s.level, s.scale, m.vp
"""


def label_skew_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the sale-price label per level, raw and log1p: n, mean, stddev, skewness."""
    return skew_of(_current_levels(spark, data_dir), SALE_PRICE)


def approx_label_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st-99th percentiles of the finite sale price per level of the current panel."""
    return quantiles_of(_current_levels(spark, data_dir), SALE_PRICE)


def price_index(current: DataFrame, group: str, value: str = SALE_PRICE, weight: str = "homes_sold") -> DataFrame:
    """Monthly sales-weighted mean of ``value`` per ``group``, with its change against 12 months earlier.

    Rows count when the value is finite and positive, the weight is
    positive and the group is known. The grouped sums combine map-side, so a
    group holding a large share of the rows never gathers them in one task;
    the year-over-year change is a range window over each group's monthly
    series, which the calendar bounds.
    """
    usable = current.where(
        finite(value) & (F.col(value) > 0) & (F.col(weight) > 0) & F.col(group).isNotNull()
    )
    monthly = usable.groupBy(group, "period_begin").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum(weight).cast("bigint").alias(weight),
        (F.sum(F.col(value) * F.col(weight)) / F.sum(weight)).alias("price_index"),
    )
    month_index = F.year("period_begin") * 12 + F.month("period_begin")
    year_before = Window.partitionBy(group).orderBy(month_index).rangeBetween(-12, -12)
    prior = F.max("price_index").over(year_before)
    return monthly.withColumn("price_index_yoy", F.col("price_index") / prior - F.lit(1.0))


def metro_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales-weighted median-price index per metro area of the current neighborhood panel."""
    metro = "parent_metro_region_metro_code"
    current = current_panel(spark, data_dir, "neighborhood", [SALE_PRICE, "homes_sold", "property_type_id", metro])
    # The all-residential rows already hold the sales of every property type.
    index = price_index(current.where("property_type_id = -1"), metro)
    return index.select(
        F.col(metro).alias("metro_code"), "period_begin", "regions", "homes_sold", "price_index", "price_index_yoy"
    )


METRO_PRICE_INDEX_SQL = f"""
WITH cur AS ({current_rows('neighborhood_market')}),
monthly AS (
  SELECT parent_metro_region_metro_code AS metro_code, period_begin, count(*) AS regions,
         CAST(sum(homes_sold) AS BIGINT) AS homes_sold,
         sum(median_sale_price * homes_sold) / sum(homes_sold) AS price_index
  FROM cur
  WHERE isfinite(median_sale_price) AND median_sale_price > 0 AND homes_sold > 0
    AND parent_metro_region_metro_code IS NOT NULL AND property_type_id = -1
  GROUP BY parent_metro_region_metro_code, period_begin)
SELECT m.metro_code, m.period_begin, m.regions, m.homes_sold, m.price_index,
       m.price_index / p.price_index - 1.0 AS price_index_yoy
FROM monthly m LEFT JOIN monthly p
  ON p.metro_code = m.metro_code
 AND year(p.period_begin) * 12 + month(p.period_begin) = year(m.period_begin) * 12 + month(m.period_begin) - 12
"""


TOP_K = 5


def region_rank_by_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five neighborhoods per state and month by 12-month growth of the all-residential sale price.

    Prices far from their own series' median count as corrupt and take no part. Spark keeps only the first five rows
    of each group in every task before it shuffles them, so a large state is no burden to one task.
    """
    current = current_panel(spark, data_dir, "neighborhood", ["region", "state_code", SALE_PRICE])
    rows = with_series_median(current.where((F.col("property_type_id") == -1) & ~F.col("is_seasonally_adjusted")))
    rows = with_prior_year(rows.where(outlier_flag().isNull() & F.col("series_median").isNotNull()), SALE_PRICE)
    prior = F.col(f"prior_{SALE_PRICE}")
    growing = rows.where(finite(SALE_PRICE) & (F.col(SALE_PRICE) > 0) & finite(prior) & (prior > 0))
    growing = growing.withColumn("growth", F.col(SALE_PRICE) / prior - F.lit(1.0))
    order = Window.partitionBy("state_code", "period_begin").orderBy(F.desc("growth"), F.asc("table_id"))
    return growing.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_K).select(
        "state_code", "period_begin", "rank", "table_id", "region", SALE_PRICE, f"prior_{SALE_PRICE}", "growth"
    )


PRICE_GROWTH_LEADERS_SQL = f"""
WITH cur AS ({current_rows('neighborhood_market')}),
medians AS (
  SELECT *, quantile_disc(median_sale_price, 0.5) OVER (PARTITION BY table_id, period_duration) AS series_median
  FROM cur WHERE property_type_id = -1 AND NOT is_seasonally_adjusted
    AND isfinite(median_sale_price) AND median_sale_price > 0),
series AS (SELECT * FROM medians WHERE median_sale_price / series_median BETWEEN 1.0 / {OUTLIER_FACTOR} AND {OUTLIER_FACTOR}),
paired AS (
  SELECT c.state_code, c.period_begin, c.table_id, c.region, c.median_sale_price,
         p.median_sale_price AS prior_median_sale_price
  FROM series c JOIN series p
    ON p.table_id = c.table_id AND p.period_duration = c.period_duration
   AND year(p.period_begin) * 12 + month(p.period_begin) = year(c.period_begin) * 12 + month(c.period_begin) - 12),
ranked AS (
  SELECT *, median_sale_price / prior_median_sale_price - 1.0 AS growth,
         CAST(row_number() OVER (PARTITION BY state_code, period_begin
              ORDER BY median_sale_price / prior_median_sale_price - 1.0 DESC, table_id) AS INTEGER) AS rank
  FROM paired)
SELECT state_code, period_begin, rank, table_id, region, median_sale_price, prior_median_sale_price, growth
FROM ranked WHERE rank <= {TOP_K}
"""


# ---------------------------------------------------------------- growth per property type

SINGLE_FAMILY = 6


def county_price_growth_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-month sale-price growth per county and property type, beside that of single-family homes.

    Growth comes from the two prices, not from the published change. Rows without a usable price in both months are
    left out; corrupt prices are not.
    """
    current = current_panel(spark, data_dir, "county", ["region", "property_type", SALE_PRICE])
    # One shuffle by region serves both windows; a region has one row per month and type.
    rows = current.where(finite(SALE_PRICE) & (F.col(SALE_PRICE) > 0)).repartition("table_id")
    rows = with_prior_year(rows, SALE_PRICE).where("prior_exists")
    rows = rows.withColumn("growth", F.col(SALE_PRICE) / F.col(f"prior_{SALE_PRICE}") - 1)
    same_month = Window.partitionBy("table_id", "period_begin", "period_duration", "is_seasonally_adjusted")
    single_family = F.max(F.when(F.col("property_type_id") == SINGLE_FAMILY, F.col("growth"))).over(same_month)
    return rows.select(
        *NATURAL_KEY, "region", "property_type", F.col(SALE_PRICE).alias("price"),
        F.col(f"prior_{SALE_PRICE}").alias("prior_price"), "growth",
        (F.col("growth") - single_family).alias("growth_vs_single_family"),
    )


_SAME_MONTH_SQL = " AND ".join(
    f"s.{c} = g.{c}" for c in ("table_id", "period_begin", "period_duration", "is_seasonally_adjusted")
)

PRICE_GROWTH_BY_TYPE_SQL = f"""
WITH usable AS (SELECT * FROM ({current_rows('county_market')}) WHERE isfinite(median_sale_price) AND median_sale_price > 0),
growths AS (
  SELECT {column_list(NATURAL_KEY, 'c.')}, c.region, c.property_type, c.median_sale_price AS price,
         p.median_sale_price AS prior_price, c.median_sale_price / p.median_sale_price - 1 AS growth
  FROM usable c JOIN usable p
    ON p.table_id = c.table_id AND p.period_duration = c.period_duration AND p.property_type_id = c.property_type_id
   AND p.is_seasonally_adjusted = c.is_seasonally_adjusted AND p.period_begin = c.period_begin - INTERVAL 12 MONTH)
SELECT g.*, g.growth - s.growth AS growth_vs_single_family
FROM growths g LEFT JOIN growths s ON {_SAME_MONTH_SQL} AND s.property_type_id = {SINGLE_FAMILY}
"""
