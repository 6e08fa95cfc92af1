"""Column names and declared schemas of the housing-market panels.

A panel has one row per region, month, property type and publication. The
natural key below identifies a (region, month, property type) observation; a
key may be published several times, and the row with the latest
``last_updated`` is the current version.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Natural key of every panel row.
NATURAL_KEY = ("table_id", "period_begin", "period_duration", "property_type_id", "is_seasonally_adjusted")

# Key used by modelling outputs and by the key hash (period_duration is constant).
ROW_KEY = ("table_id", "period_begin", "property_type_id", "is_seasonally_adjusted")

# Short key for levels where seasonally adjusted rows do not occur.
SHORT_KEY = ("table_id", "period_begin", "property_type_id")

VERSION_COLUMN = "last_updated"

SALE_PRICE = "median_sale_price"
LIST_PRICE = "median_list_price"

# The four count metrics; they are integers.
COUNT_COLUMNS = ("homes_sold", "pending_sales", "new_listings", "inventory")

# The 18 metric columns, in table order.
METRIC_COLUMNS = (
    "median_sale_price", "median_list_price", "median_ppsf", "median_list_ppsf",
    "homes_sold", "pending_sales", "new_listings", "inventory",
    "months_of_supply", "median_dom", "avg_sale_to_list", "sold_above_list",
    "price_drops", "off_market_in_two_weeks",
    "median_sale_price_yoy", "inventory_yoy", "new_listings_yoy", "pending_sales_yoy",
)

# The 13 core features used to predict sale price, in model order.
CORE_FEATURES = (
    "homes_sold", "pending_sales", "new_listings", "inventory",
    "median_list_price", "median_ppsf", "median_list_ppsf",
    "avg_sale_to_list", "sold_above_list", "median_dom",
    "off_market_in_two_weeks", "inventory_yoy", "median_sale_price_yoy",
)

# The 16 numeric county features used to predict list price, in model order.
COUNTY_NUMERIC_FEATURES = (
    "homes_sold", "pending_sales", "new_listings", "inventory",
    "median_ppsf", "median_list_ppsf", "avg_sale_to_list",
    "sold_above_list", "median_dom", "off_market_in_two_weeks",
    "inventory_yoy", "median_sale_price_yoy", "new_listings_yoy",
    "pending_sales_yoy", "months_of_supply", "price_drops",
)

CALENDAR_FEATURES = ("month", "year")

# Table name of each geographic level.
LEVEL_TABLES = {
    "state": "state_market",
    "county": "county_market",
    "zip": "zip_market_raw",
    "neighborhood": "neighborhood_market",
}

# The columns that every level has, in the order of the unified panel.
SHARED_COLUMNS = (
    *NATURAL_KEY, "period_end", "region_type", "region_type_id", "region", "state", "state_code", "property_type",
    *METRIC_COLUMNS, VERSION_COLUMN,
)


def _metric_fields() -> list[T.StructField]:
    return [
        T.StructField(name, T.LongType() if name in COUNT_COLUMNS else T.DoubleType(), True)
        for name in METRIC_COLUMNS
    ]


def _head_fields() -> list[T.StructField]:
    return [
        T.StructField("period_begin", T.DateType(), True),
        T.StructField("period_end", T.DateType(), True),
        T.StructField("period_duration", T.IntegerType(), True),
        T.StructField("region_type", T.StringType(), True),
        T.StructField("region_type_id", T.IntegerType(), True),
        T.StructField("table_id", T.LongType(), True),
        T.StructField("is_seasonally_adjusted", T.BooleanType(), True),
        T.StructField("region", T.StringType(), True),
    ]


def market_schema(level: str) -> T.StructType:
    """Declared schema of a typed panel at ``level``.

    ``level`` is one of ``state``, ``county``, ``neighborhood`` or ``zip``
    (the typed form of the zip export, which has the neighborhood layout).
    """
    if level not in ("state", "county", "neighborhood", "zip"):
        raise ValueError(f"unknown level {level!r}")
    fields = _head_fields()
    if level in ("neighborhood", "zip"):
        fields.append(T.StructField("city", T.StringType(), True))
    fields += [
        T.StructField("state", T.StringType(), True),
        T.StructField("state_code", T.StringType(), True),
        T.StructField("property_type", T.StringType(), True),
        T.StructField("property_type_id", T.IntegerType(), True),
    ]
    fields += _metric_fields()
    if level != "state":
        fields += [
            T.StructField("parent_metro_region", T.StringType(), True),
            T.StructField("parent_metro_region_metro_code", T.LongType(), True),
        ]
    fields.append(T.StructField("last_updated", T.TimestampType(), True))
    return T.StructType(fields)


def text_schema(level: str = "zip") -> T.StructType:
    """Schema of a headered text export: the typed layout with every column a string."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in market_schema(level).fields])
