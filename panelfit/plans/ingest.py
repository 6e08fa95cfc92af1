"""Ingest jobs: typed cleaning of the zip export, quarantine, current versions, merges and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.columns import METRIC_COLUMNS, NATURAL_KEY, SHORT_KEY, market_schema
from panelfit.operators.cleaning import clean_text, clean_text_panel, completeness, quarantine_text_panel
from panelfit.operators.profile import missing_value_profile as profile_missing
from panelfit.operators.versions import VersionedTable, latest_version, version_audit as audit_versions
from panelfit.plans.sql_text import column_list, current_rows
from panelfit.session import run_folder
from panelfit.sources.market import read_exports, read_market, read_zip_text
from panelfit.sources.sinks import write_parquet


def current_panel(spark: SparkSession, data_dir: str, level: str, columns=None) -> DataFrame:
    """Current version per natural key of a typed level (state, county or neighborhood).

    ``columns`` lists the non-key columns a job needs; projecting them before
    the aggregation keeps the Parquet scan to those columns (the aggregate
    carries whole rows, which the optimiser cannot prune afterwards).
    """
    panel = read_market(spark, data_dir, level)
    if columns is not None:
        keep = list(NATURAL_KEY) + [c for c in dict.fromkeys([*columns, "last_updated"]) if c not in NATURAL_KEY]
        panel = panel.select(*keep)
    return latest_version(panel, NATURAL_KEY)


def current_zip_panel(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Typed zip rows, current version per (table_id, period_begin, property_type_id).

    Copies of a line may differ in formatting only; among copies with the
    same ``last_updated`` the one with more parseable metrics wins. With
    ``columns``, only those (plus the key) are read and typed.
    """
    raw = read_zip_text(spark, data_dir)
    schema = market_schema("zip")
    if columns is not None:
        keep = list(dict.fromkeys([*NATURAL_KEY, *columns, "last_updated"]))
        raw = raw.select(*keep)
        schema = T.StructType([f for f in schema.fields if f.name in keep])
    typed = clean_text(raw, schema, key="table_id")
    metrics = tuple(c for c in METRIC_COLUMNS if c in schema.fieldNames())
    return latest_version(typed, SHORT_KEY, tiebreak=completeness(metrics))


# ---------------------------------------------------------------- current version

_LATEST_COLUMNS = list(NATURAL_KEY) + [c for c in market_schema("neighborhood").fieldNames() if c not in NATURAL_KEY]

LATEST_NEIGHBORHOOD_VERSION_SQL = (
    f"SELECT {column_list(_LATEST_COLUMNS)} FROM ({current_rows('neighborhood_market')})"
)


def latest_market_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current neighborhood panel: the most recently published row of each natural key.

    The result is written as a Parquet table and read back, so downstream
    jobs scan a compact, deduplicated table.
    """
    path = f"{run_folder(spark, 'latest_market_version')}/neighborhood_current"
    current = current_panel(spark, data_dir, "neighborhood").select(*_LATEST_COLUMNS)
    write_parquet(current, path)
    return spark.read.schema(current.schema).parquet(path).select(*_LATEST_COLUMNS)


# What a row cannot do without.
EXPORT_KEY = ("table_id", "period_begin", "property_type_id", "last_updated")


def neighborhood_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Neighborhood rows from a folder of CSV exports, whose layout may change from file to file."""
    return read_exports(spark, folder, market_schema("neighborhood"), EXPORT_KEY)


# ---------------------------------------------------------------- zip text export


def _clean_column_sql(name: str, dtype: str) -> str:
    integer = "'-?[0-9]+'"
    decimal = r"'[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?'"
    if dtype == "date":
        return (
            f"CASE WHEN regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({name}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({name}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({name}, '%m/%d/%Y') AS DATE) END AS {name}"
        )
    if dtype == "timestamp":
        return (
            f"CASE WHEN regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({name} || ' +00:00', '%Y-%m-%d %H:%M:%S %z') END AS {name}"
        )
    if dtype in ("bigint", "int"):
        sql_type = "BIGINT" if dtype == "bigint" else "INTEGER"
        return f"CASE WHEN regexp_full_match({name}, {integer}) THEN try_cast({name} AS {sql_type}) END AS {name}"
    if dtype == "double":
        return (
            f"CASE WHEN {name} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN {name} = 'Infinity' THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN regexp_full_match({name}, {decimal}) THEN try_cast({name} AS DOUBLE) END AS {name}"
        )
    if dtype == "boolean":
        return f"CASE {name} WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
    return f"NULLIF({name}, '') AS {name}"


def _clean_sql() -> str:
    cols = [
        _clean_column_sql(f.name, f.dataType.simpleString()) for f in market_schema("zip").fields
    ]
    return (
        "SELECT " + ",\n       ".join(cols) + "\nFROM zip_market_raw\n"
        "WHERE regexp_full_match(table_id, '-?[0-9]+') AND try_cast(table_id AS BIGINT) IS NOT NULL"
    )


TYPED_ZIP_MARKET_SQL = _clean_sql()


def clean_zip_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed zip rows from the text export under a declared schema, unparseable values as NULL.

    Repeated header lines (a non-integer table_id) are dropped; repeats of
    data lines stay. The typed table is written as Parquet and read back.
    """
    path = f"{run_folder(spark, 'clean_zip_market')}/zip_typed"
    typed = clean_text_panel(read_zip_text(spark, data_dir), "zip")
    write_parquet(typed, path)
    return spark.read.schema(typed.schema).parquet(path)


def _quarantine_sql() -> str:
    integer = "'-?[0-9]+'"
    decimal = r"'[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?'"
    counts = ("homes_sold", "pending_sales", "new_listings", "inventory")
    checks = []
    for c in METRIC_COLUMNS:
        if c in counts:
            valid = f"(regexp_full_match({c}, {integer}) AND try_cast({c} AS BIGINT) IS NOT NULL)"
        else:
            valid = f"({c} IN ('NaN', 'Infinity') OR regexp_full_match({c}, {decimal}))"
        checks.append(f"({c} IS NOT NULL AND {c} <> '' AND {c} <> 'NA' AND NOT {valid})")
    bad_key = "NOT coalesce(regexp_full_match(table_id, '-?[0-9]+') AND try_cast(table_id AS BIGINT) IS NOT NULL, false)"
    bad_date = (
        "NOT coalesce("
        "(regexp_full_match(period_begin, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(period_begin, '%Y-%m-%d') IS NOT NULL)"
        " OR (regexp_full_match(period_begin, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(period_begin, '%m/%d/%Y') IS NOT NULL), false)"
        " OR NOT coalesce(regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
        " AND try_strptime(last_updated, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"
    )
    bad_number = " OR ".join(checks)
    return (
        "SELECT * FROM (SELECT table_id, period_begin, region, last_updated, "
        f"CASE WHEN {bad_key} THEN 'bad_key' WHEN {bad_date} THEN 'bad_date' "
        f"WHEN {bad_number} THEN 'bad_number' END AS reason FROM zip_market_raw) WHERE reason IS NOT NULL"
    )


QUARANTINED_ZIP_ROWS_SQL = _quarantine_sql()


def quarantine_zip_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip export lines failing validation, with the first failed check (bad_key, bad_date, bad_number).

    The quarantine is written as its own table next to the typed rows.
    """
    path = f"{run_folder(spark, 'quarantine_zip_market')}/zip_quarantine"
    rejected = quarantine_text_panel(read_zip_text(spark, data_dir))
    write_parquet(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


# ---------------------------------------------------------------- merges and audits

_UPSERT_COLUMNS = list(NATURAL_KEY) + [
    "region", "median_sale_price", "median_list_price", "homes_sold", "inventory", "last_updated",
]

CURRENT_COUNTY_SUMMARY_SQL = f"SELECT {column_list(_UPSERT_COLUMNS)} FROM ({current_rows('county_market')})"

BATCH_BOUNDARY = "2020-01-01 00:00:00"


def upsert_market_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the county current-version table from rows published before 2020, then merge the rest.

    The second merge of the same batch is a no-op; the returned table equals
    the current version per key over the whole feed.
    """
    schema = market_schema("county")
    county = read_market(spark, data_dir, "county")
    boundary = F.to_timestamp(F.lit(BATCH_BOUNDARY + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")
    first = county.where(F.col("last_updated") < boundary)
    later = county.where(F.col("last_updated") >= boundary)
    table = VersionedTable(spark, f"{run_folder(spark, 'upsert_market_versions')}/county_current", schema)
    table.create(first)
    table.merge(later)
    table.merge(later)
    return table.read().select(*_UPSERT_COLUMNS)


VERSION_AUDIT_SQL = f"""
SELECT {column_list(NATURAL_KEY)},
       count(*) AS copies,
       count(DISTINCT last_updated) AS versions,
       min(last_updated) AS first_updated,
       max(last_updated) AS last_updated,
       CAST(floor((epoch_us(min(last_updated)) - epoch_us(CAST(min(period_end) AS TIMESTAMP))) / 86400000000) AS INTEGER) AS late_days
FROM county_market
GROUP BY {column_list(NATURAL_KEY)}
HAVING count(*) > 1
"""


def version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """County keys published more than once: copies, distinct versions, first/last publication, days late."""
    return audit_versions(read_market(spark, data_dir, "county"))


def _missing_profile_sql() -> str:
    fields = market_schema("neighborhood").fields
    parts = []
    for f in fields:
        floating = f.dataType.simpleString() == "double"
        nans = f"count(*) FILTER (WHERE isnan({f.name}))" if floating else "CAST(0 AS BIGINT)"
        infs = f"count(*) FILTER (WHERE isinf({f.name}))" if floating else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
            f"{nans} AS nans, {infs} AS infinities FROM neighborhood_market"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_COUNTS_SQL = _missing_profile_sql()


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and infinite counts per column of the raw neighborhood table (all rows, all versions)."""
    return profile_missing(read_market(spark, data_dir, "neighborhood"))
