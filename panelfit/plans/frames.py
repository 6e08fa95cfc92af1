"""Modelling frames, keyed splits and feature state, exposed as tables.

These jobs show, as plain DataFrames, the inputs the model-comparison jobs
train on: current rows, labels, calendar and region features, the keyed
train/test split, folds and samples, and min-max scaling state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.columns import (
    CORE_FEATURES,
    COUNT_COLUMNS,
    COUNTY_NUMERIC_FEATURES,
    LIST_PRICE,
    NATURAL_KEY,
    ROW_KEY,
    SALE_PRICE,
    SHORT_KEY,
)
from panelfit.functions.keyhash import fraction_threshold, key_bucket, key_fold, key_hash
from panelfit.functions.labels import calendar_features, log1p_label as log1p_of
from panelfit.operators.features import (
    as_array,
    assembler,
    collect_ranges,
    feature_ranges as ranges_of,
    fit_region_encoder,
    min_max_scale,
    out_of_fold_mean,
    region_numbering,
)
from panelfit.operators.prepare import drop_missing, feature_array, fill_missing, finite_cases
from panelfit.operators.ranking import first_per_group
from panelfit.operators.split import keyed_sample, with_fold, with_part
from panelfit.plans.ingest import current_panel
from panelfit.plans.sql_text import bucket_sql, column_list, current_rows, finite_sql, key_hash_sql, not_missing_sql

COUNTY_FEATURES = COUNTY_NUMERIC_FEATURES + ("month", "year")
TRAIN_FRACTION = 0.8
STATE_TRAIN_FRACTION = 0.85
SAMPLE_FRACTION = 0.15


# ---------------------------------------------------------------- county frame

def county_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current county rows with a list price: label, calendar features, zero-filled numeric features.

    Keeps ``is_seasonally_adjusted`` so the row key hash can be computed.
    """
    current = current_panel(spark, data_dir, "county", ["region", LIST_PRICE, *COUNTY_NUMERIC_FEATURES])
    labelled = drop_missing(current, [LIST_PRICE])
    frame = labelled.select(
        *SHORT_KEY,
        "is_seasonally_adjusted",
        "region",
        F.col(LIST_PRICE).alias("label"),
        *calendar_features("period_begin"),
        *COUNTY_NUMERIC_FEATURES,
    )
    return fill_missing(frame, COUNTY_NUMERIC_FEATURES, 0.0)


def is_training_row(fraction: float = TRAIN_FRACTION, salt: str = "split"):
    return key_bucket(salt, ROW_KEY) < fraction_threshold(fraction)


def _zero_fill_sql(c: str) -> str:
    if c in COUNT_COLUMNS:
        return f"coalesce({c}, 0) AS {c}"
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"


COUNTY_FRAME_SQL = f"""
SELECT table_id, period_begin, property_type_id, is_seasonally_adjusted, region,
       median_list_price AS label,
       CAST(month(period_begin) AS INTEGER) AS month, CAST(year(period_begin) AS INTEGER) AS year,
       {', '.join(_zero_fill_sql(c) for c in COUNTY_NUMERIC_FEATURES)}
FROM ({current_rows('county_market')})
WHERE {not_missing_sql([LIST_PRICE])}
"""

_COUNTY_FRAME_COLUMNS = list(SHORT_KEY) + ["region", "label", "month", "year", *COUNTY_NUMERIC_FEATURES]

COUNTY_MODEL_FRAME_SQL = f"SELECT {column_list(_COUNTY_FRAME_COLUMNS)} FROM ({COUNTY_FRAME_SQL})"


def county_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """County modelling frame: current rows with a list price, month/year, numeric features zero-filled."""
    return county_frame(spark, data_dir).select(*_COUNTY_FRAME_COLUMNS)


LOG_LIST_PRICE_SQL = f"""
SELECT table_id, period_begin, property_type_id, median_list_price AS price,
       CASE WHEN median_list_price > -1 THEN ln(1 + median_list_price) END AS log_label
FROM ({current_rows('county_market')})
WHERE {not_missing_sql([LIST_PRICE])}
"""


def log1p_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """County list price beside its log1p, the label of the log-target models."""
    current = drop_missing(current_panel(spark, data_dir, "county", [LIST_PRICE]), [LIST_PRICE])
    return current.select(*SHORT_KEY, F.col(LIST_PRICE).alias("price"), log1p_of(LIST_PRICE).alias("log_label"))


# ---------------------------------------------------------------- region features

REGION_DICTIONARY_SQL = f"""
WITH frame AS ({COUNTY_FRAME_SQL}),
counts AS (
  SELECT region, CAST(sum(CASE WHEN {bucket_sql('split')} < 8000 THEN 1 ELSE 0 END) AS BIGINT) AS training_rows
  FROM frame GROUP BY region),
n AS (SELECT count(*) AS n FROM counts WHERE training_rows > 0 AND region IS NOT NULL)
SELECT region,
       CAST(CASE WHEN training_rows > 0 AND region IS NOT NULL
            THEN row_number() OVER (ORDER BY CASE WHEN training_rows > 0 AND region IS NOT NULL THEN 0 ELSE 1 END,
                                    training_rows DESC, region) - 1
            ELSE (SELECT n FROM n) END AS INTEGER) AS region_index,
       training_rows
FROM counts
"""


def region_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region codes: numbered by training-row frequency (ties by name); test-only regions get n."""
    frame = county_frame(spark, data_dir)
    return region_numbering(frame, is_training_row(), "region")


REGION_INDICATORS_SQL = f"""
WITH frame AS ({COUNTY_FRAME_SQL}),
dictionary AS ({REGION_DICTIONARY_SQL}),
n AS (SELECT count(*) AS n FROM dictionary WHERE training_rows > 0 AND region IS NOT NULL)
SELECT f.table_id, f.period_begin, f.property_type_id,
       CAST(list_transform(range(0, (SELECT n FROM n)),
            lambda i: CASE WHEN i = d.region_index THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS region_vec
FROM frame f JOIN dictionary d ON f.region = d.region
"""


def _encoded_county(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = county_frame(spark, data_dir)
    encoder = fit_region_encoder(frame.where(is_training_row()), "region", "region_vec")
    return encoder.transform(frame)


def region_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region indicator vector per county row, numbered on training rows; unseen regions are all zeros."""
    encoded = _encoded_county(spark, data_dir)
    return encoded.select(*SHORT_KEY, as_array("region_vec"))


COUNTY_FEATURE_VECTOR_SQL = f"""
WITH frame AS ({COUNTY_FRAME_SQL}),
indicators AS ({REGION_INDICATORS_SQL})
SELECT f.table_id, f.period_begin, f.property_type_id, f.label,
       list_concat([{', '.join(f'CAST(f.{c} AS DOUBLE)' for c in COUNTY_NUMERIC_FEATURES + ('month', 'year'))}],
                   i.region_vec) AS features
FROM frame f JOIN indicators i
  ON f.table_id = i.table_id AND f.period_begin = i.period_begin AND f.property_type_id = i.property_type_id
"""


def county_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled county features: 16 numeric and 2 calendar values, then the region indicators."""
    encoded = _encoded_county(spark, data_dir)
    assembled = assembler(list(COUNTY_FEATURES) + ["region_vec"], "features", "keep").transform(encoded)
    return assembled.select(*SHORT_KEY, "label", as_array("features"))


ENCODING_FOLDS = 5

REGION_PRICES_SQL = f"""
WITH rows AS (
  SELECT {column_list(NATURAL_KEY)}, region, median_list_price AS price,
         CASE WHEN {bucket_sql('split')} < 8000 THEN 'train' ELSE 'test' END AS part,
         CASE WHEN {bucket_sql('split')} < 8000 THEN CAST({key_hash_sql('fold')} % {ENCODING_FOLDS} AS INTEGER) END AS fold
  FROM ({current_rows('county_market')}) WHERE {finite_sql([LIST_PRICE])}),
readers AS (SELECT DISTINCT region, fold FROM rows),
same AS (
  SELECT r.region, r.fold, count(d.price) AS support, avg(d.price) AS price
  FROM readers r LEFT JOIN rows d
    ON d.region IS NOT DISTINCT FROM r.region AND d.part = 'train' AND d.fold IS DISTINCT FROM r.fold
  GROUP BY r.region, r.fold),
overall AS (
  SELECT f.fold, avg(d.price) AS price
  FROM (SELECT DISTINCT fold FROM rows) f LEFT JOIN rows d ON d.part = 'train' AND d.fold IS DISTINCT FROM f.fold
  GROUP BY f.fold)
SELECT {column_list(NATURAL_KEY, 'r.')}, r.region, r.part, r.fold, s.support, coalesce(s.price, o.price) AS region_price
FROM rows r
JOIN same s ON s.region IS NOT DISTINCT FROM r.region AND s.fold IS NOT DISTINCT FROM r.fold
JOIN overall o ON o.fold IS NOT DISTINCT FROM r.fold
"""


def region_price_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county row's region as one number: its mean list price among the training rows of other folds."""
    current = current_panel(spark, data_dir, "county", ["region", LIST_PRICE])
    part = F.when(is_training_row(), F.lit("train")).otherwise(F.lit("test"))
    rows = finite_cases(current, [LIST_PRICE]).select(*NATURAL_KEY, "region", LIST_PRICE, part.alias("part"))
    rows = rows.withColumn("fold", F.when(F.col("part") == "train", key_fold(ENCODING_FOLDS)))
    encoded = out_of_fold_mean(rows, "region", LIST_PRICE, "fold", ENCODING_FOLDS)
    return encoded.select(*NATURAL_KEY, "region", "part", "fold", "support", F.col("group_mean").alias("region_price"))


# ---------------------------------------------------------------- complete cases and scaling

def complete_frame(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Current neighborhood rows with the label and all 13 core features present (NULL/NaN dropped)."""
    current = current_panel(spark, data_dir, "neighborhood", [SALE_PRICE, *CORE_FEATURES, *extra])
    return drop_missing(current, [SALE_PRICE, *CORE_FEATURES])


COMPLETE_CASES_SQL = f"""
SELECT {column_list(ROW_KEY)}, median_sale_price AS label,
       [{', '.join(f'CAST({c} AS DOUBLE)' for c in CORE_FEATURES)}] AS features
FROM ({current_rows('neighborhood_market')})
WHERE {not_missing_sql([SALE_PRICE, *CORE_FEATURES])}
"""


def complete_case_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood rows usable without imputation: key, label and the 13 core features as an array."""
    frame = complete_frame(spark, data_dir)
    return frame.select(*ROW_KEY, F.col(SALE_PRICE).alias("label"), feature_array(CORE_FEATURES).alias("features"))


def _ranges_sql(where: str) -> str:
    rows = []
    for position, c in enumerate(CORE_FEATURES, start=1):
        rows.append(
            f"SELECT '{c}' AS feature, {position} AS position, min(CAST({c} AS DOUBLE)) AS min_value, "
            f"max(CAST({c} AS DOUBLE)) AS max_value FROM cases WHERE {where}"
        )
    return "\nUNION ALL\n".join(rows)


TRAINING_FEATURE_RANGES_SQL = f"""
WITH cases AS (SELECT * FROM ({current_rows('neighborhood_market')})
               WHERE {not_missing_sql([SALE_PRICE, *CORE_FEATURES])})
{_ranges_sql(f"{bucket_sql('split')} < 8000")}
"""


def _training_cases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    frame = complete_frame(spark, data_dir)
    bound = fraction_threshold(TRAIN_FRACTION)
    bucket = key_bucket("split", ROW_KEY)
    return frame.where(bucket < bound), frame.where(bucket >= bound)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of each core feature over neighborhood training rows: the state of min-max scaling."""
    train, _ = _training_cases(spark, data_dir)
    return ranges_of(train, CORE_FEATURES)


def _scaled_sql() -> str:
    exprs = []
    for position, c in enumerate(CORE_FEATURES, start=1):
        exprs.append(
            f"(SELECT CASE WHEN r.max_value = r.min_value THEN 0.5 "
            f"ELSE (CAST(t.{c} AS DOUBLE) - r.min_value) / (r.max_value - r.min_value) END "
            f"FROM ranges r WHERE r.position = {position})"
        )
    return f"""
WITH cases AS (SELECT * FROM ({current_rows('neighborhood_market')})
               WHERE {not_missing_sql([SALE_PRICE, *CORE_FEATURES])}),
ranges AS ({_ranges_sql(f"{bucket_sql('split')} < 8000")})
SELECT {column_list(ROW_KEY, 't.')}, [{', '.join(exprs)}] AS scaled
FROM cases t WHERE {bucket_sql('split', 't')} >= 8000
"""


TEST_ROWS_SCALED_SQL = _scaled_sql()


def min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood test-row features scaled to the training range (0.5 for a constant feature, no clipping)."""
    train, test = _training_cases(spark, data_dir)
    ranges = collect_ranges(ranges_of(train, CORE_FEATURES))
    return min_max_scale(test, CORE_FEATURES, ranges, "scaled").select(*ROW_KEY, "scaled")


# ---------------------------------------------------------------- keyed split, folds, sample

KEYED_SPLIT_SQL = f"""
SELECT {column_list(ROW_KEY)}, {bucket_sql('split')} AS bucket,
       CASE WHEN {bucket_sql('split')} < 8000 THEN 'train' ELSE 'test' END AS part
FROM ({current_rows('neighborhood_market')})
"""


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current neighborhood row assigned to train or test by its key hash, 80/20."""
    current = current_panel(spark, data_dir, "neighborhood", [])
    return with_part(current.select(*ROW_KEY), TRAIN_FRACTION).select(*ROW_KEY, "bucket", "part")


STATE_FOLDS_SQL = f"""
SELECT {column_list(ROW_KEY)}, CAST({key_hash_sql('fold')} % 5 AS INTEGER) AS fold
FROM ({current_rows('state_market')})
WHERE {bucket_sql('split')} < 8500
"""


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five keyed folds over the current state training rows (85% keyed split)."""
    current = current_panel(spark, data_dir, "state", []).select(*ROW_KEY)
    train = current.where(key_bucket("split", ROW_KEY) < fraction_threshold(STATE_TRAIN_FRACTION))
    return with_fold(train, 5).select(*ROW_KEY, "fold")


KEYED_SAMPLE_SQL = f"""
SELECT {column_list(ROW_KEY)}, region, median_sale_price, last_updated
FROM ({current_rows('neighborhood_market')})
WHERE {bucket_sql('sample')} < 1500
"""


def market_keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 15% sample of current neighborhood rows by key hash."""
    current = current_panel(spark, data_dir, "neighborhood", ["region", SALE_PRICE])
    sample = keyed_sample(current, SAMPLE_FRACTION, "sample")
    return sample.select(*ROW_KEY, "region", SALE_PRICE, "last_updated")


ROWS_PER_STATE = 300
_STATE_SAMPLE_COLUMNS = (*NATURAL_KEY, "state_code", "region", SALE_PRICE, "last_updated")

STATE_SAMPLE_SQL = f"""
SELECT {column_list(_STATE_SAMPLE_COLUMNS)}
FROM ({current_rows('neighborhood_market')})
QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY {key_hash_sql('sample')}, {column_list(NATURAL_KEY)}) <= {ROWS_PER_STATE}
"""


def state_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same number of current neighborhood rows of every state: those with the smallest key hashes."""
    current = current_panel(spark, data_dir, "neighborhood", ["region", "state_code", SALE_PRICE])
    order = [key_hash("sample"), *[F.asc(c) for c in NATURAL_KEY]]
    return first_per_group(current, "state_code", order, ROWS_PER_STATE).select(*_STATE_SAMPLE_COLUMNS)
