"""Keyed splits and folds, missing-value handling, region numbering and min-max scaling."""

from __future__ import annotations

import datetime as dt
import hashlib
from pyspark.sql import functions as F

from panelfit.functions.keyhash import key_bucket, key_fold
from panelfit.operators.prepare import drop_missing, fill_missing
from panelfit.operators.split import keyed_sample, keyed_split, with_fold

KEY_SCHEMA = "table_id bigint, period_begin date, property_type_id int, is_seasonally_adjusted boolean"


def _keys(spark, n=400):
    rows = [(1000 + i, dt.date(2012 + i % 11, 1 + i % 12, 1), [-1, 3, 6][i % 3], i % 7 == 0) for i in range(n)]
    return spark.createDataFrame(rows, KEY_SCHEMA)


def _python_hash(salt, tid, begin, ptype, adjusted):
    text = f"{salt}|42|{tid}|{begin.isoformat()}|{ptype}|{'true' if adjusted else 'false'}"
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def test_key_bucket_matches_md5_definition(spark):
    rows = _keys(spark).select("*", key_bucket("split").alias("b"), key_fold(5).alias("f")).collect()
    for r in rows:
        key = (r.table_id, r.period_begin, r.property_type_id, r.is_seasonally_adjusted)
        assert r.b == _python_hash("split", *key) % 10000
        assert r.f == _python_hash("fold", *key) % 5


def test_split_is_disjoint_complete_and_partition_free(spark):
    keys = _keys(spark)
    train, test = keyed_split(keys, 0.8)
    assert train.count() + test.count() == keys.count()
    assert train.join(test, list(keys.columns)).count() == 0
    again, _ = keyed_split(keys.repartition(5).orderBy(F.rand(7)), 0.8)
    assert sorted(map(tuple, train.collect())) == sorted(map(tuple, again.collect()))
    assert 0.7 < train.count() / keys.count() < 0.9


def test_sample_membership_is_a_key_property(spark):
    keys = _keys(spark)
    small = {tuple(r) for r in keyed_sample(keys.limit(100), 0.15).collect()}
    large = {tuple(r) for r in keyed_sample(keys, 0.15).collect()}
    assert small <= large


def test_folds_cover_range(spark):
    folds = {r.fold for r in with_fold(_keys(spark), 5).select("fold").distinct().collect()}
    assert folds == {0, 1, 2, 3, 4}


def test_fill_missing_keeps_types_and_infinities(spark):
    df = spark.createDataFrame([(1, 1.0), (None, float("nan")), (3, None), (4, float("inf"))], "a bigint, x double")
    filled = fill_missing(df, ["a", "x"], 0.0)
    assert dict(filled.dtypes) == {"a": "bigint", "x": "double"}
    assert [tuple(r) for r in filled.collect()] == [(1, 1.0), (0, 0.0), (3, 0.0), (4, float("inf"))]
    assert drop_missing(df, ["x"]).count() == 2
