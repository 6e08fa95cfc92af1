"""Current versions, merges, version audit and the partitioned current-version table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelfit.columns import NATURAL_KEY
from panelfit.operators.versions import VersionedTable, latest_version, merge_versions, version_audit

SCHEMA = (
    "table_id bigint, period_begin date, period_duration int, property_type_id int, "
    "is_seasonally_adjusted boolean, period_end date, median_sale_price double, last_updated timestamp"
)


def _row(tid, month, price, day, ptype=-1):
    begin = dt.date(2020, month, 1)
    end = dt.date(2020, month, 28)
    return (tid, begin, 30, ptype, False, end, price, dt.datetime(2020, 6, day, 12, 0, 0))


def _feed(spark):
    # A made-up feed: repeats, a restatement, a late older version and a hot key.
    rows = [
        _row(1, 1, 100.0, 1),
        _row(1, 1, 100.0, 1),  # exact repeat
        _row(1, 1, 110.0, 9),  # restatement
        _row(1, 2, None, 2),
        _row(2, 1, float("nan"), 3),
        _row(2, 1, 205.0, 2),  # older version arriving later in the feed
    ]
    # a hot key holding many copies of one version
    rows += [_row(3, 3, 300.0, 4)] * 40
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_version_keeps_newest_row(spark):
    out = {(r.table_id, r.period_begin.month): r for r in latest_version(_feed(spark)).collect()}
    assert len(out) == 4
    assert out[(1, 1)].median_sale_price == 110.0
    assert out[(1, 2)].median_sale_price is None
    assert out[(2, 1)].median_sale_price != out[(2, 1)].median_sale_price  # NaN kept as it is
    assert out[(3, 3)].median_sale_price == 300.0
    assert latest_version(_feed(spark)).columns[:5] == list(NATURAL_KEY)


def test_latest_version_ignores_partitioning(spark):
    feed = _feed(spark)
    a = sorted(map(tuple, latest_version(feed.repartition(7)).collect()), key=str)
    b = sorted(map(tuple, latest_version(feed.coalesce(1)).collect()), key=str)
    assert str(a) == str(b)


def test_merge_is_upsert_and_idempotent(spark):
    feed = _feed(spark)
    first = feed.where(F.col("last_updated") < F.lit(dt.datetime(2020, 6, 3)))
    later = feed.where(F.col("last_updated") >= F.lit(dt.datetime(2020, 6, 3)))
    target = latest_version(first)
    merged = merge_versions(target, later)
    twice = merge_versions(merged, later)
    whole = latest_version(feed)
    as_set = lambda df: sorted(str(tuple(r)) for r in df.collect())
    assert as_set(merged) == as_set(whole)
    assert as_set(twice) == as_set(whole)


def test_older_incoming_version_does_not_replace(spark):
    target = latest_version(spark.createDataFrame([_row(9, 1, 900.0, 20)], SCHEMA))
    incoming = spark.createDataFrame([_row(9, 1, 1.0, 5)], SCHEMA)
    assert merge_versions(target, incoming).first().median_sale_price == 900.0


def test_version_audit(spark):
    audit = {r.table_id: r for r in version_audit(_feed(spark)).collect()}
    assert set(audit) == {1, 2, 3}
    assert (audit[1].copies, audit[1].versions) == (3, 2)
    assert (audit[3].copies, audit[3].versions) == (40, 1)
    assert audit[1].first_updated == dt.datetime(2020, 6, 1, 12, 0)
    assert audit[1].late_days == (dt.date(2020, 6, 1) - dt.date(2020, 1, 28)).days


def test_versioned_table_merges_touched_partitions(spark, scratch_dir):
    feed = _feed(spark)
    schema = feed.schema
    table = VersionedTable(spark, f"{scratch_dir}/current", schema)
    table.create(feed.where(F.col("table_id") == 1))
    table.merge(feed.where(F.col("table_id") != 1))
    table.merge(feed)
    got = sorted(str(tuple(r)) for r in table.read().collect())
    want = sorted(str(tuple(r)) for r in latest_version(feed).select(*schema.fieldNames()).collect())
    assert got == want


def test_versioned_table_keeps_null_periods_and_survives_replays(spark, scratch_dir):
    feed = _feed(spark)
    undated = feed.where("table_id = 2").withColumn("period_begin", F.lit(None).cast("date"))
    table = VersionedTable(spark, f"{scratch_dir}/replayed", feed.schema)
    table.merge(undated)
    table.merge(undated.withColumn("table_id", F.lit(77).cast(feed.schema["table_id"].dataType)))
    table.merge(undated)  # as after a stop between writing a batch and noting it
    assert sorted(r.table_id for r in table.read().collect()) == [2, 77]
    assert table.compact(f"{scratch_dir}/compacted").read().count() == 2
