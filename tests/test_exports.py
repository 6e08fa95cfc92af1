"""Headered CSV exports serve every job as the Parquet tables do, and results are replaced by new editions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from panelfit.sources.market import CSV_FORMAT, read_exports


def same_rows(a, b) -> bool:
    """Equal rows, NaN being equal to itself."""
    assert a.schema.simpleString() == b.schema.simpleString()
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_files_of_different_layouts_load_as_one_table(spark, scratch_dir):
    schema = "id int, t string, x double, at timestamp"
    texts = ['a, "b"', " spaced ", "é\\", "two\nlines", "dos\r\nlines", "", None, "NaN"]
    times = "timestamp'2020-02-03 04:05:06.789012'"
    rows = spark.createDataFrame(
        [(i, t, x) for i, (t, x) in enumerate(zip(texts, [1.5, float("nan"), float("inf"), -float("inf"), None, 0.0, 1e-300, 2.0]))],
        "id int, t string, x double").withColumn("at", F.expr(times))
    stamped = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", **CSV_FORMAT}
    folder = f"{scratch_dir}/exports"
    rows.where("id < 4").select("t", "at", "x", F.lit("new").alias("other"), "id").write.options(**stamped).csv(f"{folder}/2020 [a]")
    rows.where("id >= 4").repartition(3).select("id", "at", "t").write.options(**stamped).csv(f"{folder}/2015 %20{{b}}")
    declared = spark.createDataFrame([], schema).schema
    expected = rows.withColumn("x", F.when(F.col("id") < 4, F.col("x")))
    assert same_rows(read_exports(spark, folder, declared, ["id"]), expected)
    with pytest.raises(ValueError, match="2015.*has no column x"):
        read_exports(spark, folder, declared, ["x"])
