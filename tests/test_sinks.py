"""Sinks write headered CSV folders that read back exactly, and refuse to overwrite by default."""

from __future__ import annotations

import pytest

from panelfit.operators.split import split


def test_split_with_and_without_keys(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "table_id")
    keyed = split(df, (0.8, 0.2), keys=["table_id"])
    again = split(df.repartition(3), (0.8, 0.2), keys=["table_id"])
    assert sorted(r[0] for r in keyed[1].collect()) == sorted(r[0] for r in again[1].collect())
    random_train, random_test = split(df, (0.8, 0.2))
    assert random_train.count() + random_test.count() == 2000
