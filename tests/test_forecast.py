"""Keyed and time splits against NumPy, forecasts without later knowledge, and estimates of missing prices."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from panelfit.columns import LIST_PRICE, SALE_PRICE
from panelfit.plans import estimates
from panelfit.plans.forecast import HORIZON, forecast_prices, neighborhood_price_forecast, price_signals, split_evaluation
from panelfit.plans.ingest import current_panel


def test_time_split_matches_numpy(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        begin = dt.date(2019 + i % 4, 1 + i % 12, 1)
        x1, x2 = rng.normal(), rng.normal() * 3
        y = 1.0 + 2.0 * x1 - 0.5 * x2 + (begin.year - 2019) + rng.normal(scale=0.1)
        rows.append((i, begin, -1, False, x1, x2, y))
    df = spark.createDataFrame(
        rows, "table_id bigint, period_begin date, property_type_id int, is_seasonally_adjusted boolean, "
              "x1 double, x2 double, label double")
    out = {r[0]: r for r in split_evaluation(df, ["x1", "x2"], dt.date(2021, 1, 1))}
    data = np.array([(r[4], r[5], r[6]) for r in rows])
    late = np.array([r[1] >= dt.date(2021, 1, 1) for r in rows])
    design = np.column_stack([np.ones(len(data)), data[:, :2]])
    beta = np.linalg.lstsq(design[~late], data[~late, 2], rcond=None)[0]
    rmse = np.sqrt(np.mean((design[late] @ beta - data[late, 2]) ** 2))
    name, n_train, n_test, got_rmse, _ = out["before_2021-01-01"]
    assert (n_train, n_test) == (int((~late).sum()), int(late.sum()))
    assert math.isclose(got_rmse, rmse, rel_tol=1e-9)
    assert out["keyed_80_20"][1] + out["keyed_80_20"][2] == 400


def test_forecasts_do_not_depend_on_later_months(spark, sf0001):
    current = current_panel(spark, sf0001, "neighborhood", [SALE_PRICE, LIST_PRICE])
    cut = F.lit("2019-06-01").cast("date")
    changed = current.withColumn(SALE_PRICE, F.when(F.col("period_begin") > cut, 1e9).otherwise(F.col(SALE_PRICE)))
    known = F.col("target_period") <= F.add_months(cut, HORIZON)
    before, after = (
        {tuple(r)[:5]: r.prediction for r in forecast_prices(price_signals(rows)).where(known).collect()}
        for rows in (current, changed)
    )
    assert before.keys() == after.keys() and len(before) > 100
    assert all(math.isclose(before[k], after[k], rel_tol=1e-12) for k in before)


def test_forecasts_beat_the_last_price_and_reach_beyond_the_data(spark, sf0001):
    forecasts = neighborhood_price_forecast(spark, sf0001)
    row = forecasts.selectExpr(
        "avg(abs(ln(prediction / actual))) AS model", "avg(abs(ln(last_price / actual))) AS last",
        "bool_and(prediction > 0 AND prediction < double('Infinity')) AS usable", "max(target_period) AS reach",
    ).first()
    assert row.model < row.last and row.usable and row.reach.year == 2023


def test_missing_prices_are_estimated_by_the_saved_model(spark, sf0001, scratch_dir):
    used = [SALE_PRICE, *estimates.MODEL_COLUMNS]
    current = current_panel(spark, sf0001, "neighborhood", used)
    estimates.save_price_model(current, scratch_dir)
    first, again = (
        {tuple(r)[:5]: r for r in estimates.estimate_prices(current, scratch_dir).collect()} for _ in range(2)
    )
    assert first == again
    tests = [r for r in first.values() if r.part == "test"]
    median = current.where(SALE_PRICE + " > 0").selectExpr(f"percentile({SALE_PRICE}, 0.5)").first()[0]
    error = sum(abs(math.log(r.prediction / r.label)) for r in tests)
    assert 2 * error < sum(abs(math.log(median / r.label)) for r in tests)
    bare = current.select(*[F.lit(None).cast(t).alias(c) if c in used else F.col(c) for c, t in current.dtypes])
    rows = estimates.estimate_prices(bare, scratch_dir).collect()
    assert len(rows) == current.count() and all(r.part == "missing" and 0 < r.prediction < math.inf for r in rows)
