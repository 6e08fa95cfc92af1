"""Price models for incomplete rows, shuffle importance, unseen regions and resampled error intervals."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfit.columns import CORE_FEATURES, SALE_PRICE
from panelfit.operators.importance import shuffle_importance, with_shuffled_features
from panelfit.operators.logprice import fit_log_price, log_price_moments, predict_by
from panelfit.operators.metrics import evaluate, interval, resampled_metrics
from panelfit.plans import drivers


def test_log_prices_follow_a_power_law_and_take_any_row(spark):
    draw = random.Random(1)
    data = [(i, x := draw.uniform(1e5, 1e6), 3.0 * (1 + x) ** 0.9) for i in range(200)]
    rows = spark.createDataFrame(data, "id int, x double, price double")
    model = fit_log_price(log_price_moments(rows, ["x"], "price")[None], ["x"])
    for r in rows.withColumn("p", model.predict()).collect():
        assert r.p == pytest.approx(r.price, rel=1e-6)
    odd = spark.createDataFrame([(None,), (math.nan,), (math.inf,), (-math.inf,), (0.0,), (-5.0,), (1e300,)], "x double")
    assert all(math.isfinite(r.p) and r.p > 0 for r in odd.select(model.predict().alias("p")).collect())


def test_prices_of_many_models_are_no_long_expression(spark):
    rows = spark.range(400).selectExpr("id % 8 AS level", "1 + id % 13 AS x", "double(exp(id % 8 + id % 13)) AS price")
    stats = log_price_moments(rows, ["x"], "price", by="level")
    models = {level: fit_log_price(s, ["x"]) for level, s in stats.items()}
    assert sorted(models) == list(range(8)) and all(s.n == 50 for s in stats.values())
    all_ = predict_by(models, "level")
    assert "log1p" not in str(all_).lower()
    odd = spark.createDataFrame([(0, 2.0), (0, None), (0, math.nan), (0, math.inf), (7, 2.0), (9, 2.0), (None, 2.0)], "level int, x double")
    known, *missing, other, unseen, null = [r[0] for r in odd.coalesce(1).select(all_).collect()]
    assert len(set(missing)) == 1 and missing[0] > 0 and other > 100 * known > 0 and unseen is None and null is None


def test_shuffled_copies_change_one_feature_and_keep_its_values(spark):
    rows = spark.createDataFrame([(g, i, i * 10, -i) for g in ("a", None) for i in range(40)], "g string, id int, x int, y int")
    copies = with_shuffled_features(rows, ["x", "y"], ["id"], "g").collect()
    assert len(copies) == 3 * 80
    for g in ("a", None):
        for name in ("x", "y"):
            part = [r for r in copies if r.g == g and r.shuffled == name]
            assert sorted(r[name] for r in part) == sorted(r[name] for r in rows.where(F.col("g").eqNullSafe(F.lit(g))).collect())
            assert sum(r[name] == (r.id * 10 if name == "x" else -r.id) for r in part) == 0
            other = "y" if name == "x" else "x"
            assert all(r[other] == (r.id * 10 if other == "x" else -r.id) for r in part)


def test_a_planted_feature_leads_and_a_useless_one_scores_nothing(spark):
    draw = random.Random(2)
    data = [("all", i, draw.random(), draw.random(), draw.random()) for i in range(500)]
    rows = spark.createDataFrame(data, "g string, id int, strong double, weak double, useless double")
    copies = with_shuffled_features(rows, ["strong", "weak", "useless"], ["id"], "g").alias("c")
    truth = rows.select("id", (10 * F.col("strong") + F.col("weak")).alias("label"))
    scored = copies.join(truth, "id").withColumn("off", F.abs(10 * F.col("strong") + F.col("weak") - F.col("label")))
    found = {r.feature: r.importance for r in shuffle_importance(scored, "g", "off").collect()}
    assert found["strong"] > 5 * found["weak"] > 0 and abs(found["useless"]) < 1e-9


def test_intervals_agree_with_resampling_in_numpy(spark):
    draw = np.random.default_rng(4)
    y = draw.lognormal(3, 1, 300)
    p, q = y + draw.normal(0, 5, 300), y + draw.standard_t(3, 300) * 4
    rows = [(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(y, p, q))]
    scored = spark.createDataFrame(rows, "id int, label double, p double, q double")
    ours = resampled_metrics(scored, ["p", "q"], ["id"]).toPandas()
    picks = draw.integers(0, 300, (20_000, 300))
    errors = {name: np.sqrt(((x - y) ** 2)[picks].mean(1)) for name, x in (("p", p), ("q", q))}
    spread = {name: 1 - errors[name] ** 2 / y[picks].var(1) for name in errors}
    cases = [(ours.rmse_p, errors["p"]), (ours.r2_q, spread["q"]), (ours.rmse_p - ours.rmse_q, errors["p"] - errors["q"])]
    for drawn, reference in cases:
        low, high = interval(drawn)
        assert 0.01 < (reference < low).mean() < 0.04 and 0.01 < (reference > high).mean() < 0.04


def test_predictions_for_a_fold_do_not_depend_on_its_prices(spark):
    draw = random.Random(6)
    features = [c for c in CORE_FEATURES if c != "homes_sold"]
    schema = ", ".join(["id int", "fold int", f"{SALE_PRICE} double", "homes_sold double", *[f"{c} double" for c in features]])
    data = [(i, i % 5, draw.uniform(1e5, 9e5), draw.choice([None, 3.0]), *[draw.choice([draw.random(), math.nan, math.inf]) for _ in features])
            for i in range(300)]

    def predicted(rows):
        return {r.id: r.prediction for r in drivers.predict_unseen_groups(spark.createDataFrame(rows, schema).coalesce(1), "fold").collect()}

    before = predicted(data)
    after = predicted([(i, f, 7.0 if f == 2 else price, *rest) for i, f, price, *rest in data])
    assert all(math.isfinite(p) and p > 0 for p in before.values())
    assert all(before[i] == after[i] for i in before if i % 5 == 2) and any(before[i] != after[i] for i in before)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_unseen_regions_are_priced_far_better_than_by_the_median(spark, request, folder):
    rows = drivers.unseen_region_predictions(spark, request.getfixturevalue(folder)).toPandas()
    assert (rows.groupby("table_id").fold.nunique() == 1).all()
    sizes = rows.fold.value_counts().reindex(range(5), fill_value=0)
    assert sizes.max() - sizes.min() <= rows.table_id.value_counts().max()
    assert np.isfinite(rows.prediction).all() and (rows.prediction > 0).all()
    error, plain = (np.abs(np.log(p / rows.label)).mean() for p in (rows.prediction, rows.label.median()))
    assert error < plain / 2


def test_price_drivers_of_every_level(spark, sf001):
    found = drivers.price_drivers_by_level(spark, sf001).toPandas()
    assert len(found) == 4 * (len(CORE_FEATURES) + 1)
    for _, level in found.groupby("level"):
        ordered = level.sort_values("position")
        assert ordered.importance.is_monotonic_decreasing and ordered.error.nunique() == 1
        control = level[level.feature == drivers.CONTROL].importance.item()
        assert abs(control) < 0.1 * level.importance.max()
