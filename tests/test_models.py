"""Metrics, least squares and elastic net, tree models and tuning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from panelfit.operators.linear import fit_linear, merge_all, moments
from panelfit.operators.metrics import evaluate, regression_metrics
from panelfit.operators.trees import forest, forest_gain_shares, gbt, regression_pipeline, staged_rmse


def test_metrics_match_evaluator(spark):
    scored = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "label double, prediction double")
    rmse, r2, n = evaluate(scored)
    assert n == 4 and math.isclose(rmse, 1.224745, rel_tol=1e-6) and math.isclose(r2, 0.571429, rel_tol=1e-5)
    for metric, value in (("rmse", rmse), ("r2", r2)):
        assert math.isclose(RegressionEvaluator(metricName=metric).evaluate(scored), value, rel_tol=1e-12)


def test_r2_of_constant_label(spark):
    worse = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "label double, prediction double")
    exact = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    assert evaluate(worse)[1] == float("-inf")
    assert math.isnan(evaluate(exact)[1])


def test_grouped_metrics_add_up(spark):
    rows = [("a", 1.0, 1.5), ("a", 2.0, 2.0), ("b", 5.0, 3.0), ("b", 7.0, 8.0), ("b", 1.0, 1.0)]
    scored = spark.createDataFrame(rows, "g string, label double, prediction double")
    per_group = regression_metrics(scored, by=["g"]).collect()
    overall = regression_metrics(scored).first()
    weighted = sum(r.n * r.rmse**2 for r in per_group) / sum(r.n for r in per_group)
    assert math.isclose(weighted, overall.rmse**2, rel_tol=1e-12)


def _synthetic(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 10.0, 0.1] + [5.0, -2.0, 0.0]
    x[:, 2] += 0.3 * x[:, 0]
    y = 2.0 + x @ np.array([1.5, -0.2, 4.0]) + rng.normal(scale=0.5, size=n)
    fold = np.arange(n) % 4
    rows = [(i, float(a), float(b), float(c), float(t), int(f)) for i, ((a, b, c), t, f) in enumerate(zip(x, y, fold))]
    return spark.createDataFrame(rows, "id bigint, x1 double, x2 double, x3 double, label double, fold int"), x, y, fold


FEATURES = ["x1", "x2", "x3"]


def test_ols_matches_numpy(spark):
    df, x, y, _ = _synthetic(spark)
    model = fit_linear(moments(df, FEATURES, "label")[None], FEATURES)
    design = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose([model.intercept, *model.coefficients], beta, rtol=1e-10, atol=1e-10)


def test_merged_group_statistics_equal_whole(spark):
    df, _, _, _ = _synthetic(spark)
    per_fold = moments(df, FEATURES, "label", by="fold")
    whole = moments(df, FEATURES, "label")[None]
    merged = merge_all(per_fold.values())
    assert merged.n == whole.n
    assert np.allclose(merged.mean, whole.mean, rtol=1e-12)
    assert np.allclose(merged.comoment, whole.comoment, rtol=1e-10)


def test_groups_spread_over_many_tasks_count_every_row(spark):
    rows = spark.range(0, 7919, 1, 23).selectExpr("nullif(id % 7, 0) AS g", "double(id) AS x", "double(id % 3) AS label")
    found = moments(rows, ["x"], "label", by="g")
    assert {g: m.n for g, m in found.items()} == {k or None: len(range(k, 7919, 7)) for k in range(7)}
    assert found[None].mean[0] == pytest.approx(np.arange(0, 7919, 7).mean(), rel=1e-12)


def test_one_feature_elastic_net_closed_form(spark):
    df, x, y, _ = _synthetic(spark)
    sx, sy = x[:, 0].std(), y.std()
    r = np.corrcoef(x[:, 0], y)[0, 1]
    stats = moments(df, ["x1"], "label")[None]
    for reg, mix in ((0.5, 0.0), (0.5, 1.0), (2.0, 0.5), (50.0, 0.7)):
        lam = reg / sy
        slope = np.sign(r) * max(abs(r) - lam * mix, 0.0) / (1.0 + lam * (1.0 - mix)) * sy / sx
        model = fit_linear(stats, ["x1"], reg, mix)
        assert math.isclose(model.coefficients[0], slope, rel_tol=1e-9, abs_tol=1e-12)


def test_elastic_net_optimality_conditions(spark):
    df, x, y, _ = _synthetic(spark)
    stats = moments(df, FEATURES, "label")[None]
    z = (x - x.mean(0)) / x.std(0)
    u = (y - y.mean()) / y.std()
    for reg, mix in ((0.3, 1.0), (1.0, 0.5), (5.0, 0.25)):
        model = fit_linear(stats, FEATURES, reg, mix)
        b = model.coefficients * x.std(0) / y.std()
        lam = reg / y.std()
        grad = -(z.T @ (u - z @ b)) / len(y) + lam * (1 - mix) * b
        for j in range(3):
            if b[j] != 0:
                assert abs(grad[j] + lam * mix * np.sign(b[j])) < 1e-9
            else:
                assert abs(grad[j]) <= lam * mix + 1e-9


def test_ridge_matches_mllib(spark):
    df, _, _, _ = _synthetic(spark)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)
    ours = fit_linear(moments(df, FEATURES, "label")[None], FEATURES, 0.8, 0.0)
    theirs = LinearRegression(regParam=0.8, elasticNetParam=0.0, solver="normal").fit(assembled)
    assert np.allclose(ours.coefficients, theirs.coefficients.toArray(), rtol=1e-3)


STUMP_ROWS = [(1.0, 1.0), (2.0, 2.0), (3.0, 10.0), (4.0, 13.0)]


def test_forest_stump(spark):
    df = spark.createDataFrame(STUMP_ROWS, "x double, label double")
    model = forest(num_trees=1, max_depth=1, bootstrap=False, featureSubsetStrategy="all")
    fitted = regression_pipeline(["x"], model, scale=False).fit(df)
    predictions = [r.prediction for r in fitted.transform(df).orderBy("x").collect()]
    assert predictions == pytest.approx([1.5, 1.5, 11.5, 11.5])


def test_boosted_stumps_and_diagnostics(spark):
    df = spark.createDataFrame(STUMP_ROWS, "x double, label double")
    fitted = regression_pipeline(["x"], gbt(max_iter=2, max_depth=1), scale=False).fit(df)
    scored = fitted.transform(df).orderBy("x")
    assert [r.prediction for r in scored.collect()] == pytest.approx([1.4, 1.4, 11.4, 11.8])
    booster = fitted.stages[-1]
    assembled = fitted.stages[0].transform(df)
    curve = staged_rmse(booster, assembled, "features")
    assert len(curve) == 2 and curve[-1] == pytest.approx(evaluate(scored)[0])


def test_forest_gain_shares_weigh_splits_by_their_gain(spark, scratch_dir):
    # The first split, on x, lowers the squared error by 400; the second, on z among x = 1, by 0.5.
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0), (0.0, 1.0, 0.0), (1.0, 0.0, 19.5), (1.0, 1.0, 20.5)], "x double, z double, label double"
    )
    model = forest(num_trees=1, max_depth=2, bootstrap=False, featureSubsetStrategy="all")
    fitted = regression_pipeline(["x", "z"], model, scale=False).fit(df)
    shares = forest_gain_shares(fitted.stages[-1], f"{scratch_dir}/model")
    assert shares == pytest.approx([400 / 400.5, 0.5 / 400.5])
