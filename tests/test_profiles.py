"""Missing-value profile, label shape and approximate quantiles."""

from __future__ import annotations

import math
import os

import numpy as np

from support import data_root
from panelfit.operators.profile import approx_label_quantiles, label_skew_summary, missing_value_profile
from panelfit.plans import profiles


def test_missing_value_profile_counts(spark):
    rows = [(1.0, 1, "a"), (float("nan"), None, None), (float("inf"), 2, "b"), (None, 3, "c"), (float("-inf"), 4, "d")]
    df = spark.createDataFrame(rows, "x double, n bigint, s string")
    got = {r.column_name: (r.rows, r.nulls, r.nans, r.infinities) for r in missing_value_profile(df).collect()}
    assert got == {"x": (5, 1, 1, 2), "n": (5, 1, 0, 0), "s": (5, 1, 0, 0)}


def test_skew_matches_numpy(spark):
    values = [1.0, 2.0, 2.0, 3.0, 10.0, 250.0, -4.0, float("nan"), None, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "median_sale_price double")
    out = {r.scale: r for r in label_skew_summary({"l": df}, "median_sale_price").collect()}
    x = np.array([1.0, 2.0, 2.0, 3.0, 10.0, 250.0])
    for scale, v in (("raw", x), ("log1p", np.log1p(x))):
        r = out[scale]
        assert r.n == len(v)
        assert math.isclose(r.mean, v.mean(), rel_tol=1e-12)
        assert math.isclose(r.stddev, v.std(ddof=1), rel_tol=1e-12)
        skew = ((v - v.mean()) ** 3).mean() / v.std() ** 3
        assert math.isclose(r.skewness, skew, rel_tol=1e-9)


def test_quantiles_within_rank_bound(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    result = profiles.approx_label_quantiles(spark, data_dir).collect()
    assert len(result) == 21
    levels = profiles._current_levels(spark, data_dir)
    for level, df in levels.items():
        values = np.sort(np.array([r[0] for r in df.collect() if r[0] is not None and math.isfinite(r[0])]))
        n = len(values)
        for r in (row for row in result if row.level == level):
            low = np.searchsorted(values, r.value, side="left") + 1
            high = np.searchsorted(values, r.value, side="right")
            target = r.p * n
            assert min(abs(rank - target) for rank in (low, high, min(max(target, low), high))) <= 0.001 * n + 1


def test_quantiles_of_small_frame(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "median_sale_price double")
    got = {r.p: r.value for r in approx_label_quantiles({"l": df}, "median_sale_price").collect()}
    assert got[0.5] == 50.0 and got[0.99] == 99.0


def test_weighted_median_is_the_lowest_value_with_half_of_the_weight(spark):
    import random

    from panelfit.operators.profile import weighted_median

    draw = random.Random(7)
    rows = [(g, float(draw.choice((1, 99, 100, 101, 250, 1e6))), draw.randint(1, 9)) for g in "aaab" for _ in range(40)]
    rows += [("one", 5.0, 1), ("even", 1.0, 2), ("even", 3.0, 2)]
    got = dict(weighted_median(spark.createDataFrame(rows, "g string, v double, w bigint"), ["g"], "v", "w").collect())
    for group in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == group]
        total = sum(w for _, _, w in mine)
        assert got[group] == min(v for _, v, _ in mine if 2 * sum(w for _, x, w in mine if x <= v) >= total)
