"""Neighborhood segments: like profiles together, each region nearest to its own segment."""

from __future__ import annotations

import numpy as np
import pytest

from panelfit.plans.segments import MEASURES, buyer_behavior_segments, segment_profiles


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_regions_are_nearest_to_their_own_segment(spark, request, folder):
    found = buyer_behavior_segments(spark, request.getfixturevalue(folder)).toPandas()
    x = found[list(MEASURES)].to_numpy()
    x = x[:, x.std(0) > 0] / x.std(0)[x.std(0) > 0]
    segments = sorted(found.segment.unique())
    assert segments == list(range(1, min(5, len(np.unique(x, axis=0))) + 1))
    means = np.array([x[found.segment == s].mean(0) for s in segments])
    away = np.linalg.norm(x[:, None] - means, axis=2)
    own = away[np.arange(len(x)), found.segment - 1]
    assert (own <= away.min(1) + 1e-9).mean() >= 0.99
    assert found.groupby("segment").sold_above_list.mean().is_monotonic_decreasing


def test_few_profiles_are_their_own_segments(spark):
    rows = [(i, *[float(i % 3 if m == "sold_above_list" else 1) for m in MEASURES]) for i in range(9)]
    profiles = spark.createDataFrame(rows, ", ".join(["table_id long", *[f"{m} double" for m in MEASURES]]))
    assert {r.table_id: r.segment for r in segment_profiles(profiles).collect()} == {i: 3 - i % 3 for i in range(9)}
    assert segment_profiles(profiles.where("false")).count() == 0
