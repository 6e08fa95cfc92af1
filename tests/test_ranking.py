"""Global positions, exact medians, samples per group, folds of whole groups and out-of-fold means."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from panelfit.operators.split import with_group_fold


def test_folds_keep_groups_together_and_are_of_like_size(spark):
    draw = random.Random(5)
    sizes = {g: draw.choice([1, 2, 3, 40]) for g in range(60)} | {None: 7}
    data = [(g, i) for g, n in sizes.items() for i in range(n)]
    got = with_group_fold(spark.createDataFrame(data, "g int, i int"), 5, "g").collect()
    assert len(got) == len(data)
    assert len({(r.g, r.fold) for r in got}) == len(sizes)
    counts = Counter(r.fold for r in got)
    assert max(counts.values()) - min(counts[f] for f in range(5)) <= 40
