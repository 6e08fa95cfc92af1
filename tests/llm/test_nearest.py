"""Exact search against all inner products, on invented vectors with ties, repeats and odd values."""

import numpy as np
import pytest

from panelfit.llm.nearest import best_columns, best_matches, inner_products

SCHEMA = "id long, v array<float>, score string, tile int"


def expected(rows, asked, k, levels=1024):
    whole = {(i, tuple(int(np.floor(np.float64(np.float32(x)) * levels)) for x in v)) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = {}
    for i, v in whole:
        if asked(i):
            found = sorted({(-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i and len(w) == len(v)})
            out |= {(i, rank): (j, -score) for rank, (score, j) in enumerate(found[:k], 1)}
    return out


def test_matches_equal_all_inner_products(spark):
    rng = np.random.default_rng(1)
    same = rng.normal(size=6).tolist()
    rows = [(i, same if i % 3 == 0 else rng.normal(size=6).tolist()) for i in range(700)]  # a third are alike
    rows += rows[:50] + [(2**60 + 1, same), (2**60 + 2, [1.0, 2.0])]
    rows += [(800, None), (801, [None] * 6), (802, [float("nan")] * 6), (803, [float("inf")] + same[1:]), (None, same), (804, [])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    for k in (1, 10):
        found = best_matches(vectors, vectors.where("id % 20 = 0 or id > 1000"), k, "id", "v").collect()
        assert {(r.query, r["rank"]): (r.id, r.score) for r in found} == expected(rows, lambda i: i % 20 == 0 or i > 1000, k)
        assert len(found) == len({(r.query, r["rank"]) for r in found})


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0], "x", 1), (2, [2.0], "x", 1)], SCHEMA)
    assert [tuple(r) for r in best_matches(vectors, vectors.where("id = 1"), 10, "id", "v").collect()] == [(1, 1, 2, 1024 * 2048)]
    assert best_matches(vectors, vectors.where("false"), 10, "id", "v").count() == 0
    assert best_matches(vectors.where("false"), vectors, 10, "id", "v").count() == 0


def test_large_products_stay_exact():
    a = np.array([[2.0**31, 1.0], [3.0, 5.0], [2.0**40, 0.0]])
    assert inner_products(a, a).tolist() == [[2**62 + 1, 3 * 2**31 + 5, 2**63 - 1], [3 * 2**31 + 5, 34, 3 * 2**40], [2**63 - 1, 3 * 2**40, 2**63 - 1]]


@pytest.mark.parametrize("k", [1, 3, 8, 9])
def test_of_equal_values_the_leftmost_count(k):
    scores = np.random.default_rng(k).integers(0, 4, (50, 8))
    for row, mask in zip(scores, best_columns(scores, k)):
        assert np.flatnonzero(mask).tolist() == sorted(np.argsort(-row, kind="stable")[:k].tolist())
