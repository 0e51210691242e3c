"""Whitened vectors against a full eigendecomposition; the vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginwatch.llm.whitening import fixed_point, is_finite, whiten

SCHEMA = "vec_id long, x array<long>, n string, whitened int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if c is None else int(c) for c in v], "clash", 1) for i, v in enumerate(vectors)], SCHEMA)


def compare(spark, x: np.ndarray, k: int, rank: int) -> None:
    got = whiten(table(spark, x.tolist()), k).orderBy("vec_id").collect()
    n, sums = len(x), x.sum(axis=0)
    assert [r["n"] for r in got] == [n] * n
    assert [int(r["deviation"]) for r in got] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums)) for v in x]
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    order = np.argsort(-variances)[:rank]
    want = (x - x.mean(axis=0)) @ directions[:, order] / np.sqrt(variances[order])
    whitened = np.array([r["whitened"] for r in got])
    assert whitened.shape == (n, rank)
    signs = np.sign((whitened * want).sum(axis=0))
    np.testing.assert_allclose(whitened, want * signs, atol=1e-8)
    np.testing.assert_allclose(got[0]["explained"], variances[order] / variances.sum(), rtol=1e-8)
    assert got[0]["identity_error"] < 1e-8


def test_equals_full_decomposition(spark):
    rng = np.random.default_rng(1)
    compare(spark, np.floor(rng.standard_normal((400, 12)) * np.arange(1, 13) * 300 + 100_000).astype(int), 8, 8)


def test_fewer_dimensions_than_components(spark):
    flat = np.floor(np.random.default_rng(2).standard_normal((60, 3)) * [900, 500, 200]).astype(int)
    compare(spark, np.column_stack((flat, flat[:, 0] + flat[:, 1])), 8, 3)


def test_deviations_beyond_a_long(spark):
    compare(spark, np.array([[4_000_000_000, 5], [-4_000_000_000, 9], [1_000_000, -3_000_000_000]]), 2, 2)


def test_odd_vectors(spark):
    vectors = [[1, 2, 3], None, [4, None, 6], [], [7, 8], [1, 2, 9], [5, 5, 5], [5, 5, 5]]
    got = whiten(table(spark, vectors)).collect()
    assert sorted(r["vec_id"] for r in got) == [0, 5, 6, 7]
    assert {len(r["whitened"]) for r in got} == {2}


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4]], [[3, 4]] * 5])
def test_no_variance(spark, vectors):
    got = whiten(table(spark, vectors)).collect()
    assert [(r["whitened"], r["explained"], r["identity_error"], r["deviation"]) for r in got] == [([], [], 0.0, 0)] * len([v for v in vectors if v])


def test_entries_to_steps(spark):
    rows = [([0.5, -0.0001],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), ([None, 1.0],), (None,), ([],)]
    floats = spark.createDataFrame(rows, "v array<float>")
    assert floats.where(is_finite(F.col("v"))).select(fixed_point(F.col("v"), 1024, 10)).collect() == [([522, 9],)]
