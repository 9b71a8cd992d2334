"""Whitening against numpy's eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlierscope.llm import whitening


def expected(x, components):
    """Whitened rows up to the sign of each component, from the distinct rows' covariance."""
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = [i for i in range(min(components, len(values))) if values[i] > 1e-12 * values[0]]
    return len(fit), (x - fit.mean(axis=0)) @ vectors[:, kept] / np.sqrt(values[kept]), values[kept] / values.sum()


@pytest.mark.parametrize("rows, width, rank, components", [(300, 20, 20, 16), (300, 20, 5, 16), (12, 30, 30, 16), (400, 40, 40, 3)])
def test_whitened_rows_match_the_eigenvectors(spark, rows, width, rank, components):
    """Also where vectors vary in few directions, or are fewer than their dimensions."""
    r = np.random.default_rng(rows + rank)
    x = (r.integers(-9, 9, (rows, rank)) * (1 + 20 * r.random(rank) ** 4).astype(int) @ r.integers(-3, 4, (rank, width))) + 1_000_000
    x = np.vstack([x, np.repeat(x[:1], 50, axis=0)])
    odd = [(None, x[1].tolist()), (-1, None), (-2, [None] * width), (-3, [1])]
    table = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, x array<long>").withColumn("n", F.lit("x")).repartition(4)
    got = whitening.whitened(table, components).collect()
    n, want, explained = expected(x, components)
    assert len(got) == (len(x) + 1) * want.shape[1]
    found = np.zeros_like(want)
    sums = np.unique(x, axis=0).astype(object).sum(axis=0)
    for row in got:
        if row["vec_id"] is not None:
            found[row["vec_id"], row["component"] - 1] = row["whitened"]
            assert row["deviation"] == ((n * x[row["vec_id"]].astype(object) - sums) ** 2).sum()
            assert abs(row["explained"] / explained[row["component"] - 1] - 1) < 1e-9
        assert row["n"] == n and row["identity_error"] < 1e-9
    sign = np.sign((found * want).sum(axis=0))
    assert np.abs(found * sign - want).max() < 1e-6


def test_equal_variances_are_all_found(spark):
    """Points at equal distance along each axis: every direction has the same variance."""
    x = np.vstack([np.eye(8), -np.eye(8)]).astype(int) * 10
    table = spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, x array<long>")
    got = whitening.whitened(table, 5).collect()
    assert len(got) == 16 * 5
    assert all(abs(r["explained"] - 1 / 8) < 1e-12 and r["identity_error"] < 1e-12 for r in got)


def test_no_variance_gives_no_rows(spark):
    for rows in ([], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])], [(1, []), (2, None)]):
        assert whitening.whitened(spark.createDataFrame(rows, "vec_id long, x array<long>")).count() == 0


def test_entries_become_whole_numbers(spark):
    rows = [(0, [0.5, -0.01]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, [float("inf")])]
    table = spark.createDataFrame(rows, "i int, v array<float>")
    got = table.select("i", whitening.whole_numbers(F.col("v"))).collect()
    assert dict(map(tuple, got)) == {0: [1000032, 999999], 1: None, 2: None, 3: None, 4: None}
