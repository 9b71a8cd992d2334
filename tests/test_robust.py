"""Exact medians against numpy, and well-spread k-means against ordinary fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlierscope.functions.nearest import sqdist_matrix
from outlierscope.operators.medians import exact_medians
from outlierscope.operators.oversampling import fit_kmeans_oversampled
from outlierscope.plans import fitted


def test_medians_equal_numpy(spark):
    r = np.random.default_rng(3)
    groups = {0: r.random(1001), 1: -r.random(400) * 1e-300, 2: np.array([5.0]), 4: np.array([0.0, -0.0, 1.0, 2.0]), 5: r.standard_normal(500) * 1e9,
              6: np.repeat([1.0, 1.0 + 2 ** -52], 50), 7: np.array([1.0, 1e308])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    rows += [(0, None), (0, float("nan")), (0, float("inf")), (None, 1.0), (8, None)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5).cache()
    assert exact_medians(df, "g", "v") == {g: float(np.median(v)) for g, v in groups.items()}
    assert exact_medians(df.limit(0), "g", "v") == {}


def ordinary_cost(x, k, seed):
    """Total cost of plain k-means with a k-means++ start and 20 rounds."""
    r = np.random.default_rng(seed)
    centers = x[[r.integers(len(x))]]
    for _ in range(k - 1):
        d = sqdist_matrix(x, centers).min(axis=1)
        centers = np.vstack([centers, x[r.choice(len(x), p=d / d.sum())]])
    for _ in range(20):
        own = sqdist_matrix(x, centers).argmin(axis=1)
        centers = np.array([x[own == c].mean(axis=0) if (own == c).any() else centers[c] for c in range(k)])
    return sqdist_matrix(x, centers).min(axis=1).sum()


def test_well_spread_start_costs_no_more_than_ordinary_fits(spark, sf001):
    table = fitted.fit_kmeans_oversampled(spark, sf001).collect()
    x = np.array([(r["sx"], r["sy"]) for r in fitted.minmax_scale(spark, sf001).collect()])
    assert [r["cluster"] for r in table] == list(range(50)) and sum(r["size"] for r in table) == len(x)
    own = sqdist_matrix(x, np.array([r["center"] for r in table]))
    assert [r["size"] for r in table] == np.bincount(own.argmin(axis=1), minlength=50).tolist()
    assert sum(r["cost"] for r in table) == pytest.approx(own.min(axis=1).sum())
    assert sum(r["cost"] for r in table) <= 1.1 * min(ordinary_cost(x, 50, seed) for seed in range(10))


def test_partitioning_does_not_change_the_centres(spark):
    r = np.random.default_rng(8)
    x = np.vstack([r.random((500, 2)), np.full((300, 2), 0.5), 0.9 + 1e-4 * r.random((6, 2))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    fits = [fit_kmeans_oversampled(spark.createDataFrame(t, "id long, features array<double>").repartition(n), 9, F.col("id"))
            for t, n in ((rows, 1), (rows[::-1], 7))]
    assert fits[0] == fits[1] and fits[0].k == 9


def test_few_distinct_points_are_the_centres(spark):
    x = [[i / 7, (i * i % 11) / 3] for i in range(30)] * 20
    points = spark.createDataFrame([(i, v) for i, v in enumerate(x)], "id long, features array<double>")
    assert fit_kmeans_oversampled(points, 50, F.col("id")).centers == sorted(x[:30])
    assert fit_kmeans_oversampled(points.limit(0), 50, F.col("id")).k == 0
