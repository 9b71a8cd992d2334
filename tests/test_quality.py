"""Cost and silhouette against their definitions over all pairs, and k-means for several k at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlierscope.operators import clustering as cl
from outlierscope.operators.clustering import KMeansModel
from outlierscope.operators.quality import clustering_quality


def by_definition(x, centers):
    d = ((x[:, None] - np.asarray(centers)[None]) ** 2).sum(axis=2)
    own, pairs = d.argmin(axis=1), ((x[:, None] - x[None]) ** 2).sum(axis=2)
    found = []
    for i, c in enumerate(own):
        same = own == c
        others = [pairs[i, own == o].mean() for o in set(own) - {c}]
        a, b = (pairs[i, same].sum() / (same.sum() - 1) if same.sum() > 1 else 0), min(others, default=0)
        found.append((b - a) / max(a, b) if same.sum() > 1 and max(a, b) > 0 else 0)
    return len(set(own)), d.min(axis=1).sum(), np.mean(found) if len(set(own)) > 1 else None


def test_silhouette_matches_its_definition(spark):
    """With repeated rows, a row alone in its cluster, a centre without rows and tight clusters far from zero."""
    r = np.random.default_rng(2)
    x = np.vstack([r.random((150, 2)), 0.9 + 1e-7 * r.random((100, 2)), np.full((60, 2), 0.1), [[5.0, 5.0]]])
    models = [KMeansModel(r.random((k, 2)).tolist() + [[5.0, 5.0], [-9.0, 9.0]]) for k in (1, 4, 30)] + [KMeansModel([[0.0, 0.0]])]
    points = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>").repartition(4)
    for got, model in zip(clustering_quality(points, models), models):
        clusters, cost, silhouette = by_definition(x, model.centers)
        assert got[0] == clusters and got[1] == pytest.approx(cost)
        assert got[2] is None if silhouette is None else got[2] == pytest.approx(silhouette, abs=1e-9)


def test_no_rows_have_no_clusters(spark):
    empty = spark.createDataFrame([], "features array<double>")
    assert clustering_quality(empty, [KMeansModel([]), KMeansModel([])]) == [(0, 0.0, None)] * 2
    assert clustering_quality(empty, [KMeansModel([[0.0, 1.0]])]) == [(0, 0.0, None)]


def test_several_fits_equal_single_ones(spark):
    x = np.random.default_rng(4).random((300, 2))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, features array<double>").cache()
    for k, model in cl.fit_kmeans_for_each(points, [3, 40, 7], F.col("id")).items():
        assert model == cl.fit_kmeans_portable(points, k, "id")
