"""The exact neighbour join against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlierscope.functions.nearest import sqdist_matrix
from outlierscope.operators import neighbour_join as nj
from outlierscope.operators import neighbours as nb
from outlierscope.plans import detectors as det


def all_pairs_scores(x):
    nearest = np.sort(sqdist_matrix(x, x), axis=1)[:, 1:5]
    return nearest.mean(axis=1) if nearest.shape[1] else np.full(len(x), np.nan)


def made_points(n, dim, seed=0):
    """A dense cell, a wide cloud, a line, points far from all others, and one point that a third of all rows share."""
    r = np.random.default_rng(seed)
    x = np.vstack([0.5 + 1e-5 * r.standard_normal((n // 3, dim)), r.random((n // 4, dim)), np.full((n // 3, dim), 0.25),
                   np.linspace(0, 1, n // 12)[:, None] * np.ones(dim), [[0.999] * dim, [0.0] * dim]])
    return np.clip(x, 0, 1)


@pytest.mark.parametrize("n, dim, cell_rows", [(2400, 2, 50), (2400, 2, 100_000), (1200, 3, 30), (24, 1, 2)])
def test_scores_equal_all_pairs(spark, n, dim, cell_rows):
    x = made_points(n, dim)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "i int, features array<double>").repartition(5).cache()
    got = nj.neighbour_join_distance(df, dim, cell_rows=cell_rows).select("i", "score").collect()
    assert len(got) == len(x)
    assert np.allclose([s for _, s in sorted(map(tuple, got))], all_pairs_scores(x), rtol=1e-12, atol=0)


def test_few_rows(spark):
    for x, want in [([], []), ([[0.5, 0.5]], [None]), ([[0.0, 0.0], [1.0, 0.0]], [1.0, 1.0])]:
        df = spark.createDataFrame([(v,) for v in x], "features array<double>")
        assert [r["score"] for r in nj.neighbour_join_distance(df, 2).collect()] == want


def test_a_search_reads_few_blocks(monkeypatch):
    """The number of distances computed grows with the points, not with their square."""
    counted = []
    monkeypatch.setattr(nj, "sqdist_matrix", lambda a, b: counted.append(len(a) * len(b)) or sqdist_matrix(a, b))
    for n in (4000, 16000):
        x = np.random.default_rng(1).random((n, 2))
        x = x[np.argsort(nj.z_order(x))]
        nj.nearest_squares(x, x, np.full(n, np.inf), 5)
        counted.append(None)
    split = counted.index(None)
    small, large = sum(counted[:split]), sum(c for c in counted[split + 1:] if c)
    assert large < 6 * small and large < 16000 ** 2 / 8


def test_detector_with_every_row_in_the_sample(spark):
    x = made_points(600, 2, 7) * [300, 4] - [50, 2]
    pts = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "point_id long, x double, y double")
    some = det.knn_outliers(pts, ["x", "y"], "point_id", k=6, max_iter=3).rows.select("point_id", F.col("final_cluster").alias("c"))
    rows = det.knn_outliers(pts, ["x", "y"], "point_id", k=6, max_iter=3, target=None).rows.join(some, "point_id").collect()
    scaled = (x - x.min(axis=0)) / (x.max(axis=0) - x.min(axis=0))
    want = all_pairs_scores(scaled)
    final = np.array([r["final_cluster"] for r in sorted(rows)])
    assert len(rows) == len(x) and all(r["c"] == r["final_cluster"] for r in rows)
    for r in rows:
        mean = want[final == r["final_cluster"]].mean()
        assert np.isclose(r["score"], want[r["point_id"]], rtol=1e-9, atol=1e-18) and np.isclose(r["score_mean"], mean)
        assert r["is_outlier"] == (want[r["point_id"]] > 6.2 * mean)


def test_few_points_ask_other_cells():
    """Cells do not overlap, so only points at their edges are compared with a second one."""
    x = np.random.default_rng(2).random((20_000, 2))
    tree, number = nj.cut_space(x[:640], 10)
    cell = tree.of(x)
    assert 10 <= number <= 20 and set(cell) == set(range(number)) and np.bincount(cell).max() < 2 * len(x) / 10
    boxes = nj.Boxes(*(np.array([f(x[cell == c], axis=0) for c in range(number)]) for f in (np.min, np.max)))
    gaps = boxes.gaps(x[:, None], x[:, None])
    assert (np.sort(gaps, axis=1)[:, 1] < 0.01 ** 2).mean() < 0.2
    assert (np.sort(gaps, axis=1)[:, 1] > 0).all()


def test_cells_of_points_that_share_a_coordinate():
    x = np.vstack([np.column_stack([np.full(500, 0.5), np.linspace(0, 1, 500)]), [[1.0, 0.5]]])
    tree, number = nj.cut_space(x, 20)
    assert np.bincount(tree.of(x), minlength=number).max() <= 25 and number < 50


def test_a_row_is_compared_with_few_sampled_points(monkeypatch):
    counted = []
    monkeypatch.setattr(nb, "sqdist_matrix", lambda a, b: counted.append(len(a) * len(b)) or sqdist_matrix(a, b))
    r = np.random.default_rng(3)
    for scale in (1, 1e200):  # squares of the larger ones are infinite
        x, sample = scale * r.random((5000, 2)), scale * np.vstack([r.random((2000, 2)), np.full((50, 2), 0.5)])
        best = np.full((len(x), 5), np.nan)
        nb._merge_nearest(best, x, sample)
        with np.errstate(over="ignore"):
            assert np.array_equal(np.sort(best, axis=1), np.sort(sqdist_matrix(x, sample), axis=1)[:, :5])
        if scale == 1:
            assert sum(counted) < len(x) * len(sample) / 5
