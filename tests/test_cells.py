"""Looking up near points by cell, and running both detectors in shared passes."""

import numpy as np

from outlierscope.functions.nearest import Cells, nearest_labels, sqdist_matrix
from outlierscope.operators import clustering as cl
from outlierscope.operators import neighbours as nb
from outlierscope.plans import detectors as det


def _points(n, seed=1):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.random((n, 2)), rng.normal(0.3, 0.01, (n, 2)), rng.integers(0, 5, (n, 2)) / 4])
    return np.concatenate([x, [[0, 0], [1, 1], [-0.5, 0.5], [2, 3], [np.nan, 0]]])


def test_labels_by_cell_are_those_of_all_centres():
    x, centres = _points(2000), np.concatenate([_points(20, seed=2)[:-1], _points(5, seed=2)[:5]])  # some are equal
    all_distances = sqdist_matrix(x[:-1], centres)
    idx, dist, valid = nearest_labels(x, centres)
    assert (idx[:-1] == all_distances.argmin(axis=1)).all() and (dist[:-1] == all_distances.min(axis=1)).all()
    assert valid[:-1].all() and not valid[-1]
    all_distances[np.arange(len(x) - 1), idx[:-1]] = np.inf
    assert (nearest_labels(x, centres, idx)[0][:-1] == all_distances.argmin(axis=1)).all()


def test_a_row_is_compared_with_few_of_many_points():
    targets = _points(700)[:1400]  # half of them lie close together
    x = targets[::3]
    near = np.full((len(x), 5), np.nan)
    cells = Cells(targets, 5)
    nb._merge_nearest_by_cell(near, x, cells)
    assert (np.sort(near) == np.sort(sqdist_matrix(x, targets))[:, :5]).all()
    assert sum(d.size for _, _, d in cells.distances(x)) < 100 * len(x)


def test_both_detectors_share_their_passes_and_keep_their_flags(spark, monkeypatch):
    blob = "floor(id % 4000 / 100) * 7"
    points = spark.range(4000).selectExpr("id % 3990 point_id", f"{blob} + sin(id * id) + if(id % 997 = 5, 9, 0) x",
                                          f"if(id = 7, null, {blob} % 50 + cos(id * 3)) y").coalesce(4)
    a = det.centroid_outliers(points, ["x", "y"], "point_id").rows.where("is_outlier")
    b = det.knn_outliers(points, ["x", "y"], "point_id").rows.where("is_outlier")
    want = [sorted(r[0] for r in rows.select("point_id").collect()) for rows in (a, b)]
    rounds, one_round = [], cl.lloyd_round
    monkeypatch.setattr(cl, "lloyd_round", lambda *args: rounds.append(1) or one_round(*args))
    rows = det.both_detectors(points, ["x", "y"], "point_id").collect()
    assert [sorted(r["point_id"] for r in rows if r[flag]) for flag in ("flagged_a", "flagged_b")] == want
    assert len(rows) == 3999 and all(want) and len(rounds) == 5
