"""Cost and silhouette of a clustering, in time that grows with rows times clusters.

The mean squared distance from a point x to the n points of a cluster is
|x - mean|² + spread / n, where spread is the sum of the cluster's squared distances
to its mean. Counts, means and spreads of k clusters are enough for an exact silhouette,
so no two rows are ever compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierscope.functions.nearest import features_matrix, nearest_labels, sqdist_matrix
from outlierscope.operators.clustering import KMeansModel, lloyd_round


def _sums(points: DataFrame, dim: int, features: str, values: Callable[[np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
    """Add up the arrays that ``values`` gives for each batch of rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, part in enumerate(values(features_matrix(batch.column(features), dim)) if batch.num_rows else []):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), i, np.int32)), pa.array(np.arange(len(part), dtype=np.int32)), pa.array(part, pa.float64())],
                    names=["i", "j", "v"])

    rows = points.select(features).mapInArrow(partial, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    found: dict[int, list[float]] = {}
    for r in sorted(rows):
        found.setdefault(r["i"], []).append(r["v"])
    return [np.array(found[i]) for i in sorted(found)]


def _silhouettes(to_mean: np.ndarray, own: np.ndarray, size: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Each row's silhouette from its squared distances to the means of clusters that have rows."""
    rows = np.arange(len(own))
    mean = to_mean + spread / size
    n = size[own]
    a = mean[rows, own] * n / np.maximum(n - 1, 1)
    mean[rows, own] = np.inf
    b = mean.min(axis=1)
    top = np.maximum(a, b)
    return np.where((n > 1) & (top > 0), (b - a) / np.where(top > 0, top, 1), 0.0)


def clustering_quality(points: DataFrame, models: Sequence[KMeansModel], features: str = "features"
                       ) -> list[tuple[int, float, float | None]]:
    """For each model: clusters that have rows, cost and silhouette of all rows; three passes serve all models.

    Cost is the sum of squared distances to the nearest centre. The silhouette is the mean over rows of
    (b - a) / max(a, b), where a is the mean squared distance to the other rows of the same cluster and b the
    lowest such mean to another cluster; 0 for a row alone in its cluster, and None with fewer than two clusters.
    """
    if not models or not models[0].k:
        return [(0, 0.0, None) for _ in models]
    dim, tables = models[0].dim, [np.asarray(m.centers) for m in models]
    counted = lloyd_round(points, models, features)
    if not any(counts for _, counts in counted):
        return [(0, 0.0, None) for _ in models]
    # clusters with rows, renumbered from 0
    used = [np.array(sorted(counts)) for _, counts in counted]
    size = [np.array([counts[c] for c in u], float) for u, (_, counts) in zip(used, counted)]
    means = [np.asarray(moved.centers)[u] for u, (moved, _) in zip(used, counted)]

    def label(x: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
        idx, distance, _ = nearest_labels(x, tables[m])
        return np.searchsorted(used[m], idx), distance

    def moments(x: np.ndarray) -> list[np.ndarray]:
        # deviations from nearly the mean; what is missing from it is made up for below
        out = []
        for m in range(len(models)):
            own, distance = label(x, m)
            apart = x - means[m][own]
            out += [np.array([distance.sum()]), np.bincount(own, (apart * apart).sum(axis=1), len(size[m]))]
            out += [np.bincount(own, apart[:, j], len(size[m])) for j in range(dim)]
        return out

    sums = _sums(points, dim, features, moments)
    spread, cost = [], []
    for m in range(len(models)):
        total, squares, *apart = sums[m * (dim + 2):(m + 1) * (dim + 2)]
        shift = np.column_stack(apart) / size[m][:, None]
        cost.append(float(total[0]))
        means[m] = means[m] + shift
        spread.append(np.maximum(squares - size[m] * (shift * shift).sum(axis=1), 0))

    def silhouettes(x: np.ndarray) -> list[np.ndarray]:
        result = []
        for m in range(len(models)):
            own, _ = label(x, m)
            result.append(np.array([_silhouettes(sqdist_matrix(x, means[m]), own, size[m], spread[m]).sum()]))
        return result

    found = _sums(points, dim, features, silhouettes)
    return [(len(u), c, float(s[0] / n.sum()) if len(u) > 1 else None) for u, c, s, n in zip(used, cost, found, size)]
