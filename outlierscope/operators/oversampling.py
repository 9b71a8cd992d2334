"""Well-spread starting centres for k-means, the same under any partitioning.

As in k-means||: each of a few passes draws about 2·k rows, the more likely the further
they lie from the centres so far, so small and remote groups are found too. The rows
nearest to each candidate are its weight, and the driver clusters these few hundred weighted
candidates. Draws depend on a hash of the row's id, and sums are of whole numbers, so
that neither order nor partitioning matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlierscope.functions.hashing import id_text, md5_unit
from outlierscope.functions.nearest import features_matrix, nearest_labels, sqdist_matrix
from outlierscope.operators.clustering import KMeansModel, lloyd_round

PASSES = 5
STARTS = 20  # tries on the driver, of which the best one counts
FIXED_POINT = 1e12


def _cost_and_furthest(points: DataFrame, centers: np.ndarray) -> tuple[int, list[float]]:
    """The sum of squared distances to the nearest centre, in steps of 1e-12, and the row furthest from it."""
    dim = centers.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = features_matrix(batch["features"], dim)
                d = nearest_labels(x, centers)[1]
                far = x[d == d.max()]
                cost = int(np.ceil(d * FIXED_POINT).astype(object).sum())
                yield pa.RecordBatch.from_pylist([{"cost": str(cost), "d": float(d.max()), "x": min(far.tolist())}])

    row = points.select("features").mapInArrow(measure, "cost string, d double, x array<double>").agg(
        F.sum(F.col("cost").cast("decimal(38,0)")), F.max(F.struct("d", "x"))).first()
    return int(row[0]), list(row[1]["x"])


def _drawn(points: DataFrame, draw: Column, centers: np.ndarray, per_distance: float) -> set[tuple[float, ...]]:
    """Distinct points whose ``draw`` is below ``per_distance`` times their squared distance to the nearest centre."""
    dim = centers.shape[1]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = nearest_labels(features_matrix(batch["features"], dim), centers)[1]
            yield pa.RecordBatch.from_arrays([batch["features"].filter(pa.array(batch["u"].to_numpy() < d * per_distance))], names=["features"])

    rows = points.select("features", draw.alias("u")).mapInArrow(keep, "features array<double>").distinct().collect()
    return {tuple(r["features"]) for r in rows}


def _cluster_candidates(x: np.ndarray, weight: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of several weighted k-means, each with its own k-means++ start."""
    best, lowest = x[:k], np.inf
    for start in range(STARTS):
        r = np.random.default_rng([seed, start])
        chosen = [int(r.choice(len(x), p=weight / weight.sum()))]
        d = sqdist_matrix(x, x[chosen])[:, 0]
        while len(chosen) < k and (weight * d).sum() > 0:
            chosen.append(int(r.choice(len(x), p=weight * d / (weight * d).sum())))
            d = np.minimum(d, sqdist_matrix(x, x[chosen[-1:]])[:, 0])
        centers = x[chosen].copy()
        for _ in range(30):
            own = sqdist_matrix(x, centers).argmin(axis=1)
            total = np.bincount(own, weight, len(centers))
            for j in range(x.shape[1]):
                centers[:, j] = np.where(total > 0, np.bincount(own, weight * x[:, j], len(centers)) / np.maximum(total, 1e-300), centers[:, j])
        cost = (weight * sqdist_matrix(x, centers).min(axis=1)).sum()
        if cost < lowest:
            best, lowest = centers, cost
    return best


def fit_kmeans_oversampled(points: DataFrame, k: int, id_col: Column, seed: int = 1, max_iter: int = 20) -> KMeansModel:
    """K-means from well-spread starting centres; with k or fewer distinct points, the centres are these points.

    ``points`` has usable, scaled rows in ``features`` and should be cached. The centres are in order of their start's coordinates.
    """
    key = lambda label: md5_unit(F.concat(F.lit(f"{label}:{seed}:"), id_text(id_col)))
    first = points.agg(F.min(F.struct(key("start").alias("u"), F.col("features").alias("x")))).first()[0]
    if first is None:
        return KMeansModel([])
    found = {tuple(first["x"])}
    done = 0
    while True:
        centers = np.array(sorted(found))
        cost, furthest = _cost_and_furthest(points, centers)
        if cost == 0 or done >= PASSES and len(found) > k:
            break
        found |= _drawn(points, key(f"draw-{done}"), centers, 2 * k * FIXED_POINT / cost) | {tuple(furthest)}
        done += 1
    if len(found) <= k:
        return KMeansModel(centers.tolist())
    sizes = lloyd_round(points, [KMeansModel(centers.tolist())])[0][1]
    start = _cluster_candidates(centers, np.array([sizes.get(i, 0) for i in range(len(centers))], float), k, seed)
    model = KMeansModel(sorted(start.tolist()))
    for _ in range(max_iter):
        moved = lloyd_round(points, [model])[0][0]
        if moved == model:
            break
        model = moved
    return model
