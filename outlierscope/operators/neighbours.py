"""Neighbour score: mean squared distance to the 2nd..5th nearest sampled points.

Neighbours come from the whole sample (or, optionally, from the
sampled points of the row's own final cluster). The nearest sampled point is always
skipped, even when the point itself is not in the sample; with fewer sampled
points the mean covers those left, and with fewer than two the score is NULL.

This is a k-nearest-neighbour search of every point against a sample of
about ``target·k`` rows, done in Arrow passes over the points' features: small groups
of rows that lie near each other get a distance matrix to those sampled points that
can be among the nearest to any of them. Only the ``skip + neighbors`` smallest
distances per row are kept, so memory stays bounded by the group.

Of equal sampled points only as many copies are kept as can be among those
smallest distances, which leaves every score as it is. The sample is broadcast
in parts of at most ``max_broadcast_bytes``, one pass each (one in all, for
usual samples), and the smallest distances are carried from pass to pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierscope.functions.nearest import Cells, features_matrix, sqdist_matrix, z_order
from outlierscope.session import fresh_dir
from outlierscope.sources.sinks import write_table

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# The distance matrix is made in blocks of about this many cells.
_BLOCK_CELLS = 2_000_000
_BLOCK_SAMPLE = 65_536
_NEAR_ROWS = 64  # rows that are searched together
_MAX_CELL_SAMPLE = 16_384  # in two dimensions, up to this many sampled points are looked up by cell
CHAINED_PASSES = 4  # passes in one Spark job; then the rows are written


def _candidates(x: np.ndarray, sample: np.ndarray, m: int) -> np.ndarray:
    """The rows of ``sample`` that can be among the ``m`` nearest to any row of ``x``, and few others.

    No row of ``x`` is nearer to a sampled point than their bounding box, nor farther than the box's far side,
    also when rounded.
    """
    if len(sample) <= m:
        return sample
    lo, hi = x.min(axis=0), x.max(axis=0)
    least, most = np.zeros(len(sample)), np.zeros(len(sample))
    for j in range(x.shape[1]):
        below, above = lo[j] - sample[:, j], sample[:, j] - hi[j]
        near, far = np.maximum(0.0, np.maximum(below, above)), np.maximum(np.abs(hi[j] - sample[:, j]), np.abs(lo[j] - sample[:, j]))
        least += near * near
        most += far * far
    return sample[~(least > np.partition(most, m - 1)[m - 1])]  # what is not a number stays


def _merge_nearest(best: np.ndarray, x: np.ndarray, sample: np.ndarray) -> None:
    """Merge distances to ``sample`` into ``best``, the smallest ones of each row of ``x``; NaN marks a free place."""
    m = best.shape[1]
    order = np.argsort(z_order(np.nan_to_num(x)), kind="stable")  # rows that are near each other share their candidates
    size = min(_NEAR_ROWS, max(1, _BLOCK_CELLS // max(1, min(len(sample), _BLOCK_SAMPLE))))
    for i in range(0, len(x), size):
        rows = order[i:i + size]
        near, found = x[rows], best[rows]
        for j in range(0, len(sample), _BLOCK_SAMPLE):
            distances = sqdist_matrix(near, _candidates(near, sample[j:j + _BLOCK_SAMPLE], m))
            found = np.partition(np.concatenate([found, distances], axis=1), m - 1, axis=1)[:, :m]
        best[rows] = found


def _merge_nearest_by_cell(best: np.ndarray, x: np.ndarray, cells: Cells) -> None:
    """As :func:`_merge_nearest`, for a sample whose candidates are known for each cell of the unit square."""
    m = best.shape[1]
    outside = np.ones(len(x), dtype=bool)
    for rows, _, distances in cells.distances(x):
        best[rows] = np.partition(np.concatenate([best[rows], distances], axis=1), m - 1, axis=1)[:, :m]
        outside[rows] = False
    if outside.any():
        found = best[outside]
        _merge_nearest(found, x[outside], cells.targets)
        best[outside] = found


def mean_after_skip(best: np.ndarray, skip: int) -> np.ndarray:
    """Mean of each row's sorted distances without the first ``skip``; NaN when none is left."""
    rest = np.sort(best, axis=1)[:, skip:]
    there = ~np.isnan(rest)
    total = np.zeros(len(rest))
    for j in range(rest.shape[1]):
        total += np.where(there[:, j], rest[:, j], 0.0)
    count = there.sum(axis=1)
    return np.where(count > 0, total / np.maximum(count, 1), np.nan)


def _search(part: Broadcast, dim: int, m: int, within: bool, carried: bool, finish):
    """One pass over the features, the cluster if ``within``, and each row's ``m`` smallest distances so far if ``carried``.

    The last pass has ``finish``, which turns them into the value of the row.
    """
    def search(features: pa.Array, *more: pa.Array) -> pa.Array:
        sample, labels, cells = part.value["features"], part.value["cluster"], part.value["cells"]
        x = features_matrix(features, dim)
        best = features_matrix(more[-1], m).copy() if carried else np.full((len(x), m), np.nan)
        if within:
            own = more[0].to_numpy(zero_copy_only=False)
            for group in np.unique(own):
                rows = np.flatnonzero(own == group)
                nearest = best[rows]
                _merge_nearest(nearest, x[rows], sample[labels == group])
                best[rows] = nearest
        elif cells is not None:
            _merge_nearest_by_cell(best, x, cells)
        else:
            _merge_nearest(best, x, sample)
        if finish:
            value = finish(best)
            return pa.array(value, mask=np.isnan(value))
        return pa.FixedSizeListArray.from_arrays(pa.array(best.ravel()), m).cast(pa.list_(pa.float64()))

    # not deterministic only so that it runs once for each row, and is never copied into filters
    return F.arrow_udf(search, T.DoubleType() if finish else T.ArrayType(T.DoubleType())).asNondeterministic()


def _capped_copies(sample: DataFrame, columns: Sequence[str], most: int) -> DataFrame:
    """``sample`` with at most ``most`` rows of each kind."""
    counted = sample.groupBy(*columns).agg(F.least(F.count(F.lit(1)), F.lit(most)).cast("int").alias("_copies"))
    return counted.select(*columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).select(*columns)


def sample_knn_distance(
    df: DataFrame,
    sample: DataFrame,
    dim: int,
    features: str = "features",
    neighbors: int = 4,
    skip: int = 1,
    within: str | None = None,
    out: str = "score",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``out``, the neighbour score of every row of ``df`` against ``sample``.

    ``sample`` has the same ``features`` column (and the ``within`` cluster
    column when neighbours are restricted to the row's own cluster). Every
    row of ``df`` keeps its place; repeated sampled rows count separately.
    """
    spark = df.sparkSession
    m = skip + neighbors
    columns = [F.col(features)] + ([F.col(within).cast("int").alias(within)] if within else [])
    names = [features] + ([within] if within else [])
    points = write_table(_capped_copies(sample.select(*columns), names, m), fresh_dir(spark, "knn-sample"))
    part_rows = max(1, max_broadcast_bytes // ((dim + 1) * 8))
    parts = max(1, -(-points.count() // part_rows))
    found = df
    for i in range(parts):
        held = points.where(F.pmod(F.xxhash64(*names), F.lit(parts)) == i).toArrow()
        labels = held.column(within).to_numpy().astype(np.int64) if within else np.zeros(held.num_rows, np.int64)
        targets = features_matrix(held.column(features), dim)
        by_cell = within is None and dim == 2 and 0 < len(targets) <= _MAX_CELL_SAMPLE
        part = spark.sparkContext.broadcast({"features": targets, "cluster": labels, "cells": Cells(targets, m) if by_cell else None})
        last = i == parts - 1
        finish = (lambda best: mean_after_skip(best, skip)) if last else None
        search = _search(part, dim, m, bool(within), i > 0, finish)
        found = found.withColumn(out, search(*names, *([out] if i > 0 else [])))
        if not last and i % CHAINED_PASSES == CHAINED_PASSES - 1:
            found = write_table(found, fresh_dir(spark, "knn-nearest"))
    return found
