"""Nearest-centre labels.

Labelling a row means computing its squared distance to each of k centres
and taking the lowest (distance, number). For small models (k·d up to
``NATIVE_TERMS``) this is a native expression, ``array_min`` over
``struct(distance, number)`` candidates, which stays inside whole-stage
codegen. For larger models the inlined k·d terms pass the JVM's 64 KB
generated-method limit and fall back to interpreted evaluation, so the
labels come from an Arrow UDF instead: the centres (k·d
numbers, fixed by the caller's k) travel with the UDF, only the d coordinate
columns are shipped to Python, and numpy computes the (rows × k) distance
matrix per batch. Both add coordinates left to right and break ties towards
the lower number, so they give identical results.

Most centres cannot be the nearest one to a given row. In two dimensions the unit
square is therefore cut into cells once, and a row is compared only with those
points that can be among the nearest to some place in its cell (see :class:`Cells`).

The UDF is marked non-deterministic only so that the optimizer evaluates it
once per row instead of copying it into filters it pushes down; its result
depends on nothing but its inputs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierscope.functions.distance import sqdist_to_point

_LABEL = T.StructType([
    T.StructField("c", T.IntegerType(), True),
    T.StructField("d", T.DoubleType(), True),
])
_TWO_LABELS = T.StructType([
    T.StructField("c", T.IntegerType(), True),
    T.StructField("d", T.DoubleType(), True),
    T.StructField("c2", T.IntegerType(), True),
])
# Rows of the distance matrix per step, to bound memory with many centres.
_ROWS_PER_STEP = 8192
_FEW_CENTERS = 8  # up to this many are compared with every row
_SHORT_LIST = 8  # candidates for each wanted point that a cell may have
_CELLS_PER_SIDE = 512  # a power of two, so that a row's cell and the cell's sides are exact


def features_matrix(col, dim: int) -> np.ndarray:
    """An Arrow ``list<double>`` column as an (rows × dim) float64 matrix."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if len(col) == 0:
        return np.empty((0, dim))
    vals = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return vals.reshape(-1, dim)


def sqdist_matrix(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """(rows × k) squared distances, coordinates added left to right."""
    diff = x[:, 0:1] - centers[None, :, 0]
    d = diff * diff
    for j in range(1, x.shape[1]):
        diff = x[:, j:j + 1] - centers[None, :, j]
        d += diff * diff
    return d


def z_order(x: np.ndarray) -> np.ndarray:
    """Position of points with coordinates from 0 to 1 along a Z-order curve."""
    bits = max(1, 62 // x.shape[1])
    steps = (np.clip(x, 0, 1) * ((1 << bits) - 1)).astype(np.int64)
    code = np.zeros(len(x), np.int64)
    for b in range(bits - 1, -1, -1):
        for j in range(min(62, x.shape[1])):
            code = (code << 1) | ((steps[:, j] >> b) & 1)
    return code


class Cells:
    """For each cell of the unit square, the ``targets`` that can be among the ``m`` nearest to a point in it.

    A cell's points are no nearer to a target than the cell is, nor farther than its far side, also when rounded.
    So a target is left out only if ``m`` others are nearer to every point of the cell. Cells are halved until few are left.
    """

    def __init__(self, targets: np.ndarray, m: int):
        self.targets = targets
        self.cells = np.zeros((_CELLS_PER_SIDE, _CELLS_PER_SIDE), np.int32)
        lists: list[np.ndarray] = []
        todo = [(np.arange(len(targets), dtype=np.int32), 0, 0, _CELLS_PER_SIDE)]
        while todo:
            numbers, i, j, size = todo.pop()
            lo = np.array([i, j]) / _CELLS_PER_SIDE
            below, above = lo - targets[numbers], targets[numbers] - (lo + size / _CELLS_PER_SIDE)
            near, far = np.maximum(0.0, np.maximum(below, above)), np.maximum(np.abs(below), np.abs(above))
            if len(numbers) > m:
                most = far[:, 0] * far[:, 0] + far[:, 1] * far[:, 1]
                numbers = numbers[~(near[:, 0] * near[:, 0] + near[:, 1] * near[:, 1] > np.partition(most, m - 1)[m - 1])]
            if size > 1 and len(numbers) > _SHORT_LIST * m:
                half = size // 2
                todo += [(numbers, a, b, half) for a in (i, i + half) for b in (j, j + half)]
            else:
                self.cells[i:i + size, j:j + size] = len(lists)
                lists.append(numbers)
        self.kept, self.counts = np.concatenate(lists), np.array([len(numbers) for numbers in lists])
        self.starts = np.cumsum(self.counts) - self.counts

    def distances(self, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of ``x``, the numbers of their targets in ascending order, and the squared distances; NaN fills up short lists.

        Rows outside the unit square are in none of the groups.
        """
        inside = np.flatnonzero(((x >= 0) & (x <= 1)).all(axis=1))
        steps = np.minimum((x[inside] * _CELLS_PER_SIDE).astype(np.int64), _CELLS_PER_SIDE - 1)
        cells = self.cells[steps[:, 0], steps[:, 1]]
        counts = self.counts[cells]
        done, width = 0, 2
        while done < len(inside):  # rows with lists of similar length share a matrix
            group = np.flatnonzero((counts > width // 2 if width > 2 else counts > 0) & (counts <= width))
            done += len(group)
            for i in range(0, len(group), max(1, _ROWS_PER_STEP * 64 // width)):
                part = group[i:i + max(1, _ROWS_PER_STEP * 64 // width)]
                places = np.arange(width)
                missing = places >= counts[part, None]
                numbers = self.kept[np.where(missing, 0, self.starts[cells[part], None] + places)]
                rows = inside[part]
                diff = x[rows, 0:1] - self.targets[numbers, 0]
                d = diff * diff
                diff = x[rows, 1:2] - self.targets[numbers, 1]
                d += diff * diff
                d[missing] = np.nan
                yield rows, numbers, d
            width *= 2


@lru_cache(maxsize=4)
def _cells_of_centers(table: bytes, m: int) -> Cells:
    return Cells(np.frombuffer(table).reshape(-1, 2), m)


def nearest_labels(x: np.ndarray, centers: np.ndarray, own: np.ndarray | None = None
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index and distance of the lowest (distance, number) centre, and a validity mask.

    With ``own``, the centre numbered ``own[i]`` is skipped for row i.
    Rows with a non-finite coordinate, or with no centre left, are invalid.
    """
    n, k = x.shape[0], centers.shape[0]
    idx = np.zeros(n, dtype=np.int64)
    dist = np.full(n, np.nan)
    valid = np.isfinite(x).all(axis=1) if n else np.zeros(0, dtype=bool)
    if own is not None:
        valid &= k > 1
    left = np.arange(n)
    if x.shape[1] == 2 and k > _FEW_CENTERS:
        for rows, numbers, d in _cells_of_centers(centers.tobytes(), 1 if own is None else 2).distances(x):
            d[np.isnan(d)] = np.inf
            if own is not None:
                d[numbers == own[rows, None]] = np.inf
            j = np.argmin(d, axis=1)[:, None]
            idx[rows] = np.take_along_axis(numbers, j, axis=1)[:, 0]
            dist[rows] = np.take_along_axis(d, j, axis=1)[:, 0]
        left = np.flatnonzero(~np.isfinite(dist))
    for start in range(0, len(left), _ROWS_PER_STEP):
        rows_left = left[start:start + _ROWS_PER_STEP]
        d = sqdist_matrix(x[rows_left], centers)
        if own is not None:
            o = own[rows_left]
            inside = (o >= 0) & (o < k)
            rows = np.nonzero(inside)[0]
            d[rows, o[inside]] = np.inf
        j = np.argmin(d, axis=1)
        if own is not None and k > 1:
            # all distances overflowed: the lowest number that is not the row's own
            j = np.where(j == o, (o == 0).astype(np.int64), j)
        idx[rows_left] = j
        dist[rows_left] = d[np.arange(len(rows_left)), j]
    return idx, dist, valid


def _matrix(cols: Sequence[pa.Array]) -> np.ndarray:
    """Coordinate columns as a (rows × dim) matrix; NULL becomes NaN."""
    return np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64, copy=False) for c in cols])


def _labels(idx: np.ndarray, dist: np.ndarray, valid: np.ndarray) -> list[pa.Array]:
    return [pa.array(idx.astype(np.int32), mask=~valid), pa.array(np.where(valid, dist, np.nan), mask=~valid)]


def _two_nearest_udf(centers: Sequence[Sequence[float]]):
    table = np.asarray(centers, dtype=np.float64)

    def label(*cols: pa.Array) -> pa.Array:
        x = _matrix(cols)
        idx, dist, valid = nearest_labels(x, table)
        second, _, valid2 = nearest_labels(x, table, np.where(valid, idx, -1))
        other = pa.array(second.astype(np.int32), mask=~(valid & valid2))
        return pa.StructArray.from_arrays([*_labels(idx, dist, valid), other], names=["c", "d", "c2"])

    return F.arrow_udf(label, _TWO_LABELS).asNondeterministic()


def _nearest_udf(centers: Sequence[Sequence[float]], with_own: bool):
    table = np.asarray(centers, dtype=np.float64)

    def label(*cols: pa.Array) -> pa.Array:
        own = None
        if with_own:
            own = cols[0].fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            cols = cols[1:]
        return pa.StructArray.from_arrays(_labels(*nearest_labels(_matrix(cols), table, own)), names=["c", "d"])

    return F.arrow_udf(label, _LABEL).asNondeterministic()


# Largest k·d for which the labels are computed with native expressions.
NATIVE_TERMS = 32


def _candidates(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """``array<struct<c, d>>`` ordered by (d, c): one candidate per centre."""
    return F.array(*[
        F.struct(sqdist_to_point(xs, center).alias("d"), F.lit(i).alias("c"))
        for i, center in enumerate(centers)
    ])


def _native(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> bool:
    return len(centers) * len(xs) <= NATIVE_TERMS


def _as_label(best: Column) -> Column:
    return F.struct(best["c"].alias("c"), best["d"].alias("d"))


def nearest_center(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(c, d)``: number and squared distance of the nearest centre; NULL without centres."""
    if not len(centers):
        return F.lit(None).cast(_LABEL)
    xs = [x.cast("double") for x in xs]
    if _native(xs, centers):
        return _as_label(F.array_min(_candidates(xs, centers)))
    return _nearest_udf(centers, False)(*xs)


def nearest_other_center(xs: Sequence[Column], centers: Sequence[Sequence[float]],
                         own: Column) -> Column:
    """Struct ``(c, d)`` of the nearest centre whose number differs from ``own``."""
    xs = [x.cast("double") for x in xs]
    if _native(xs, centers):
        if len(centers) < 2:
            return F.lit(None).cast(_LABEL)
        ranked = F.sort_array(_candidates(xs, centers))
        return _as_label(F.when(ranked[0]["c"] == own, ranked[1]).otherwise(ranked[0]))
    return _nearest_udf(centers, True)(own.cast("int"), *xs)


def nearest_two_centers(xs: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(c, d, c2)``: the nearest centre, its squared distance, and the next nearest.

    ``c2`` is the lowest (squared distance, number) among the other centres,
    that is where a row of a micro-cluster moves; NULL with a single centre.
    Without centres the struct is NULL.
    """
    if not len(centers):
        return F.lit(None).cast(_TWO_LABELS)
    xs = [x.cast("double") for x in xs]
    if _native(xs, centers):
        ranked = F.sort_array(_candidates(xs, centers))
        second = ranked[1]["c"] if len(centers) > 1 else F.lit(None).cast("int")
        return F.struct(ranked[0]["c"].alias("c"), ranked[0]["d"].alias("d"), second.alias("c2"))
    return _two_nearest_udf(centers)(*xs)
