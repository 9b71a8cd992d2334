"""Exact nearest neighbours of every row among all rows, by a partition of space.

``neighbours.sample_knn_distance`` compares every row with a whole sample, which suits
a few thousand sampled points. Here the sample is the table itself:

1. Equal points become one point with a number of copies.
2. Space is halved again and again, at medians of a sample of the points, into cells with
   about equally many points that do not overlap. A dense region has many small cells and an
   empty one few large ones.
3. Each cell is searched by itself. Inside it, points lie in blocks with bounding
   boxes, nearest boxes first, until no box can hold a nearer point.
4. A point whose neighbours so far reach beyond another cell's bounding box is
   sent there: to its nearest such cells first, and on to others only while they can
   still hold a nearer point. A cell that very many points ask is searched in several tasks.

Most points never leave their cell, so the work grows with the table, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierscope.functions.nearest import features_matrix, sqdist_matrix, z_order
from outlierscope.operators.neighbours import mean_after_skip
from outlierscope.session import fresh_dir
from outlierscope.sources.sinks import write_table

CELL_ROWS = 100_000
MAX_CELLS = 65_536  # their bounding boxes go to every task
SAMPLE_PER_CELL = 64  # points that decide where space is cut; every point is searched
BLOCK = 64
BLOCKS_AT_ONCE = 8
CELLS_AT_ONCE = 8
# A coordinate that makes up more than one in this many rows gets its score by broadcast.
COMMON_POINTS = 10_000


class Boxes(NamedTuple):
    """Bounding boxes: lowest and highest coordinates, one row for each box."""

    lo: np.ndarray
    hi: np.ndarray

    def gaps(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Squared distance from the box ``lo``..``hi`` to each box; no two points in them are nearer, also when rounded."""
        gap = np.maximum(0.0, np.maximum(self.lo - hi, lo - self.hi))
        total = np.zeros(gap.shape[:-1])
        for j in range(gap.shape[-1]):
            total = total + gap[..., j] * gap[..., j]
        return total


class Cells(NamedTuple):
    """A tree of cuts through space: points up to ``cut`` on ``axis`` go on to node ``low``, others to ``high``.

    A node whose axis is -1 is a cell, and ``low`` is its number.
    """

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of(self, x: np.ndarray) -> np.ndarray:
        """The number of each point's cell."""
        node = np.zeros(len(x), np.int64)
        inner = np.flatnonzero(self.axis[node] >= 0)
        while len(inner):
            at = node[inner]
            node[inner] = np.where(x[inner, self.axis[at]] <= self.cut[at], self.low[at], self.high[at])
            inner = inner[self.axis[node[inner]] >= 0]
        return self.low[node]


def cut_space(sample: np.ndarray, number: int) -> tuple[Cells, int]:
    """Cells that hold at most one in ``number`` of the distinct points ``sample``, and how many cells there are."""
    most, count = max(1, len(sample) // number), 0
    nodes, waiting = [None], [(0, sample)]
    while waiting:
        i, x = waiting.pop()
        if number == 1 or len(x) <= most:
            nodes[i] = (-1, 0.0, count, 0)
            count += 1
            continue
        axis = int(np.argmax(x.max(axis=0) - x.min(axis=0)))
        values = x[:, axis]
        cut = np.partition(values, (len(x) - 1) // 2)[(len(x) - 1) // 2]
        if cut == values.max():  # many points share it
            cut = values[values < cut].max()
        nodes[i] = (axis, cut, len(nodes), len(nodes) + 1)
        waiting += [(len(nodes), x[values <= cut]), (len(nodes) + 1, x[values > cut])]
        nodes += [None, None]
    return Cells(*map(np.array, zip(*nodes))), count


def _blocks(x: np.ndarray) -> Boxes:
    starts = np.arange(0, len(x), BLOCK)
    return Boxes(np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts))


def nearest_squares(queries: np.ndarray, points: np.ndarray, most: np.ndarray, m: int) -> np.ndarray:
    """The ``m`` lowest squared distances from each query to ``points``, unordered; infinite where there are fewer.

    Distances of ``most`` and more are of no use to a query. Both tables should be in an order that keeps near points together.
    """
    best = np.full((len(queries), m), np.inf)
    if not len(points) or not len(queries):
        return best
    boxes, asked = _blocks(points), _blocks(queries)
    for i, start in enumerate(range(0, len(queries), BLOCK)):
        x, found, limit = queries[start:start + BLOCK], best[start:start + BLOCK], most[start:start + BLOCK]
        gaps = boxes.gaps(asked.lo[i], asked.hi[i])
        order = np.argsort(gaps, kind="stable")
        for at in range(0, len(order), BLOCKS_AT_ONCE):
            if gaps[order[at]] >= np.minimum(found.max(axis=1), limit).max():
                break
            rows = (order[at:at + BLOCKS_AT_ONCE, None] * BLOCK + np.arange(BLOCK)).ravel()
            both = np.concatenate([found, sqdist_matrix(x, points[rows[rows < len(points)]])], axis=1)
            found[:] = np.partition(both, m - 1, axis=1)[:, :m]
    return best


def _open_cells(x: np.ndarray, reach: np.ndarray, cells: Boxes, searched: list[list[int]]) -> list[list[int]]:
    """For each point the nearest cells, at most ``CELLS_AT_ONCE``, that are not searched and may hold a point nearer than ``reach``."""
    result = []
    for start in range(0, len(x), BLOCK):
        block, far = x[start:start + BLOCK], reach[start:start + BLOCK]
        near = np.flatnonzero(cells.gaps(block.min(axis=0), block.max(axis=0)) < far.max())
        gaps = Boxes(cells.lo[near], cells.hi[near]).gaps(block[:, None], block[:, None])
        for row, known, limit in zip(gaps, searched[start:start + BLOCK], far):
            some = [int(near[j]) for j in np.flatnonzero(row < limit)[np.argsort(row[row < limit], kind="stable")]]
            result.append([c for c in some if c not in known][:CELLS_AT_ONCE])
    return result


_STATE = "id long, x array<double>, best array<double>, searched array<int>"


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), pa.array(values.ravel()))


def _search_own(dim: int, m: int):
    def search(cell: pa.Table) -> pa.Table:
        x, copies = features_matrix(cell["x"], dim), cell["copies"].to_numpy()
        order = np.lexsort([*x.T[::-1], z_order(x)])
        x, copies, part = x[order], copies[order], cell["cell"][0].as_py()
        best = nearest_squares(x, np.repeat(x, np.minimum(copies, m), axis=0), np.full(len(x), np.inf), m)
        ids = (part << 40) + np.arange(len(x))
        return pa.table({"id": ids, "x": _lists(x), "best": _lists(best), "searched": _lists(np.full((len(x), 1), part, np.int32))})
    return search


def _search_other(dim: int, m: int):
    def search(asked: pa.Table, cell: pa.Table) -> pa.Table:
        queries, points, copies = features_matrix(asked["x"], dim), features_matrix(cell["x"], dim), cell["copies"].to_numpy()
        own, there = np.argsort(z_order(queries)), np.argsort(z_order(points))
        asked, queries = asked.take(pa.array(own)), queries[own]
        reach = features_matrix(asked["best"], m).max(axis=1)
        best = nearest_squares(queries, np.repeat(points[there], np.minimum(copies[there], m), axis=0), reach, m)
        return asked.select(["id", "x"]).append_column("best", _lists(best)).append_column("searched", asked["searched"])
    return search


def _with_open_cells(state: DataFrame, cells: Boxes, dim: int, m: int) -> DataFrame:
    shared = state.sparkSession.sparkContext.broadcast(cells)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = features_matrix(batch["best"], m).max(axis=1, initial=0)
            cells = _open_cells(features_matrix(batch["x"], dim), reach, shared.value, batch["searched"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=[*batch.schema.names, "open"])

    return state.mapInArrow(find, _STATE + ", open array<int>")


def nearest_distances(points: DataFrame, dim: int, m: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``x`` and ``best``: the ``m`` lowest squared distances from each distinct point to all rows, itself included.

    ``points`` has distinct points ``x`` (array<double>, coordinates from 0 to 1) and ``copies``, how often each occurs.
    """
    spark = points.sparkSession

    count = points.count()
    number = min(MAX_CELLS, max(1, -(-count // cell_rows)))
    some = points.select("x") if count <= number * SAMPLE_PER_CELL else points.select("x").sample(number * SAMPLE_PER_CELL / count, seed=1)
    tree, number = cut_space(features_matrix(some.toArrow()["x"], dim) if number > 1 else np.empty((0, dim)), number)
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = shared.value.of(features_matrix(batch["x"], dim)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=["x", "copies", "cell"])

    cells = write_table(points.select("x", "copies").mapInArrow(place, "x array<double>, copies long, cell int"), fresh_dir(spark, "cells"))
    edges = cells.groupBy("cell").agg(*[f(F.col("x")[j]).alias(f"{name}{j}") for name, f in (("lo", F.min), ("hi", F.max)) for j in range(dim)])
    lo, hi = np.full((number, dim), np.inf), np.full((number, dim), -np.inf)  # nothing is near an empty cell
    for row in edges.collect():
        lo[row["cell"]], hi[row["cell"]] = row[1:dim + 1], row[dim + 1:]
    boxes = Boxes(lo, hi)

    state = cells.groupBy("cell").applyInArrow(_search_own(dim, m), _STATE)
    finished = None
    while True:
        state = write_table(_with_open_cells(state, boxes, dim, m), fresh_dir(spark, "nearest"))
        done, unsettled = state.where(F.size("open") == 0).select("x", "best"), state.where(F.size("open") > 0)
        finished = done if finished is None else finished.union(done)
        if unsettled.isEmpty():
            return finished
        searched = F.array_union("searched", "open").alias("searched")
        asked = unsettled.select("id", "x", "best", searched, F.explode("open").alias("cell"))
        shares = F.broadcast(asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("shares")))
        asked = asked.join(shares, "cell").withColumn("share", F.pmod("id", "shares").cast("int")).drop("shares")
        there = cells.join(shares, "cell").select("x", "copies", "cell", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
        found = asked.groupBy("cell", "share").cogroup(there.groupBy("cell", "share")).applyInArrow(_search_other(dim, m), _STATE)
        lowest = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, m)  # of one list for each cell asked, and its own
        state = unsettled.select("id", "x", "best", searched).union(found).groupBy("id").agg(
            F.first("x").alias("x"), lowest.alias("best"), F.first("searched").alias("searched"))


def neighbour_join_distance(df: DataFrame, dim: int, features: str = "features", neighbors: int = 4, skip: int = 1,
                            out: str = "score", cell_rows: int = CELL_ROWS) -> DataFrame:
    """Add ``out``: the mean squared distance from each row to its nearest rows, without the first ``skip``.

    All rows of ``df`` count, the row itself included, so the first one skipped is usually itself. With fewer rows
    the mean is of those there are, and NULL for a single row. Coordinates lie between 0 and 1. Read ``df`` from a
    table or a cache, as it is used several times.
    """
    spark, m = df.sparkSession, skip + neighbors
    points = write_table(df.groupBy(F.col(features).alias("x")).agg(F.count(F.lit(1)).alias("copies")), fresh_dir(spark, "distinct-points"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = features_matrix(batch["best"], m)
            value = mean_after_skip(np.where(np.isinf(best), np.nan, best), skip)
            yield pa.RecordBatch.from_arrays([batch["x"], pa.array(value, mask=np.isnan(value))], names=["x", "value"])

    scores = nearest_distances(points, dim, m, cell_rows).mapInArrow(score, "x array<double>, value double")
    scores = write_table(scores.toDF(features, out), fresh_dir(spark, "neighbour-scores"))
    rows = points.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    common = points.where(F.col("copies") > max(m, rows // COMMON_POINTS)).select(F.col("x").alias(features), F.lit(True).alias("_common"))
    marked = df.join(F.broadcast(common), features, "left")
    zero = marked.where("_common").drop("_common").withColumn(out, F.lit(0.0))  # their nearest rows are copies
    return zero.unionByName(marked.where("_common is null").drop("_common").join(scores, features))
