"""Whitening: vectors along their principal components, each with variance one.

The components come from the singular values of the matrix X of distinct, centred
rows, by Golub-Kahan-Lanczos bidiagonalisation: v is multiplied by X and the result u
by X transposed, both where the rows are, and each new u and v is made orthogonal to all
before it. The products reduce X to a small bidiagonal matrix, whose decomposition the
driver computes. A vector u has an entry for every row, but it is X times a short vector
p, so that only p is kept and no task depends on what another one held before.

One pass over the rows gives one step. It needs at most as many steps as vectors have
dimensions, and ends before when the wanted components no longer change and too little
variance is left for another one of their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierscope.llm.frames import written

NO_VARIANCE = 1e-9  # of the largest deviation; below this a component is rounding
CONVERGED = 1e-15
BLOCK_BYTES = 4 << 20
ORTHOGONAL_AGAIN = 0.1  # a vector that lost this much of its square is made orthogonal once more


class Centre(NamedTuple):
    """Count and exact sums of the distinct vectors."""

    n: int
    sums: list[int]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows of whole numbers minus the mean, rounded only once."""
        base = np.array([s // self.n for s in self.sums])
        return (x - base) - np.array([(s % self.n) / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> list[int]:
        """Each row's exact sum of (n * x - sum) squared over the dimensions."""
        if not len(x):
            return []
        base = np.array([s // self.n for s in self.sums])
        rest = [s % self.n for s in self.sums]
        apart = x - base
        largest = (int(np.abs(apart).max()) + 1) * self.n
        if largest ** 2 * len(rest) < 2 ** 63:
            return ((apart * self.n - np.array(rest)) ** 2).sum(axis=1).tolist()
        return ((apart.astype(object) * self.n - np.array(rest, dtype=object)) ** 2).sum(axis=1).tolist()


class Components(NamedTuple):
    """Unit vectors as columns, their variances from the largest on, and the share of all variance that each explains."""

    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def centred_blocks(distinct: DataFrame, width: int, centre: Centre) -> DataFrame:
    """The vectors of column ``x``, centred, as blocks of rows: ``block`` holds the bytes of their doubles."""
    rows = max(1, BLOCK_BYTES // (8 * width))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = centre.centred(_matrix(batch["x"], width))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i:i + rows].tobytes() for i in range(0, len(x), rows)], pa.binary())], names=["block"])

    return distinct.select("x").mapInArrow(blocks, "block binary")


def _sum_over_rows(blocks: DataFrame, width: int, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``product(rows)``, a vector of fixed length, over all blocks."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(product(np.frombuffer(block.as_buffer()).reshape(-1, width)) for batch in batches for block in batch["block"])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["i", "v"])

    sums = blocks.mapInArrow(partial, "i int, v double").groupBy("i").agg(F.sum("v")).collect()
    return np.array([v for _, v in sorted(map(tuple, sums))])


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def principal_components(blocks: DataFrame, width: int, n: int, components: int = 16) -> Components:
    """The first principal components of the ``n`` vectors in ``blocks``; fewer if they vary in fewer directions."""
    random = np.random.default_rng(0)
    energy = _sum_over_rows(blocks, width, lambda x: np.array([(x * x).sum()]))[0]
    if energy == 0:
        return Components(np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    v = random.standard_normal(width)
    v /= np.linalg.norm(v)
    right, left, back = (np.zeros((width, 0)) for _ in range(3))  # each v, each p with u = Xp, and X transposed times each u
    small = np.zeros((width, width))
    for step in range(width):
        p = v
        for _ in range(2):
            def both_products(x, p=p, left=left):
                u = x @ p
                return np.concatenate([[u @ u], x.T @ u, (x @ left).T @ u])

            square, *products = _sum_over_rows(blocks, width, both_products)
            towards, overlap = np.array(products[:width]), np.array(products[width:])
            p, towards = p - left @ overlap, towards - back @ overlap
            small[:step, step] += overlap
            rest = square - overlap @ overlap
            if rest > ORTHOGONAL_AGAIN * square:
                break
        alpha = np.sqrt(rest) if rest > NO_VARIANCE ** 2 * energy else np.inf  # no new direction: u is left out
        small[step, step] = alpha if alpha < np.inf else 0
        right, left, back = (np.column_stack(pair) for pair in ((right, v), (left, p / alpha), (back, towards / alpha)))
        following = _orthogonal(back[:, -1], right)
        beta = np.linalg.norm(following)
        u, sizes, w = np.linalg.svd(small[:step + 1, :step + 1])
        if step + 1 >= components:
            settled = beta * np.abs(u[-1, :components]).max() <= CONVERGED * sizes[0]
            if settled and energy - (sizes ** 2).sum() < 0.5 * sizes[components - 1] ** 2:
                break
        if beta <= NO_VARIANCE * np.sqrt(energy):  # all that v can reach is found: go on from another direction
            following = _orthogonal(random.standard_normal(width), right)
        v = following / max(np.linalg.norm(following), np.finfo(float).tiny)
    kept = [i for i in range(min(components, len(sizes))) if sizes[i] > NO_VARIANCE * sizes[0]]
    return Components(right @ w[kept].T, sizes[kept] ** 2 / n, sizes[kept] ** 2 / energy)


def _identity_error(blocks: DataFrame, width: int, n: int, found: Components) -> float:
    """How far the covariance of the whitened rows is from the identity, at most."""
    scaled, k = found.vectors / np.sqrt(found.variances), len(found.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        y = x @ scaled
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    sums = _sum_over_rows(blocks, width, moments) / n
    mean, square = sums[:k], sums[k:].reshape(k, k)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max())


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project the whole-number vectors ``x`` (array<long>) on their principal components, scaled to variance one.

    Mean, variances and components are those of the distinct vectors, so copies carry no
    weight. Returns for each row and component ``vec_id``, ``component`` (from 1, the
    largest variance first), ``n`` (distinct vectors), ``deviation`` (exact: the squares of
    n * x - sum, added up), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (of the covariance of the whitened distinct vectors).

    Null vectors, vectors with nulls and those of another length than most take no
    part. There are fewer components if the vectors vary in fewer directions, so
    equal vectors, a single one or none give no rows. Repeated and null ids stay
    as they are; other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")).where(~F.exists("x", F.isnull))
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = width["width"] if width else 0
    rows = rows.where(F.size("x") == width)
    distinct = written(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if n < 2 or width == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("s"))
    centre = Centre(n, [int(r["s"]) for r in sorted(sums.collect())])
    blocks = written(centred_blocks(distinct, width, centre), "centred-vectors")
    found = principal_components(blocks, width, n, components)
    error = _identity_error(blocks, width, n, found)
    scaled, k = found.vectors / np.sqrt(found.variances), len(found.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            each = np.repeat(np.arange(len(x)), k)
            deviation = pa.array([Decimal(d) for d in centre.deviations(x)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array((centre.centred(x) @ scaled).ravel()),
                 pa.array(np.tile(found.explained, len(x))), pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, schema)


def whole_numbers(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Each entry as floor(scale * entry) + shift; null if the vector holds a null, NaN or infinite entry."""
    usable = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda v: F.floor(scale * v.cast("double")) + shift))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table along its 16 strongest components, entries taken in steps of 1/64."""
    embeddings = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    rows = whitened(embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("x")))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
