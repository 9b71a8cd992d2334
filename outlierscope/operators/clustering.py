"""Euclidean k-means on scaled points, and nearest-centre assignment.

Two fitting methods:

``portable``
    A distributed Lloyd iteration that gives the same centres however the
    data is partitioned or ordered. Initial centres are the first k distinct
    ids ordered by ``h('<seed>:<id>')``, the id, then the scaled coordinates.
    Each round labels every row with the centre at the lowest (squared
    distance, number) and moves each centre to
    ``double(sum(floor(v·1e9))) / count / 1e9``; integer sums are exact in
    any order. A centre without rows stays where it is. Every round is one
    pass in which each Arrow batch labels its rows and emits at most k·d
    partial sums, so only those cross the shuffle.

``mllib``
    ``pyspark.ml.clustering.KMeans`` (k-means|| initialisation), which depends
    on the seed and on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierscope.functions.distance import coords, sqdist_to_own_center
from outlierscope.functions.hashing import TWO_POW_32, init_key
from outlierscope.functions.nearest import (
    features_matrix,
    nearest_center,
    nearest_labels,
    nearest_two_centers,
)

# Centre update works on integers: floor(v * FIXED_POINT), summed exactly.
FIXED_POINT = 1e9
# floor(v·1e9) is split into high and low parts so that long sums cannot
# overflow even with ~10^13 rows in a cluster; the parts are rejoined exactly.
_LOW_BITS = 15
_LOW_MASK = (1 << _LOW_BITS) - 1


@dataclass
class KMeansModel:
    """Centres indexed by cluster number, in scaled space."""

    centers: list[list[float]]

    @property
    def k(self) -> int:
        return len(self.centers)

    @property
    def dim(self) -> int:
        return len(self.centers[0]) if self.centers else 0

    def frame(self, spark: SparkSession) -> DataFrame:
        """``(cluster int, center array<double>)``."""
        schema = T.StructType([
            T.StructField("cluster", T.IntegerType(), False),
            T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
        ])
        return spark.createDataFrame(
            [(i, [float(v) for v in c]) for i, c in enumerate(self.centers)], schema)


def assign_clusters(
    df: DataFrame,
    model: KMeansModel,
    features: str = "features",
    out: str = "cluster",
    distance_out: str | None = None,
    second_out: str | None = None,
) -> DataFrame:
    """Label each row with its nearest centre (lowest squared distance, then number).

    ``second_out`` also keeps the nearest of the other centres, computed in
    the same pass, for moving rows of micro-clusters later.
    """
    xs = coords(features, model.dim)
    if second_out:
        best = nearest_two_centers(xs, model.centers)
    else:
        best = nearest_center(xs, model.centers)
    df = df.withColumn("_best", best)
    df = df.withColumn(out, F.col("_best.c"))
    if distance_out:
        df = df.withColumn(distance_out, F.col("_best.d"))
    if second_out:
        df = df.withColumn(second_out, F.col("_best.c2"))
    return df.drop("_best")


def cluster_sizes(df: DataFrame, cluster: str = "cluster") -> DataFrame:
    """``(cluster, size)`` for every cluster that has at least one row."""
    return df.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"))


def _initial_centers(
    points: DataFrame, k: int, seed: int, id_col: Column, features: str, n_rows: int
) -> list[list[float]]:
    """The first row of each of the first k distinct ids in the initial order.

    Only rows whose key falls under a threshold are grouped; the threshold is
    raised until at least k distinct ids lie below it, so the answer is exact
    while the shuffle carries about 4·k rows instead of all of them.
    """
    keyed = points.select(
        init_key(seed, id_col).alias("_h"), id_col.alias("_id"), F.col(features).alias("_f"))
    frac = min(1.0, 4.0 * k / max(n_rows, 1))
    while True:
        cand = keyed if frac >= 1.0 else keyed.where(F.col("_h") < F.lit(int(frac * TWO_POW_32)))
        top = (
            cand.groupBy("_h", "_id").agg(F.min("_f").alias("_f"))
            .orderBy("_h", "_id").limit(k).collect()
        )
        if len(top) >= k or frac >= 1.0:
            return [list(r["_f"]) for r in top]
        frac = min(1.0, frac * 4.0)


_ROUND_SCHEMA = "m int, c int, j int, n long, hi long, lo long"


def _round_kernel(models: Sequence[KMeansModel], features: str, dim: int):
    """Per Arrow batch and model: label rows, then emit per-(cluster, coordinate) partial sums.

    ``floor(v·1e9)`` is split into a high and a low part, each summed exactly
    in int64; only k·d small rows per batch and model leave the Python worker.
    """
    tables = [np.asarray(model.centers, dtype=np.float64) for model in models]

    def kernel(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = features_matrix(batch.column(features), dim)
            for m, table in enumerate(tables):
                k = len(table)
                idx, _, valid = nearest_labels(rows, table)
                idx, x = idx[valid], rows[valid]
                fixed = np.floor(x * FIXED_POINT).astype(np.int64)
                hi = np.zeros((k, dim), dtype=np.int64)
                lo = np.zeros((k, dim), dtype=np.int64)
                np.add.at(hi, idx, fixed >> _LOW_BITS)
                np.add.at(lo, idx, fixed & _LOW_MASK)
                counts = np.bincount(idx, minlength=k)
                cs = np.repeat(np.nonzero(counts)[0], dim)
                js = np.tile(np.arange(dim), len(np.nonzero(counts)[0]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cs), m), pa.int32()), pa.array(cs, pa.int32()), pa.array(js, pa.int32()),
                     pa.array(counts[cs], pa.int64()), pa.array(hi[cs, js], pa.int64()),
                     pa.array(lo[cs, js], pa.int64())],
                    names=["m", "c", "j", "n", "hi", "lo"])

    return kernel


def lloyd_round(points: DataFrame, models: Sequence[KMeansModel], features: str = "features"
                ) -> list[tuple[KMeansModel, dict[int, int]]]:
    """One round for each of several models in a single pass over ``points``.

    Returns each model with its centres moved, and the rows nearest to each centre before the move.
    """
    dim = models[0].dim
    partial = points.select(features).mapInArrow(_round_kernel(models, features, dim), _ROUND_SCHEMA)
    sums = partial.groupBy("m", "c", "j").agg(
        F.sum("n").alias("n"), F.sum("hi").alias("hi"), F.sum("lo").alias("lo")).collect()
    moved = [[list(c) for c in model.centers] for model in models]
    counts: list[dict[int, int]] = [{} for _ in models]
    for r in sums:
        moved[r["m"]][r["c"]][r["j"]] = float((r["hi"] << _LOW_BITS) + r["lo"]) / r["n"] / FIXED_POINT
        counts[r["m"]][r["c"]] = r["n"]
    return [(KMeansModel(centers), n) for centers, n in zip(moved, counts)]


def fit_kmeans_for_each(
    points: DataFrame, ks: Sequence[int], id_col: Column, seed: int = 1, max_iter: int = 5,
    features: str = "features", n_rows: int | None = None,
) -> dict[int, KMeansModel]:
    """The order-free k-means for several numbers of clusters at once, in as many passes as for one.

    ``points`` should be cached. The initial centres for a smaller k are the first of those for a larger one.
    """
    n_rows = points.count() if n_rows is None else n_rows
    if n_rows == 0 or not ks:
        return {k: KMeansModel([]) for k in ks}
    first = _initial_centers(points, max(ks), seed, id_col, features, n_rows)
    models = [KMeansModel(first[:k]) for k in ks]
    for _ in range(max_iter):
        models = [model for model, _ in lloyd_round(points, models, features)]
    return dict(zip(ks, models))


def fit_kmeans_portable(
    points: DataFrame,
    k: int,
    id_col: str | Column,
    seed: int = 1,
    max_iter: int = 5,
    features: str = "features",
    persist: bool = True,
    n_rows: int | None = None,
) -> KMeansModel:
    """Fit the order-free k-means described in the module docstring.

    ``points`` holds usable, scaled rows with an ``array<double>`` column
    ``features``; ``id_col`` identifies readings (copies share an id).
    ``persist=False`` when the caller has already cached ``points``;
    ``n_rows`` when the caller already knows the row count.
    Returns at most k centres (fewer when there are fewer distinct ids).
    """
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    data = points.select(idc.alias("_id"), F.col(features).alias(features))
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_kmeans_for_each(data, [k], F.col("_id"), seed, max_iter, features, n_rows)[k]
    finally:
        if persist:
            data.unpersist()


def fit_kmeans_mllib(
    points: DataFrame, k: int, seed: int = 1, max_iter: int = 20, features: str = "features"
) -> KMeansModel:
    """Fit MLlib's k-means (Euclidean, k-means|| initialisation) on the scaled points."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = points.select(array_to_vector(F.col(features)).alias("_vec"))
    if vec.limit(1).count() == 0:
        return KMeansModel([])
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_vec").fit(vec)
    return KMeansModel([[float(v) for v in c] for c in model.clusterCenters()])


def fit_kmeans(
    points: DataFrame,
    k: int,
    id_col: str | Column | None = None,
    seed: int = 1,
    max_iter: int | None = None,
    method: str = "portable",
    features: str = "features",
    cached: bool = False,
    n_rows: int | None = None,
) -> KMeansModel:
    """Dispatch to :func:`fit_kmeans_portable` or :func:`fit_kmeans_mllib`."""
    if method == "portable":
        if id_col is None:
            raise ValueError("portable k-means needs an id column")
        return fit_kmeans_portable(points, k, id_col, seed, 5 if max_iter is None else max_iter,
                                   features, persist=not cached, n_rows=n_rows)
    if method == "mllib":
        return fit_kmeans_mllib(points, k, seed, 20 if max_iter is None else max_iter, features)
    raise ValueError(f"unknown k-means method {method!r}")


def centroid_distance(
    df: DataFrame, model: KMeansModel, cluster: str = "cluster", features: str = "features",
    out: str = "score",
) -> DataFrame:
    """Squared distance from each row to the centre numbered by ``cluster``."""
    xs = coords(features, model.dim)
    return df.withColumn(out, sqdist_to_own_center(xs, model.centers, F.col(cluster)))


def centers_with_sizes(
    spark: SparkSession, model: KMeansModel, assigned: DataFrame, cluster: str = "cluster"
) -> DataFrame:
    """``(cluster, center, size)`` for every centre, size 0 for centres without rows."""
    sizes = cluster_sizes(assigned, cluster).withColumnRenamed(cluster, "cluster")
    return (
        model.frame(spark)
        .join(F.broadcast(sizes), "cluster", "left")
        .select("cluster", "center", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"))
    )


def model_from_rows(rows: Sequence[tuple[int, Sequence[float]]]) -> KMeansModel:
    """A model from ``(cluster, center)`` pairs; clusters must be 0..k-1."""
    ordered = sorted(rows, key=lambda r: r[0])
    if [r[0] for r in ordered] != list(range(len(ordered))):
        raise ValueError("cluster numbers must run from 0 to k-1")
    return KMeansModel([[float(v) for v in r[1]] for r in ordered])
