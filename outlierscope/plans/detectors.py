"""The two outlier detectors as DataFrame pipelines.

Centroid detector
    usable rows -> bounds -> min-max scale -> k-means -> nearest centre ->
    squared distance to it -> per-cluster mean and sample deviation ->
    ``score > mean + factor·std`` (or the mean-only rule).

Neighbour detector
    the same preparation and clustering, then micro-clusters are moved to
    their nearest other centre, about ``target`` rows per cluster are sampled,
    every row is scored by its mean squared distance to the 2nd..5th nearest
    sampled rows, and ``score > factor·mean`` within the final cluster.

Only k centres, 2·d bounds, k sizes, k per-cluster statistics and (after a
size check) the sample reach the driver. Statistics go back to the rows as
literal arrays indexed by cluster number, so the points are never shuffled
by cluster and the returned plan reads the data once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlierscope.functions.distance import centers_literal
from outlierscope.operators import clustering as cl
from outlierscope.operators import features as ft
from outlierscope.operators import micro as mc
from outlierscope.operators import neighbour_join as nj
from outlierscope.operators import neighbours as nb
from outlierscope.operators import sampling as sp
from outlierscope.operators import scoring as sc
from outlierscope.session import fresh_dir
from outlierscope.sources.sinks import write_table


@dataclass
class Detection:
    """Scored rows plus what the fit produced."""

    rows: DataFrame
    model: cl.KMeansModel
    bounds: ft.Bounds
    sizes: dict[int, int] | None = None
    micro: list[int] | None = None
    sample_path: str | None = None


def prepare(df: DataFrame, cols: Sequence[str], bounds: ft.Bounds | None = None,
            features: str = "features") -> tuple[DataFrame, ft.Bounds]:
    """Usable rows (all coordinates finite), scaled into ``features``."""
    rows = ft.usable_rows(df, cols)
    if bounds is None:
        bounds = ft.collect_bounds(rows, cols)
    return ft.minmax_scale(rows, cols, bounds, features), bounds


def with_center(df: DataFrame, model: cl.KMeansModel, cluster: str = "cluster",
                out: str = "center") -> DataFrame:
    """The scaled coordinates of the row's centre as ``array<double>``."""
    return df.withColumn(out, centers_literal(model.centers)[F.col(cluster)])


def centroid_outliers(
    df: DataFrame,
    cols: Sequence[str],
    id_col: str | Column | None = None,
    k: int = 50,
    factor: float = 5.0,
    rule: str = "sigma",
    seed: int = 1,
    max_iter: int | None = None,
    method: str = "portable",
    model: cl.KMeansModel | None = None,
    bounds: ft.Bounds | None = None,
) -> Detection:
    """Centroid detector. Adds features, cluster, score, score_mean, score_std, is_outlier.

    ``rule`` is 'sigma' (``score > mean + factor·std``) or 'mean'
    (``score > factor·mean``). A given ``model`` (and ``bounds``) skips fitting.
    """
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    usable = ft.usable_rows(df, cols)
    if model is None or bounds is None:
        # a narrow cached copy serves the bounds and the fit
        narrow = [c for c in cols] + ([idc.alias("_fit_id")] if idc is not None else [])
        cached = usable.select(*narrow).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n, seen = ft.count_and_bounds(cached, cols)
            bounds = bounds or seen
            if model is None:
                model = cl.fit_kmeans(ft.minmax_scale(cached, cols, bounds), k, "_fit_id" if idc is not None else None,
                                      seed, max_iter, method, cached=True, n_rows=n)
        finally:
            cached.unpersist()
    rows = ft.minmax_scale(usable, cols, bounds)
    if model.k == 0:
        return Detection(_empty_scored(rows), model, bounds)
    # written once: the statistics, the result and any report read the same scored rows
    scored = write_table(cl.assign_clusters(rows, model, distance_out="score"), fresh_dir(df.sparkSession, "centroid-scores"))
    scored = sc.with_stats_literal(scored, sc.collect_cluster_stats(scored), "cluster")
    scored = sc.flag_sigma(scored, factor) if rule == "sigma" else sc.flag_mean_ratio(scored, factor)
    return Detection(scored, model, bounds)


def _empty_scored(rows: DataFrame, final: bool = False) -> DataFrame:
    out = rows.where(F.lit(False)).withColumn("cluster", F.lit(None).cast("int"))
    if final:
        out = out.withColumn("final_cluster", F.lit(None).cast("int")) \
                 .withColumn("sampled", F.lit(None).cast("boolean"))
    return (out.withColumn("score", F.lit(None).cast("double"))
            .withColumn("score_mean", F.lit(None).cast("double"))
            .withColumn("score_std", F.lit(None).cast("double"))
            .withColumn("is_outlier", F.lit(None).cast("boolean")))


def knn_outliers(
    df: DataFrame,
    cols: Sequence[str],
    id_col: str | Column | None = None,
    k: int = 70,
    factor: float = 6.2,
    divisor: int = 4,
    target: int | None = 30,
    neighbors: int = 4,
    seed: int = 1,
    sample_seed: int | None = 1,
    max_iter: int | None = None,
    method: str = "portable",
    within_cluster: bool = False,
    score_by: str = "neighbours",
    model: cl.KMeansModel | None = None,
    bounds: ft.Bounds | None = None,
    work_dir: str | None = None,
    max_broadcast_bytes: int = nb.DEFAULT_MAX_BROADCAST_BYTES,
) -> Detection:
    """Neighbour detector. Adds features, cluster, final_cluster, sampled, score, stats, is_outlier.

    ``sample_seed=None`` draws the sample at random (then the labelled rows are
    written once under ``work_dir`` so that every later read sees the same
    draw). ``score_by='centroid'`` scores by the squared distance to the final
    centre instead, and draws no sample. With ``target=None`` every usable row is
    in the sample, and an exact neighbour join finds the nearest ones. The scored rows are written under
    ``work_dir`` (a fresh shared folder by default) before statistics are
    taken, so the neighbour search runs once.
    """
    spark = df.sparkSession
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    dim = len(cols)
    cached = ft.usable_rows(df, cols)
    assigned = None
    try:
        if model is None or bounds is None:
            # usable rows are cached once; the aggregation for count and bounds builds the cache
            cached = cached.persist(StorageLevel.MEMORY_AND_DISK)
            n_rows, seen = ft.count_and_bounds(cached, cols)
            bounds = bounds or seen
        rows = ft.minmax_scale(cached, cols, bounds)
        if model is None:
            model = cl.fit_kmeans(rows, k, idc, seed, max_iter, method, cached=True, n_rows=n_rows)
        if model.k == 0:
            return Detection(_empty_scored(rows, final=True), model, bounds)
        # nearest and next-nearest centre in one pass, cached for every later use
        assigned = cl.assign_clusters(rows, model, second_out="_second").persist(
            StorageLevel.MEMORY_AND_DISK)
        sizes = {r["cluster"]: r["size"] for r in cl.cluster_sizes(assigned).collect()}
        cached.unpersist()
        n = sum(sizes.values())
        micro = mc.micro_ids(sizes, n, k, divisor)
        final = mc.reassign_micro_clusters(assigned, model, micro, second="_second").drop("_second")
        base = work_dir or fresh_dir(spark, "knn-outliers")
        if score_by == "centroid":
            scored = cl.centroid_distance(final, model, "final_cluster")
            path = None
        elif target is None:
            scored = nj.neighbour_join_distance(final.withColumn("sampled", F.lit(True)), dim, neighbors=neighbors)
            path = None
        else:
            rates = sp.sampling_rates(sizes, model.k, target)
            labelled = sp.with_sampled_flag(final, rates, idc, sample_seed)
            if sample_seed is None:
                labelled.write.parquet(f"{base}/labelled")
                labelled = spark.read.parquet(f"{base}/labelled")
            sample = labelled.where("sampled")
            scored = nb.sample_knn_distance(
                labelled, sample, dim, neighbors=neighbors,
                within="final_cluster" if within_cluster else None,
                max_broadcast_bytes=max_broadcast_bytes)
            path = f"{base}/sample" if sample_seed is None else None
            if path:
                sample.write.parquet(path)
        scored.write.parquet(f"{base}/scored")
    finally:
        cached.unpersist()
        if assigned is not None:
            assigned.unpersist()
    scored = spark.read.parquet(f"{base}/scored")
    stats = sc.collect_cluster_stats(scored, "final_cluster")
    scored = sc.with_stats_literal(scored, stats, "final_cluster")
    scored = sc.flag_mean_ratio(scored, factor)
    return Detection(scored, model, bounds, sizes, micro, path)


def both_detectors(df: DataFrame, cols: Sequence[str], id_col: str | Column, k: int = 50, factor: float = 5.0,
                   neighbour_k: int = 70) -> DataFrame:
    """The usable rows of ``df`` with the flag of the centroid detector, ``flagged_a``, and of the neighbour detector, ``flagged_b``.

    Both models are fitted in the same passes, and the neighbour detector reads the rows that the centroid detector wrote.
    """
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    cached = ft.usable_rows(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, bounds = ft.count_and_bounds(cached, cols)
        scaled = ft.minmax_scale(cached, cols, bounds).select(idc.alias("_fit_id"), "features")
        models = cl.fit_kmeans_for_each(scaled, [k, neighbour_k], F.col("_fit_id"), n_rows=n)
        a = centroid_outliers(cached, cols, idc, factor=factor, model=models[k], bounds=bounds)
    finally:
        cached.unpersist()
    flagged = a.rows.select(*df.columns, F.coalesce("is_outlier", F.lit(False)).alias("flagged_a"))
    b = knn_outliers(flagged, cols, idc, k=neighbour_k, model=models[neighbour_k], bounds=bounds)
    return b.rows.select(*flagged.columns, F.col("is_outlier").alias("flagged_b"))
