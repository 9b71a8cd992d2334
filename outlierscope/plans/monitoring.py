"""Jobs that look after a saved model: backtest its alerts, refit it, and choose its number of clusters."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlierscope.operators import clustering as cl
from outlierscope.operators import features as ft
from outlierscope.operators import quality as ql
from outlierscope.plans.saved_model import DAILY_MODEL_4_SQL, DAILY_SCORES_SQL, XY, scaled_usable
from outlierscope.session import fresh_dir
from outlierscope.sources.sinks import write_table
from outlierscope.sources.tables import SavedModel, load_saved_model, publish_models, read_table


def utc_day(time: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def prior_stats(scored: DataFrame, by: str, step: str, score: str = "score") -> DataFrame:
    """For each ``by`` and ``step`` the rows of earlier steps: ``prior_rows``, ``prior_mean`` and ``prior_m2``.

    Rows are aggregated to one count, mean and sum of squared deviations for each cluster and step. Running
    totals over these few rows give the statistics of all earlier steps. They are kept relative to the mean
    of the cluster's first step, so that later steps never change them.
    """
    n, mean = F.count(F.lit(1)), F.avg(score)
    steps = scored.groupBy(by, step).agg(n.alias("n"), mean.alias("m"), (F.var_pop(score) * n).alias("m2"))
    order = Window.partitionBy(by).orderBy(step)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("m") - F.col("start")
    sums = steps.withColumn("start", F.first("m").over(order)).select(
        by, step, "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("prior_rows"),
        F.sum(F.col("n") * apart).over(before).alias("s"), F.sum(F.col("m2") + F.col("n") * apart * apart).over(before).alias("s2"))
    rows = F.col("prior_rows")
    return sums.select(by, step, "prior_rows", F.when(rows > 0, F.col("start") + F.col("s") / rows).alias("prior_mean"),
                       F.when(rows > 0, F.greatest(F.col("s2") - F.col("s") * F.col("s") / rows, F.lit(0.0))).alias("prior_m2"))


def with_prior_stats(scored: DataFrame, by: str = "cluster", day: str = "day", score: str = "score") -> DataFrame:
    """Add ``prior_rows``, ``prior_mean`` and ``prior_std`` of the score over the cluster's earlier days."""
    std = F.when(F.col("prior_rows") > 1, F.sqrt(F.col("prior_m2") / (F.col("prior_rows") - 1)))
    stats = prior_stats(scored, by, day, score).withColumn("prior_std", std).drop("prior_m2")
    return scored.join(F.broadcast(stats), [by, day])


def model_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: usable points, those outside model 4's bounds, their mean score, and how their spread over clusters changed."""
    model = load_saved_model(spark, data_dir, 4)
    rows = scaled_usable(read_table(spark, data_dir, "points"), XY, model)
    scored = cl.assign_clusters(rows, model.model, distance_out="score").withColumn("day", utc_day(F.col("observed_at")))
    outside = F.exists("features", lambda v: (v < 0) | (v > 1))
    per = write_table(scored.groupBy("day", "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(outside).alias("outside"), F.sum("score").alias("total")), fresh_dir(spark, "cluster-days"))
    days = per.groupBy("day").agg(F.sum("n").alias("rows"), F.sum("outside").alias("outside"), (F.sum("total") / F.sum("n")).alias("score_mean"))
    # these windows run over one row for each day, or for each day and cluster, not over points
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("prior_rows", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    grid = days.crossJoin(F.broadcast(spark.range(model.model.k).select(F.col("id").cast("int").alias("cluster"))))
    own = Window.partitionBy("cluster").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    shares = grid.join(per.select("day", "cluster", "n"), ["day", "cluster"], "left").na.fill(0, ["n"]).withColumn("prior", F.sum("n").over(own))
    change = F.abs(F.col("n") / F.col("rows") - F.col("prior") / F.col("prior_rows"))
    shift = shares.where("prior_rows > 0").groupBy("day").agg((F.sum(change) / 2).alias("shift"))
    return days.join(shift, "day", "left").select("day", "rows", "outside", "score_mean", "prior_rows", "shift")


def backtest_daily_alerts(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Points that a monitor would have flagged on their day, knowing only the days before (model 1, 5 deviations)."""
    model = load_saved_model(spark, data_dir, 1)
    rows = scaled_usable(read_table(spark, data_dir, "points"), XY, model)
    scored = cl.assign_clusters(rows, model.model, distance_out="score").select(
        "point_id", utc_day(F.col("observed_at")).alias("day"), "cluster", "score")
    # written once, so that the days' statistics and the result agree to the last digit
    known = with_prior_stats(write_table(scored, fresh_dir(spark, "daily-scores")))
    rule = F.col("score") > F.col("prior_mean") + F.lit(factor) * F.col("prior_std")
    return known.select("point_id", "day", "cluster", "score", "prior_rows", "prior_mean", "prior_std",
                        F.coalesce(rule, F.lit(False)).alias("is_outlier"))


def refit(points: DataFrame, model: SavedModel, tolerance: float = 0.0001, max_rounds: int = 20
          ) -> tuple[SavedModel, dict[int, int], dict[int, int]]:
    """Refit ``model`` on the usable rows of ``points``, starting from its own centres.

    The rows' own bounds replace the model's. Rounds end when no centre moves further than ``tolerance``.
    Returns the new model and the rows nearest to each old and each new centre. Without usable rows it stays as it is.
    """
    cols = list(model.features)
    cached = ft.usable_rows(points, cols).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, bounds = ft.count_and_bounds(cached, cols)
        if not n or not model.model.k:
            return model, {}, {}
        rows = ft.minmax_scale(cached, cols, bounds)
        fitted = cl.KMeansModel([bounds.scale(model.bounds.unscale(c)) for c in model.model.centers])
        before = None
        for _ in range(max_rounds):
            moved, sizes = cl.lloyd_round(rows, [fitted])[0]
            before = sizes if before is None else before
            furthest = max(math.dist(a, b) for a, b in zip(fitted.centers, moved.centers))
            fitted = moved
            if furthest <= tolerance:
                break
        after = cl.lloyd_round(rows, [fitted])[0][1]
        return SavedModel(model.model_id, bounds, fitted), before or after, after
    finally:
        cached.unpersist()


def refresh_saved_model(spark: SparkSession, data_dir: str, out: str | None = None, model_id: int = 4) -> DataFrame:
    """Refit model 4 on the points, publish it under ``out``, and show how far each centre moved.

    Pass the data folder as ``out`` to have its jobs use the new model from then on. By default it is a new folder.
    """
    old = load_saved_model(spark, data_dir, model_id)
    new, old_size, size = refit(read_table(spark, data_dir, "points"), old)
    publish_models(spark, out or fresh_dir(spark, "refreshed-model"), [new], others=data_dir)
    rows = [(i, *old.bounds.unscale(a), *(new.bounds.unscale(b)), old_size.get(i, 0), size.get(i, 0))
            for i, (a, b) in enumerate(zip(old.model.centers, new.model.centers))]
    return spark.createDataFrame(rows, "cluster int, old_x double, old_y double, x double, y double, old_size long, size long")


CLUSTER_COUNTS = (50, 70, 100)


def cluster_count_quality(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = CLUSTER_COUNTS) -> DataFrame:
    """Clusters with rows, cost and silhouette of the portable fit for each k, to choose the number of clusters."""
    cached = ft.usable_rows(read_table(spark, data_dir, "points"), XY).select("point_id", *XY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, bounds = ft.count_and_bounds(cached, XY)
        rows = ft.minmax_scale(cached, XY, bounds)
        models = cl.fit_kmeans_for_each(rows, ks, F.col("point_id"), n_rows=n)
        found = ql.clustering_quality(rows, [models[k] for k in ks])
    finally:
        cached.unpersist()
    return spark.createDataFrame([(k, *f) for k, f in zip(ks, found)], "k int, clusters long, cost double, silhouette double")


# Per day: points, those outside the bounds, mean score and change of the shares of model 4's clusters.
MODEL_DRIFT_BY_DAY_SQL = DAILY_MODEL_4_SQL + """, days AS (
  SELECT day, count(*) AS rows, count(*) FILTER (WHERE sx < 0 OR sx > 1 OR sy < 0 OR sy > 1) AS outside, avg(score) AS score_mean
  FROM d GROUP BY day
), prior AS (
  SELECT day, (SELECT count(*) FROM d WHERE d.day < days.day) AS prior_rows FROM days
), shares AS (
  SELECT day, c.cluster, (SELECT count(*) FROM d WHERE d.day = days.day AND d.cluster = c.cluster) / rows AS share,
    (SELECT count(*) FROM d WHERE d.day < days.day AND d.cluster = c.cluster) / nullif(prior_rows, 0) AS prior_share
  FROM days JOIN prior USING (day), c
)
SELECT day, rows, outside, score_mean, prior_rows, (SELECT sum(abs(share - prior_share)) / 2 FROM shares WHERE shares.day = days.day) AS shift
FROM days JOIN prior USING (day)
"""

# Points flagged by the statistics of their cluster's earlier days.
BACKTEST_DAILY_ALERTS_SQL = DAILY_SCORES_SQL + """, st AS (
  SELECT *, count(*) OVER earlier AS prior_rows, avg(score) OVER earlier AS prior_mean, stddev_samp(score) OVER earlier AS prior_std
  FROM d WINDOW earlier AS (PARTITION BY cluster ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT point_id, day, cluster, score, prior_rows, prior_mean, prior_std,
       coalesce(score > prior_mean + 5e0 * prior_std, false) AS is_outlier FROM st
"""
