"""Per-cluster score statistics and the two outlier rules.

Statistics are a ``groupBy`` over the cluster label (at most k groups, with
map-side partial aggregation) joined back as a broadcast of at most k rows.
The points are never shuffled by cluster, so a cluster holding a third of
all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_score_stats(df: DataFrame, by: str = "cluster", score: str = "score") -> DataFrame:
    """``(by, size, score_mean, score_std)``; std is the sample deviation, NULL for one row."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(score).alias("score_mean"),
        F.stddev_samp(score).alias("score_std"),
    )


def with_cluster_stats(df: DataFrame, by: str = "cluster", score: str = "score") -> DataFrame:
    """Attach ``score_mean`` and ``score_std`` of the row's cluster (the row itself included)."""
    stats = cluster_score_stats(df, by, score).drop("size")
    return df.join(F.broadcast(stats), by, "left")


def flag_sigma(df: DataFrame, factor: float = 5.0, score: str = "score",
               out: str = "is_outlier") -> DataFrame:
    """``score > score_mean + factor·score_std``, strict, upper tail; false when undefined."""
    rule = F.col(score) > F.col("score_mean") + F.lit(float(factor)) * F.col("score_std")
    return df.withColumn(out, F.coalesce(rule, F.lit(False)))


def flag_mean_ratio(df: DataFrame, factor: float = 6.2, score: str = "score",
                    out: str = "is_outlier") -> DataFrame:
    """``score > factor·score_mean``, strict; the deviation plays no part; false when undefined."""
    rule = F.col(score) > F.lit(float(factor)) * F.col("score_mean")
    return df.withColumn(out, F.coalesce(rule, F.lit(False)))


def select_outliers(df: DataFrame, cols: Sequence[str], flag: str = "is_outlier") -> DataFrame:
    """The flagged rows, projected to ``cols``."""
    return df.where(F.col(flag)).select(*cols)


def collect_cluster_stats(df: DataFrame, by: str = "cluster", score: str = "score"
                          ) -> dict[int, tuple[float | None, float | None]]:
    """Per-cluster (mean, sample deviation) as driver-side numbers, one entry per cluster."""
    rows = cluster_score_stats(df, by, score).collect()
    return {r[by]: (r["score_mean"], r["score_std"]) for r in rows}


def with_stats_literal(df: DataFrame, stats: dict[int, tuple[float | None, float | None]],
                       by: str = "cluster") -> DataFrame:
    """Attach collected statistics by looking the cluster number up in two literal arrays.

    Cluster numbers run from 0 to k-1, so the arrays hold at most k values;
    the rows need no join and no second pass over the data.
    """
    size = (max(stats) + 1) if stats else 0
    means = [None] * size
    stds = [None] * size
    for c, (m, s) in stats.items():
        means[c], stds[c] = m, s

    def table(values):
        if not values:
            return F.array().cast("array<double>")
        return F.array(*[F.lit(v).cast("double") for v in values])

    key = F.col(by)
    return (df.withColumn("score_mean", F.get(table(means), key))
              .withColumn("score_std", F.get(table(stds), key)))
