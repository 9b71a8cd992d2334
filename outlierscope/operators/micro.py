"""Micro-clusters and the one-pass move of their points to the nearest other centre.

A cluster is micro when it has fewer than ``N div (divisor·k)`` rows (integer
division, strict). Each point of a micro-cluster moves to the centre with a
different number at the lowest (squared distance, number), which may be
another micro-cluster or a centre without rows. Centres and sizes are not
recomputed, and points of one micro-cluster may go to different places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierscope.functions.distance import coords
from outlierscope.functions.nearest import nearest_other_center
from outlierscope.operators.clustering import KMeansModel


def micro_cutoff(n: int, k: int, divisor: int = 4) -> int:
    """``N div (divisor·k)``."""
    return n // (divisor * k)


def micro_clusters(sizes: DataFrame, n: int, k: int, divisor: int = 4) -> DataFrame:
    """The rows of ``(cluster, size)`` with ``size`` under the cutoff."""
    return sizes.where(F.col("size") < F.lit(micro_cutoff(n, k, divisor)))


def micro_ids(sizes: dict[int, int], n: int, k: int, divisor: int = 4) -> list[int]:
    """Cluster numbers of the micro-clusters, from driver-side sizes (at most k entries)."""
    cut = micro_cutoff(n, k, divisor)
    return sorted(c for c, s in sizes.items() if s > 0 and s < cut)


def reassign_micro_clusters(
    df: DataFrame,
    model: KMeansModel,
    micro: Sequence[int],
    cluster: str = "cluster",
    features: str = "features",
    out: str = "final_cluster",
    second: str | None = None,
) -> DataFrame:
    """Add ``out``: the nearest other centre for rows of a micro-cluster, else ``cluster``.

    ``second`` names a column that already holds the nearest centre other than
    the row's own (as :func:`assign_clusters` keeps it); otherwise it is computed.
    """
    own = F.col(cluster)
    if not micro or model.k < 2:
        return df.withColumn(out, own)
    if second:
        other = F.col(second)
    else:
        other = nearest_other_center(coords(features, model.dim), model.centers, own)["c"]
    return df.withColumn(
        out, F.when(own.isin([int(m) for m in micro]), other).otherwise(own))
