"""Per-cluster sampling rates and the stratified sample.

Rates come from cluster sizes before any move (about ``target`` rows per
cluster) and apply to the final label, so a moved row takes its destination's
rate. The seeded sample keeps a row when ``h('sample:<seed>:<id>') / 2^32``
is below the rate: repartitioning or reordering never changes it, and copies
of a reading are kept or dropped together. The unseeded sample draws each
row independently at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierscope.functions.hashing import sample_draw


def sampling_rate(size: int, target: int = 30) -> float:
    """``min(1, target / size)``, and 1 for a cluster without rows."""
    if size <= 0:
        return 1.0
    return min(1.0, target / size)


def sampling_rates(sizes: dict[int, int], k: int, target: int = 30) -> list[float]:
    """Rates for clusters 0..k-1 from driver-side sizes (missing means 0 rows)."""
    return [sampling_rate(int(sizes.get(c, 0)), target) for c in range(k)]


def sampling_rates_frame(spark: SparkSession, sizes: dict[int, int], k: int,
                         target: int = 30) -> DataFrame:
    """``(cluster, size, rate)`` for every cluster number 0..k-1."""
    rates = sampling_rates(sizes, k, target)
    schema = T.StructType([
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("rate", T.DoubleType(), False),
    ])
    return spark.createDataFrame(
        [(c, int(sizes.get(c, 0)), rates[c]) for c in range(k)], schema)


def rate_of(cluster: Column, rates: list[float]) -> Column:
    """The rate of a cluster number, looked up in a literal array; 1 when out of range."""
    table = F.array(*[F.lit(float(r)) for r in rates])
    return F.coalesce(F.get(table, cluster), F.lit(1.0))


def with_sampled_flag(
    df: DataFrame,
    rates: list[float],
    id_col: Column | None,
    seed: int | None = 1,
    cluster: str = "final_cluster",
    out: str = "sampled",
) -> DataFrame:
    """Add the boolean ``out``: whether the row belongs to the stratified sample.

    With a ``seed`` the draw is the id hash; with ``seed=None`` it is
    ``rand()``, independent per row (and then the caller must materialise the
    result once, since a re-run draws again).
    """
    rate = rate_of(F.col(cluster), rates)
    if seed is None:
        draw = F.rand()
    else:
        if id_col is None:
            raise ValueError("a seeded sample needs an id column")
        draw = sample_draw(seed, id_col)
    return df.withColumn(out, draw < rate)


def stratified_sample(
    df: DataFrame,
    rates: list[float],
    id_col: Column | None,
    seed: int | None = 1,
    cluster: str = "final_cluster",
) -> DataFrame:
    """The rows kept by :func:`with_sampled_flag`."""
    return with_sampled_flag(df, rates, id_col, seed, cluster, "_keep").where("_keep").drop("_keep")
