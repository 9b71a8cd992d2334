"""Sinks: the outlier report as text and result tables as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierscope.functions.formatting import report_line


def outlier_lines(df: DataFrame, x: str = "x", y: str = "y", keep: Sequence[str] = ()) -> DataFrame:
    """``keep + (line)``: the report line ``Outlier (x,y): ( X , Y)`` of every row."""
    return df.select(*keep, report_line(F.col(x), F.col(y)).alias("line"))


def write_outliers(df: DataFrame, path: str, x: str = "x", y: str = "y",
                   flag: str | None = "is_outlier") -> None:
    """Write one report line per flagged row (unordered) as a text folder."""
    rows = df.where(F.col(flag)) if flag else df
    outlier_lines(rows, x, y).write.text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (lineage cut)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _file_system(spark, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark, path: str) -> bool:
    """Whether ``path`` is a folder; false if it is a file or does not exist."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def subfolders(spark, path: str) -> list[str]:
    """Names of the entries of the folder ``path``; none if it does not exist."""
    hpath, fs = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


# Batches with at most this many keys look up existing keys with a broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def _append(df: DataFrame, path: str, partition: str | None) -> None:
    if partition:  # large values are spread over several tasks, small ones share one
        df.hint("rebalance", F.col(partition)).write.mode("append").partitionBy(partition).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def without_known(df: DataFrame, target: DataFrame, keys: Sequence[str],
                  max_broadcast_keys: int = MAX_BROADCAST_KEYS, partition: str | None = None) -> DataFrame:
    """The rows of ``df`` whose key is not in ``target``. Persist ``df`` first, as it is read several times.

    When ``df`` is small (a micro-batch), its keys are broadcast into a semi-join over the
    target's key columns, so a growing target is scanned but never shuffled; a large ``df``
    uses a plain anti-join. ``partition`` names a column with few values, such as a day, on which
    rows of one key agree: only the target's partitions that ``df`` touches are scanned.
    """
    if partition:
        touched = [r[0] for r in df.select(partition).distinct().collect()]
        known = F.col(partition).isin([v for v in touched if v is not None])
        target = target.where(known | F.col(partition).isNull() if None in touched else known)
    target = target.select(*keys)
    if df.count() <= max_broadcast_keys:
        target = target.join(F.broadcast(df.select(*keys)), keys, "left_semi")
    return df.join(target, keys, "left_anti")


def append_new(df: DataFrame, path: str, keys: Sequence[str],
               max_broadcast_keys: int = MAX_BROADCAST_KEYS, partition: str | None = None) -> None:
    """Append the rows of ``df`` whose key is not in the table at ``path`` yet.

    Running it again with the same rows adds nothing, so a job that is retried
    after a failure, or a stream that replays a batch, cannot double rows.
    ``df`` must hold at most one row per key. With ``partition``, the table is partitioned by that column.
    """
    keys = list(keys)
    if not path_exists(df.sparkSession, path):
        _append(df, path, partition)
        return
    # with its schema given, a target left by a first write that was cut off reads as empty
    target = df.sparkSession.read.schema(df.schema).parquet(path)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _append(without_known(staged, target, keys, max_broadcast_keys, partition), path, partition)
    finally:
        staged.unpersist()
