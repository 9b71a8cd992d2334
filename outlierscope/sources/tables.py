"""Parquet tables of a data folder and the saved-model tables.

A data folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
A saved model is two small tables: ``saved_centres (model_id, cluster,
center)`` with centres in scaled space, and ``saved_bounds (model_id,
feature, lo, hi)``. Both are tiny and fixed in size, so a model is read to
the driver and inlined into plans.

Refitted models are published as versions: ``<folder>/saved_models/<version>/``
holds both tables for all models. The centres are written last, so a version
counts once they are complete, and a save that was cut short leaves the one before in use.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierscope.operators.clustering import KMeansModel, model_from_rows
from outlierscope.operators.features import Bounds
from outlierscope.sources.sinks import is_folder, path_exists, subfolders


MAX_SPREAD_BYTES = 1 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its scan yields fewer partitions.

    A small table stored as one Parquet row group is read by a single task.
    Tables over ``MAX_SPREAD_BYTES`` are never shuffled for this.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size <= MAX_SPREAD_BYTES and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = True) -> DataFrame:
    """The Parquet table ``name`` of a data folder, spread over the cores if it is tiny."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if spread_rows else df


def files_of_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where a stream finds the files of the table ``name``: a folder and a pattern for file names.

    Streams read folders only, but a table is either a single file or a folder of files.
    """
    path = table_path(folder, name)
    return (path, "*") if is_folder(spark, path) else (folder, f"{name}.parquet")


def _feature_order(name: str):
    """Natural order of feature names: x before y, m2 before m10."""
    return [int(t) if t.isdigit() else t for t in re.split(r"(\d+)", name)]


@dataclass(frozen=True)
class SavedModel:
    model_id: int
    bounds: Bounds
    model: KMeansModel

    @property
    def features(self) -> tuple[str, ...]:
        return self.bounds.features


def saved_bounds(bounds: DataFrame, model_id: int) -> Bounds:
    rows = bounds.where(F.col("model_id") == model_id).select("feature", "lo", "hi").collect()
    rows = sorted({r["feature"]: r for r in rows}.values(), key=lambda r: _feature_order(r["feature"]))
    if not rows:
        raise ValueError(f"no bounds for model {model_id}")
    return Bounds(tuple(r["feature"] for r in rows), tuple(r["lo"] for r in rows),
                  tuple(r["hi"] for r in rows))


def saved_centres(centres: DataFrame, model_id: int) -> KMeansModel:
    rows = centres.where(F.col("model_id") == model_id).select("cluster", "center").collect()
    unique = {r["cluster"]: r["center"] for r in rows}
    return model_from_rows(list(unique.items()))


def _versions(spark: SparkSession, folder: str) -> list[str]:
    root = f"{folder.rstrip('/')}/saved_models"
    return [f"{root}/{name}" for name in subfolders(spark, root)]


def models_folder(spark: SparkSession, folder: str) -> str:
    """Where the saved-model tables in use are: the newest complete version, or ``folder`` itself."""
    complete = [v for v in _versions(spark, folder) if path_exists(spark, f"{table_path(v, 'saved_centres')}/_SUCCESS")]
    return max(complete, default=folder)


def publish_models(spark: SparkSession, folder: str, models: Sequence[SavedModel], others: str | None = None) -> str:
    """Save ``models`` under ``folder`` as the version that is read from now on; returns its folder.

    Other models are taken over from the folder ``others`` (by default ``folder``), if it has any.
    """
    centres = [(m.model_id, i, c) for m in models for i, c in enumerate(m.model.centers)]
    bounds = [(m.model_id, f, lo, hi) for m in models for f, (lo, hi) in zip(m.features, m.bounds.pairs())]
    tables = {"saved_bounds": spark.createDataFrame(bounds, "model_id int, feature string, lo double, hi double"),
              "saved_centres": spark.createDataFrame(centres, "model_id int, cluster int, center array<double>")}
    version = f"{folder.rstrip('/')}/saved_models/{len(_versions(spark, folder)) + 1:09d}-{uuid.uuid4().hex}"
    source = models_folder(spark, others or folder)
    for name, table in tables.items():
        if path_exists(spark, table_path(source, name)):
            old = spark.read.parquet(table_path(source, name))
            kept = old.where(~F.col("model_id").isin([m.model_id for m in models]))
            table = table.unionByName(kept.select(*[F.col(f.name).cast(f.dataType) for f in table.schema]))
        table.coalesce(1).write.parquet(table_path(version, name))
    return version


def load_saved_model(spark: SparkSession, folder: str, model_id: int,
                     centres: str = "saved_centres", bounds: str = "saved_bounds") -> SavedModel:
    """Bounds (in feature order) and centres (by cluster number) of one saved model, in its newest version."""
    folder = models_folder(spark, folder)
    b = saved_bounds(read_table(spark, folder, bounds, spread_rows=False), model_id)
    m = saved_centres(read_table(spark, folder, centres, spread_rows=False), model_id)
    if m.k and m.dim != len(b.features):
        raise ValueError(f"model {model_id}: centres have {m.dim} values for {len(b.features)} features")
    return SavedModel(model_id, b, m)
