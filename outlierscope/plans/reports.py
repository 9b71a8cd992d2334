"""End-to-end detector runs from a folder of point text files.

These are the detectors as originally run: read every point file as lines,
keep the lines that are two plain decimals and finite, scale, cluster with
MLlib's k-means (seed 1, at most 20 rounds), score, flag, and write a text
report with one ``Outlier (x,y): ( X , Y)`` line per outlier. Scored rows
(and for the neighbour detector, the randomly drawn sample) are kept as
Parquet tables under ``out_dir``, so the report and the returned rows come
from one and the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierscope.operators import cleaning as cln
from outlierscope.plans import detectors as det
from outlierscope.sources.sinks import write_outliers, write_table
from outlierscope.sources.text import read_numbered_lines

XY = ["x", "y"]


def usable_text_points(spark: SparkSession, folder: str, deliveries: DataFrame | None = None) -> DataFrame:
    """``(source, line_no, x, y)`` of the usable lines of the files under ``folder``.

    ``deliveries (source, line_no, times)`` lists lines that were delivered more
    than once; such a line gives as many rows.
    """
    points = cln.usable_point_lines(read_numbered_lines(spark, folder), keep=["source", "line_no"])
    if deliveries is None:
        return points
    times = F.coalesce(F.col("times").cast("int"), F.lit(1))
    return (points.join(deliveries, ["source", "line_no"], "left")
            .select(*points.columns, F.explode(F.array_repeat(F.lit(0), times))).drop("col"))


def centroid_outliers_text_report(spark: SparkSession, folder: str, out_dir: str,
                                  k: int = 50, factor: float = 5.0, seed: int = 1,
                                  deliveries: DataFrame | None = None) -> DataFrame:
    """Centroid detector over point files; writes ``scored`` and ``report`` under ``out_dir``."""
    d = det.centroid_outliers(usable_text_points(spark, folder, deliveries), XY, k=k, factor=factor,
                              seed=seed, method="mllib")
    rows = det.with_center(d.rows, d.model).select(
        "source", "line_no", "x", "y", "cluster", "center", "score", "score_mean",
        "score_std", "is_outlier")
    table = write_table(rows, f"{out_dir}/scored")
    write_outliers(table, f"{out_dir}/report")
    return table


def knn_outliers_text_report(spark: SparkSession, folder: str, out_dir: str,
                             k: int = 70, factor: float = 6.2, seed: int = 1,
                             deliveries: DataFrame | None = None) -> DataFrame:
    """Neighbour detector over point files with a random per-row sample draw.

    Writes ``labelled`` (rows with their draw), ``sample``, ``scored`` and
    ``report`` under ``out_dir``.
    """
    d = det.knn_outliers(usable_text_points(spark, folder, deliveries), XY, k=k, factor=factor, seed=seed,
                         sample_seed=None, method="mllib", work_dir=out_dir)
    rows = d.rows.select("source", "line_no", "x", "y", "cluster", "final_cluster", "sampled",
                         "score", "score_mean", "score_std", "is_outlier")
    write_outliers(rows, f"{out_dir}/report")
    return rows
