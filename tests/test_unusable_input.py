"""Jobs on tables without a usable point, reports that count repeats, and restarts after a cut-off write."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlierscope.functions.nearest import nearest_labels
from outlierscope.plans import fitted, reports
from outlierscope.session import fresh_dir, local_path
from outlierscope.sources.sinks import append_new
from outlierscope.streaming.ingest import ingest_point_lines_stream


@pytest.fixture(scope="module")
def unusable(spark):
    folder = fresh_dir(spark, "unusable")
    rows = [(1, None, 2.0), (2, float("nan"), 1.0)]
    spark.createDataFrame(rows, "point_id long, x double, y double").write.parquet(f"{folder}/points.parquet")
    return folder


@pytest.mark.parametrize("job", ["fitted_centres_original_units", "outliers_per_cluster", "detector_comparison"])
def test_no_usable_point_gives_no_row(spark, unusable, job):
    assert getattr(fitted, job)(spark, unusable).count() == 0


def test_sweep_without_usable_points_is_all_zeros(spark, unusable):
    rows = fitted.outlier_count_sweep(spark, unusable).collect()
    assert len(rows) == 16 and all(r["outliers"] == 0 and r["clusters"] == 0 for r in rows)


def test_a_row_never_moves_to_its_own_centre_when_distances_overflow():
    centres = np.array([[0.0], [1.0], [2.0]])
    moved, _, _ = nearest_labels(np.array([[1e200]] * 3), centres, np.array([0, 1, 2]))
    assert moved.tolist() == [1, 0, 0]


def test_append_after_a_first_write_that_was_cut_off(spark):
    target = fresh_dir(spark, "cut-off")
    os.makedirs(os.path.join(local_path(target), "_temporary", "0"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    append_new(rows, target, ["k"])
    append_new(rows, target, ["k"])
    assert spark.read.parquet(target).count() == 2


def test_stream_resumes_in_its_folder(spark, sf0001):
    out = fresh_dir(spark, "resumed")
    first = ingest_point_lines_stream(spark, sf0001, out).count()
    assert first and ingest_point_lines_stream(spark, sf0001, out).count() == first


def test_report_counts_repeated_deliveries_and_lists_the_flagged_rows(spark):
    """The point file is made up: two dense squares of points and one point off the first."""
    folder, out = fresh_dir(spark, "files"), fresh_dir(spark, "report")
    lines = [f"{far + i % 20},{far + i // 20}" for far in (0, 1000) for i in range(400)] + ["0,200", "bad"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(folder)
    source = reports.usable_text_points(spark, folder).first()["source"]
    again = spark.createDataFrame([(source, 1, 3), (source, 7, 2)], "source string, line_no long, times long")
    rows = reports.centroid_outliers_text_report(spark, folder, out, k=2, deliveries=again).collect()
    assert len(rows) == 801 + 3
    for cluster in (0, 1):
        own = [r for r in rows if r["cluster"] == cluster]
        scaled = np.array([(r["x"], r["y"]) for r in own]) / 1019
        score = ((scaled - np.array([r["center"] for r in own]))**2).sum(1)
        assert np.allclose(score, [r["score"] for r in own])
        assert [r["is_outlier"] for r in own] == (score > score.mean() + 5 * score.std(ddof=1)).tolist()
    report = [r["value"] for r in spark.read.text(f"{out}/report").collect()]
    assert report == ["Outlier (x,y): ( 0.0 , 200.0)"] and sum(r["is_outlier"] for r in rows) == 1


def test_collector_counts_add_up(spark, sf0001):
    rows = fitted.outliers_by_collector(spark, sf0001).collect()
    lines = spark.read.parquet(f"{sf0001}/point_lines.parquet")
    assert sum(r["lines"] for r in rows) == lines.count()
    assert sum(r["usable"] for r in rows) == fitted.outliers_per_source(spark, sf0001).agg(F.sum("usable")).first()[0]
    assert len({(r["day"], r["collector"]) for r in rows}) == len(rows)
    assert all(r["usable"] >= max(r["centroid_outliers"], r["knn_outliers"]) for r in rows)
