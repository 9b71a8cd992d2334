"""Physical plans: no row-at-a-time Python, no shuffle of the points by cluster, pruned scans."""

import re
from outlierscope.plans import fitted, saved_model


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_centroid_detector_plan(spark, sf0001):
    plan = plan_of(fitted.centroid_outliers_portable(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert not re.search(r"hashpartitioning\(cluster", plan)
    assert "Window" not in plan


def test_neighbour_detector_plan(spark, sf0001):
    plan = plan_of(fitted.knn_outliers_portable(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert not re.search(r"hashpartitioning\(final_cluster", plan)
    assert "Window" not in plan


def test_saved_model_scan_reads_only_needed_columns(spark, sf0001):
    df = saved_model.centroid_distance(spark, sf0001)
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "points.parquet" in line or "ReadSchema" in line]
    text = " ".join(scan)
    assert "observed_at" not in text
    assert "BatchEvalPython" not in plan


def test_cluster_stats_aggregate_partially(spark, sf0001):
    plan = plan_of(saved_model.cluster_score_stats(spark, sf0001))
    assert "partial_avg" in plan or "partial_stddev_samp" in plan
