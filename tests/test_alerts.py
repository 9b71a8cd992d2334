"""Live alerts: replaying each cluster's points in their order gives the statistics they were judged by."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from outlierscope.plans import saved_model
from outlierscope.session import fresh_dir
from outlierscope.sources.tables import load_saved_model
from outlierscope.streaming import alerts
from outlierscope.streaming.scoring import point_stream


def check_order(rows):
    """Within a cluster, rows_so_far counts up and the statistics are those of the rows up to there."""
    for c in {r["cluster"] for r in rows}:
        own = sorted((r for r in rows if r["cluster"] == c), key=lambda r: r["rows_so_far"])
        assert [r["rows_so_far"] for r in own] == list(range(1, len(own) + 1))
        scores = np.array([r["score"] for r in own])
        for n in {1, 2, 3, 26, 27, len(own) // 2, len(own)} & set(range(1, len(own) + 1)):
            row, std = own[n - 1], scores[:n].std(ddof=1) if n > 1 else None
            assert row["score_mean"] == pytest.approx(scores[:n].mean())
            assert row["score_std"] is None if std is None else row["score_std"] == pytest.approx(std, abs=1e-12)
        for r in own:
            assert r["is_outlier"] == (r["rows_so_far"] > 26 and r["score"] > r["score_mean"] + 5 * r["score_std"])


def test_points_are_judged_once_across_stops(spark, sf0001, monkeypatch):
    out, inbox = fresh_dir(spark, "test-alerts"), fresh_dir(spark, "test-inbox")
    pts = spark.read.parquet(f"{sf0001}/points.parquet")
    for i in range(3):
        pts.where(F.pmod(F.xxhash64("point_id"), F.lit(3)) == i).repartition(2).write.parquet(f"{inbox}/p{i}")
    monkeypatch.setattr(alerts.judge_batch, "__defaults__", (5.0, 6))  # blocks of 64 points
    model = load_saved_model(spark, sf0001, 1)
    run = lambda: alerts.run_alerts(point_stream(spark, f"{inbox}/*", pts.schema, max_files_per_trigger=2), model, out).awaitTermination()
    with monkeypatch.context() as m:
        m.setattr(alerts, "merge_stats", lambda *_: 1 / 0)  # stops after the rows are written, before they count
        with pytest.raises(StreamingQueryException):
            run()
    assert alerts.judged_points(spark, out).count() == 0
    run()
    rows = alerts.judged_points(spark, out).collect()
    want = saved_model.centroid_distance(spark, sf0001).collect()
    assert Counter((r["point_id"], r["cluster"], round(r["score"], 12)) for r in rows) == Counter((r[0], r[1], round(r[2], 12)) for r in want)
    check_order(rows)
    run()
    assert sorted(map(repr, alerts.judged_points(spark, out).collect())) == sorted(map(repr, rows))


def test_equal_scores_are_never_outliers():
    for value in (0.1, 1 / 3, 1e-9):
        count, mean, std = alerts.running_stats(np.full(1000, value), (3, (value + value + value) / 3, 0.0))
        assert not ((count - 1) / np.sqrt(count) > 5)[:23].any() and (std < 1e-15).all() and np.allclose(mean, value)
