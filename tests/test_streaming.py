"""Streams: stopping and restarting, replayed batches and late copies change nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from outlierscope.plans import saved_model
from outlierscope.streaming import alerts, ingest, scoring, watch
from outlierscope.sources.tables import load_saved_model


def _split(df, parts):
    bucket = F.pmod(F.xxhash64("source", "line_no", "value"), F.lit(parts)) \
        if "line_no" in df.columns else F.pmod(F.xxhash64("point_id"), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


def test_score_stream_matches_batch_flags(spark, sf0001):
    pts = spark.read.parquet(f"{sf0001}/points.parquet")
    work = tempfile.mkdtemp(prefix="score-stream-")
    inbox, out = os.path.join(work, "in"), os.path.join(work, "out")
    model = load_saved_model(spark, sf0001, 1)
    parts = _split(pts, 3)
    parts[0].write.parquet(os.path.join(inbox, "p0"))
    stream = lambda: scoring.point_stream(spark, inbox + "/*", pts.schema, max_files_per_trigger=1)
    scoring.run_scoring(stream(), model, out, f"{out}/ck").awaitTermination()
    for i, part in enumerate(parts[1:], start=1):
        part.write.parquet(os.path.join(inbox, f"p{i}"))
    scoring.run_scoring(stream(), model, out, f"{out}/ck").awaitTermination()
    # an attempt cut short before its state was written is never read
    scoring.score_batch(parts[0], model).write.parquet(f"{out}/scored/batch_id=0/attempt=unfinished")
    got = sorted((r["point_id"], r["cluster"], round(r["score"], 12), r["is_outlier"])
                 for r in scoring.flagged_result(spark, out).collect())
    want = sorted((r["point_id"], r["cluster"], round(r["score"], 12), r["is_outlier"])
                  for r in saved_model.flag_sigma(spark, sf0001).collect())
    assert got == want


def test_running_statistics_merge():
    import numpy as np

    rng = np.random.default_rng(0)
    a, b = rng.random(50), rng.random(70)
    sa = {0: (len(a), a.mean(), ((a - a.mean()) ** 2).sum())}
    sb = {0: (len(b), b.mean(), ((b - b.mean()) ** 2).sum())}
    n, m, m2 = scoring.merge_stats(sa, sb)[0]
    both = np.concatenate([a, b])
    assert n == 120
    assert abs(m - both.mean()) < 1e-12
    assert abs(m2 / (n - 1) - both.var(ddof=1)) < 1e-12


def test_append_new_adds_only_new_keys_both_ways(spark):
    from outlierscope.sources.sinks import append_new

    for limit in (0, 1000):
        path = os.path.join(tempfile.mkdtemp(prefix="append-"), "t")
        first = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0)], "source string, line_no long, x double")
        again = spark.createDataFrame([("a", 2, 2.0), ("b", 1, 3.0)], "source string, line_no long, x double")
        append_new(first, path, ["source", "line_no"], limit)
        append_new(again, path, ["source", "line_no"], limit)
        append_new(again, path, ["source", "line_no"], limit)
        got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
        assert got == [("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)]


def test_streams_read_tables_that_are_folders_of_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("point_lines", "points", "saved_centres", "saved_bounds"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for stream in (ingest.ingest_point_lines_stream, scoring.score_points_stream,
                   watch.watch_point_files_stream, alerts.alert_points_stream):
        assert stream(spark, folder).count() == stream(spark, sf0001).count() > 0
