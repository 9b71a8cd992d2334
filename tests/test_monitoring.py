"""Jobs that look after saved models: backtests, refits and published versions."""

import math
import os

import pytest
from pyspark.sql import functions as F

from outlierscope.operators.features import Bounds
from outlierscope.plans import monitoring, saved_model
from outlierscope.session import fresh_dir
from outlierscope.sources import tables


@pytest.fixture
def folder(spark, data_root):
    """A data folder of the test's own, with links to the given tables."""
    path = fresh_dir(spark, "test-models").removeprefix("file:")
    os.makedirs(path)
    for name in ("points", "saved_centres", "saved_bounds"):
        os.symlink(os.path.join(data_root, "sf0.001", f"{name}.parquet"), f"{path}/{name}.parquet")
    return path


def test_later_days_change_no_earlier_row(spark):
    scored = spark.range(4000).select(
        F.col("id").alias("point_id"), F.expr("date'2026-01-01' + cast(id % 7 as int)").alias("day"), (F.col("id") % 3).cast("int").alias("cluster"),
        (F.rand(1) + 1e6).alias("score")).cache()
    some = monitoring.with_prior_stats(scored.where("day < '2026-01-05'").coalesce(1)).collect()
    every = {r["point_id"]: r for r in monitoring.with_prior_stats(scored.coalesce(1)).collect()}
    assert len(every) == 4000 and all(every[r["point_id"]] == r for r in some)
    first = [r for r in some if str(r["day"]) == "2026-01-01"]
    assert first and all((r["prior_rows"], r["prior_mean"], r["prior_std"]) == (0, None, None) for r in first)
    assert all(abs(r["prior_std"] - 0.2887) < 0.03 for r in some if r["prior_rows"])


def test_refit_matches_plain_rounds(spark, folder):
    got = {r["cluster"]: r for r in monitoring.refresh_saved_model(spark, folder).collect()}
    old = tables.load_saved_model(spark, folder, 4)
    xy = [(r["x"], r["y"]) for r in spark.read.parquet(f"{folder}/points.parquet").collect()
          if None not in (r["x"], r["y"]) and math.isfinite(r["x"]) and math.isfinite(r["y"])]
    bounds = Bounds(("x", "y"), tuple(map(min, zip(*xy))), tuple(map(max, zip(*xy))))
    rows, centers = [bounds.scale(p) for p in xy], [bounds.scale(old.bounds.unscale(c)) for c in old.model.centers]
    nearest = lambda p: min(range(len(centers)), key=lambda c: ((p[0] - centers[c][0]) ** 2 + (p[1] - centers[c][1]) ** 2, c))
    sizes = []
    for _ in range(21):
        members = [[] for _ in centers]
        for p in rows:
            members[nearest(p)].append(p)
        sizes.append([len(m) for m in members])
        if len(sizes) == 21 or len(sizes) > 1 and furthest <= 0.0001:
            break
        moved = [[sum(math.floor(v * 1e9) for v in col) / len(m) / 1e9 for col in zip(*m)] if m else c for m, c in zip(members, centers)]
        furthest, centers = max(map(math.dist, centers, moved)), moved
    for c in range(70):
        assert (got[c]["old_size"], got[c]["size"]) == (sizes[0][c], sizes[-1][c])
        assert (got[c]["x"], got[c]["y"]) == pytest.approx(bounds.unscale(centers[c]))
        assert (got[c]["old_x"], got[c]["old_y"]) == pytest.approx(old.bounds.unscale(old.model.centers[c]))


def test_jobs_use_the_refreshed_model(spark, folder):
    before = {i: tables.load_saved_model(spark, folder, i) for i in (1, 2, 4)}
    moved = {r["cluster"]: (r["x"], r["y"], r["size"]) for r in monitoring.refresh_saved_model(spark, folder, out=folder).collect()}
    after = {i: tables.load_saved_model(spark, folder, i) for i in (1, 2, 4)}
    assert (after[1], after[2]) == (before[1], before[2]) and after[4] != before[4]
    assert {r["cluster"]: r["size"] for r in saved_model.sampling_rates(spark, folder).collect()} == {c: m[2] for c, m in moved.items()}
    centres = {(r["cluster"], r["feature"]): r["value"] for r in saved_model.minmax_unscale_centres(spark, folder).where("model_id = 4").collect()}
    assert centres == pytest.approx({(c, f): v for c, m in moved.items() for f, v in zip("xy", m)})

    # a save that was cut off before its centres were complete leaves the model in use
    spark.createDataFrame([(4, "x", 0.0, 1.0)], "model_id int, feature string, lo double, hi double").write.parquet(
        f"{folder}/saved_models/000000009-cut-off/saved_bounds.parquet")
    assert tables.load_saved_model(spark, folder, 4) == after[4]


def test_no_usable_points_leave_the_model_as_it_is(spark, data_root):
    model = tables.load_saved_model(spark, os.path.join(data_root, "sf0.001"), 4)
    points = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "x double, y double")
    assert monitoring.refit(points, model) == (model, {}, {})


def test_cluster_counts_are_compared(spark, data_root):
    rows = monitoring.cluster_count_quality(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r["k"] for r in rows] == [50, 70, 100]
    assert all(1 < r["clusters"] <= r["k"] and -1 <= r["silhouette"] <= 1 for r in rows)
    assert rows[0]["cost"] > rows[1]["cost"] > rows[2]["cost"] > 0
