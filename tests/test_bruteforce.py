"""The portable fit and both detectors against the naive numpy versions, on the real tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlierscope.plans import fitted
from tests import bruteforce as bf


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=1e-15)


def usable_points(spark, folder):
    pdf = spark.read.parquet(f"{folder}/points.parquet").toPandas()
    ok = np.isfinite(pdf["x"].astype(float)) & np.isfinite(pdf["y"].astype(float))
    return pdf[ok].reset_index(drop=True)


def test_portable_fit_matches_bruteforce(spark, sf0001):
    pdf = usable_points(spark, sf0001)
    centers = bf.fit(list(pdf["point_id"]), bf.scale(pdf[["x", "y"]].to_numpy(float)), 50)
    got = {r["cluster"]: r["center"] for r in fitted.fit_kmeans_portable(spark, sf0001).collect()}
    assert len(got) == len(centers)
    for i, c in enumerate(centers):
        assert got[i] == pytest.approx(c, rel=0, abs=0)


def _by_key(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    return out


def test_centroid_detector_matches_bruteforce(spark, sf0001):
    pdf = usable_points(spark, sf0001)
    labels, scores, means, stds, flags = bf.centroid_detector(
        list(pdf["point_id"]), pdf[["x", "y"]].to_numpy(float), 50)
    got = _by_key(fitted.centroid_outliers_portable(spark, sf0001).collect(), "point_id")
    assert sum(len(v) for v in got.values()) == len(pdf)
    for i, pid in enumerate(pdf["point_id"]):
        r = got[pid][0]
        assert r["cluster"] == labels[i]
        assert close(r["score"], scores[i])
        assert close(r["score_mean"], means[i])
        assert close(r["score_std"], stds[i])
        assert r["is_outlier"] == flags[i]


@pytest.mark.parametrize("variant", ["plain", "within", "centroid"])
def test_knn_detector_matches_bruteforce(spark, sf0001, variant):
    pdf = usable_points(spark, sf0001)
    labels, final, sampled, scores, flags = bf.knn_detector(
        list(pdf["point_id"]), pdf[["x", "y"]].to_numpy(float),
        within=variant == "within", centroid_score=variant == "centroid")
    job = {"plain": fitted.knn_outliers_portable,
           "within": fitted.knn_outliers_within_cluster,
           "centroid": fitted.centroid_outliers_after_reassign}[variant]
    got = _by_key(job(spark, sf0001).collect(), "point_id")
    for i, pid in enumerate(pdf["point_id"]):
        r = got[pid][0]
        assert r["cluster"] == labels[i]
        assert r["final_cluster"] == final[i]
        if variant != "centroid":
            assert r["sampled"] == sampled[i]
        assert close(r["score"], scores[i])
        assert r["is_outlier"] == flags[i]


def test_wide_and_events_match_bruteforce(spark, sf0001):
    wide = spark.read.parquet(f"{sf0001}/wide_points.parquet").toPandas()
    cols = ["m1", "m2", "m3", "m4", "m5", "m6"]
    w = wide[np.isfinite(wide[cols].astype(float)).all(axis=1)].reset_index(drop=True)
    labels, *_, flags = bf.centroid_detector(list(w["wide_id"]), w[cols].to_numpy(float), 50)
    got = sorted((r["wide_id"], r["cluster"], r["is_outlier"])
                 for r in fitted.centroid_outliers_wide(spark, sf0001).collect())
    assert got == sorted(zip(w["wide_id"], labels, flags))

    ev = spark.read.parquet(f"{sf0001}/events.parquet").select(
        "event_id", F.col("user_id").cast("double").alias("x"), "value").toPandas()
    e = ev[ev["x"].notna() & np.isfinite(ev["value"].astype(float))].reset_index(drop=True)
    labels, *_, flags = bf.centroid_detector(list(e["event_id"]), e[["x", "value"]].to_numpy(float), 8)
    got = sorted((r["event_id"], r["x"], r["y"], r["cluster"], r["is_outlier"])
                 for r in fitted.event_value_outliers(spark, sf0001).collect())
    assert got == sorted(zip(e["event_id"], e["x"], e["value"], labels, flags))


def test_outliers_per_source_adds_up(spark, sf0001):
    per = fitted.outliers_per_source(spark, sf0001).collect()
    a = fitted.centroid_outliers_text_portable(spark, sf0001)
    b = fitted.knn_outliers_text_portable(spark, sf0001)
    assert sum(r["usable"] for r in per) == a.count()
    assert sum(r["centroid_outliers"] for r in per) == a.where("is_outlier").count()
    assert sum(r["knn_outliers"] for r in per) == b.where("is_outlier").count()
    by_source = {r["source"]: r for r in per}
    for r in a.where("is_outlier").groupBy("source").count().collect():
        assert by_source[r["source"]]["centroid_outliers"] == r["count"]
