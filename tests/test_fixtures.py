"""Small hand-built inputs with known answers, including odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierscope.functions.formatting import shortest_double_text
from outlierscope.operators import clustering as cl
from outlierscope.operators import features as ft
from outlierscope.operators import micro as mc
from outlierscope.operators import neighbours as nb
from outlierscope.operators import sampling as sp
from outlierscope.operators import scoring as sc
from outlierscope.plans import detectors as det


def test_scaling_round_trip_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 7.0), (5.0, 7.0), (10.0, 7.0)], "x double, y double")
    bounds = ft.collect_bounds(df, ["x", "y"])
    scaled = ft.minmax_scale(df, ["x", "y"], bounds)
    assert sorted(tuple(r["features"]) for r in scaled.collect()) == [(0.0, 0.5), (0.5, 0.5), (1.0, 0.5)]
    back = ft.minmax_unscale(scaled.select("features"), "features", bounds, ["ux", "uy"])
    assert sorted((r["ux"], r["uy"]) for r in back.collect()) == [(0.0, 7.0), (5.0, 7.0), (10.0, 7.0)]


def _rule_frame(spark, zeros, ones=1):
    rows = [(0, 0.0)] * zeros + [(0, 1.0)] * ones
    return spark.createDataFrame(rows, "cluster int, score double")


@pytest.mark.parametrize("zeros,ones,sigma,ratio", [
    (0, 1, 0, 0), (0, 30, 0, 0), (5, 1, 0, 0), (6, 1, 0, 1), (25, 1, 0, 1), (26, 1, 1, 1),
])
def test_rules(spark, zeros, ones, sigma, ratio):
    df = sc.with_cluster_stats(_rule_frame(spark, zeros, ones))
    a = sc.flag_sigma(df, 5.0).where("is_outlier").count()
    b = sc.flag_mean_ratio(df, 6.2).where("is_outlier").count()
    assert (a, b) == (sigma, ratio)
    assert sc.flag_sigma(df, 5.0).where(F.col("is_outlier").isNull()).count() == 0


def _points_on_centres(spark, sizes, centres):
    rows = []
    for c, n in enumerate(sizes):
        rows += [(c, [float(v) for v in centres[c]])] * n
    return spark.createDataFrame(rows, "cluster int, features array<double>")


@pytest.mark.parametrize("sizes,centres,moves", [
    ([20, 15, 1], [(0, 0), (1, 0), (0.9, 0.9)], {2: 1}),
    ([20, 13, 3], [(0, 0), (1, 0), (0.9, 0.9)], {}),
    ([24, 20, 3], [(0, 0), (1, 0), (0.9, 0.9)], {}),
    ([15, 15, 1, 1], [(0, 0), (1, 0), (0.9, 0.9), (0.9, 1)], {2: 3, 3: 2}),
])
def test_micro_clusters(spark, sizes, centres, moves):
    model = cl.KMeansModel([list(map(float, c)) for c in centres])
    df = _points_on_centres(spark, sizes, centres)
    n = sum(sizes)
    micro = mc.micro_ids(dict(enumerate(sizes)), n, len(sizes))
    out = mc.reassign_micro_clusters(df, model, micro).collect()
    got = {r["cluster"]: r["final_cluster"] for r in out if r["cluster"] != r["final_cluster"]}
    assert got == moves
    assert all(r["final_cluster"] >= 0 for r in out)


def test_sampling_rates_and_reproducible_sample(spark):
    assert sp.sampling_rates({0: 10, 1: 30, 2: 60, 3: 300}, 5) == [1.0, 1.0, 0.5, 0.1, 1.0]
    rows = [(i, c) for c, n in enumerate([10, 30, 60, 300]) for i in range(c * 1000, c * 1000 + n)]
    df = spark.createDataFrame(rows, "id long, final_cluster int")
    rates = sp.sampling_rates({0: 10, 1: 30, 2: 60, 3: 300}, 4)
    a = sp.stratified_sample(df, rates, F.col("id"), 1)
    b = sp.stratified_sample(df.repartition(7).orderBy(F.rand(3)), rates, F.col("id"), 1)
    ids_a = sorted(r["id"] for r in a.collect())
    assert ids_a == sorted(r["id"] for r in b.collect())
    kept = {c: sum(1 for i in ids_a if i // 1000 == c) for c in range(4)}
    assert kept[0] == 10 and kept[1] == 30


@pytest.mark.parametrize("sample,query,score", [
    ([0, 1, 2, 3, 4, 5], 0.0, 7.5),
    ([0, 1, 2, 3, 4, 5], 10.0, 57.5),
    ([0, 1, 2, 3, 4, 5], 2.5, 2.75),
    ([0, 1, 2], 0.0, 2.5),
    ([0], 0.0, None),
    ([], 0.0, None),
])
def test_neighbour_score(spark, sample, query, score):
    schema = "features array<double>"
    s = spark.createDataFrame([([float(v), 0.0],) for v in sample], schema)
    q = spark.createDataFrame([([query, 0.0],)], schema)
    got = nb.sample_knn_distance(q, s, 2).collect()[0]["score"]
    assert got == score


def test_neighbour_score_with_a_sample_in_parts(spark):
    rng = np.random.default_rng(5)
    sample = rng.random((300, 2))
    query = rng.random((40, 2))
    schema = "id int, features array<double>"
    s = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(sample)], schema)
    q = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(query)], schema)
    small = {r["id"]: r["score"] for r in nb.sample_knn_distance(q, s, 2, max_broadcast_bytes=1200).collect()}
    big = {r["id"]: r["score"] for r in nb.sample_knn_distance(q, s, 2).collect()}
    for i, p in enumerate(query):
        d = np.sort(((sample - p) ** 2).sum(axis=1))
        assert small[i] == pytest.approx(d[1:5].mean(), rel=1e-12)
        assert big[i] == pytest.approx(d[1:5].mean(), rel=1e-12)


def _grids(spark, clump):
    rows = [(10 * i + j, float(i), float(j)) for i in range(10) for j in range(10)]
    rows += [(100 + 10 * i + j, 100.0 + i, float(j)) for i in range(10) for j in range(10)]
    rows += [(200 + n, x, y) for n, (x, y) in enumerate(clump)]
    return spark.createDataFrame(rows, "id long, x double, y double")


def _means_model(df, groups, bounds):
    pdf = df.toPandas()
    centres = []
    for ids in groups:
        part = pdf[pdf["id"].isin(ids)]
        centres.append([
            (part["x"].mean() - bounds.lo[0]) / (bounds.hi[0] - bounds.lo[0]),
            (part["y"].mean() - bounds.lo[1]) / (bounds.hi[1] - bounds.lo[1]),
        ])
    return cl.KMeansModel(centres)


def test_isolated_outlier_found_by_centroid_detector(spark):
    df = _grids(spark, [(40.0, 50.0)])
    bounds = ft.collect_bounds(df, ["x", "y"])
    model = _means_model(df, [list(range(100)) + [200], list(range(100, 200))], bounds)
    d = det.centroid_outliers(df, ["x", "y"], model=model, bounds=bounds)
    assert [r["id"] for r in d.rows.where("is_outlier").collect()] == [200]


def test_clump_found_only_by_neighbour_detector(spark):
    df = _grids(spark, [(40.0, 50.0), (41.0, 50.0), (40.0, 51.0)])
    bounds = ft.collect_bounds(df, ["x", "y"])
    model = _means_model(df, [range(100), range(100, 200), range(200, 203)], bounds)
    a = det.centroid_outliers(df, ["x", "y"], model=model, bounds=bounds)
    assert a.rows.where("is_outlier").count() == 0
    b = det.knn_outliers(df, ["x", "y"], "id", k=3, model=model, bounds=bounds)
    assert b.micro == [2]
    assert sorted(r["id"] for r in b.rows.where("is_outlier").collect()) == [200, 201, 202]


def test_scoring_keeps_every_row_and_higher_factor_never_adds(spark):
    df = _grids(spark, [(40.0, 50.0), (40.0, 50.0)])
    bounds = ft.collect_bounds(df, ["x", "y"])
    counts = []
    for factor in (1.0, 2.0, 3.0, 5.0):
        d = det.centroid_outliers(df, ["x", "y"], "id", k=2, factor=factor, bounds=bounds)
        assert d.rows.count() == 202
        counts.append(d.rows.where("is_outlier").count())
    assert counts == sorted(counts, reverse=True)


def test_portable_fit_ignores_partitioning(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), [float(a), float(b)]) for i, (a, b) in enumerate(rng.random((500, 2)))]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    m1 = cl.fit_kmeans_portable(df.coalesce(1), 6, "id")
    m2 = cl.fit_kmeans_portable(df.repartition(9).orderBy(F.rand(2)), 6, "id")
    assert m1.centers == m2.centers


def test_nearest_centre_matches_mllib(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(3)
    rows = [([float(a), float(b)],) for a, b in rng.random((400, 2))]
    df = spark.createDataFrame(rows, "features array<double>")
    mllib = KMeans(k=5, seed=1, featuresCol="v").fit(df.select(array_to_vector("features").alias("v")))
    model = cl.KMeansModel([list(map(float, c)) for c in mllib.clusterCenters()])
    ours = cl.assign_clusters(df, model).select("features", "cluster")
    theirs = mllib.transform(df.withColumn("v", array_to_vector("features")))
    a = sorted((tuple(r["features"]), r["cluster"]) for r in ours.collect())
    b = sorted((tuple(r["features"]), r["prediction"]) for r in theirs.collect())
    assert a == b


def test_minmax_scale_close_to_mllib_scaler(spark):
    from pyspark.ml.feature import MinMaxScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    rng = np.random.default_rng(4)
    rows = [(float(a) * 300, float(b) - 7) for a, b in rng.random((100, 2))]
    df = spark.createDataFrame(rows, "x double, y double")
    ours = ft.minmax_scale(df, ["x", "y"])
    vec = ours.withColumn("v", array_to_vector(F.array("x", "y")))
    scaled = MinMaxScaler(inputCol="v", outputCol="s").fit(vec).transform(vec)
    for r in scaled.select("features", vector_to_array("s").alias("s")).collect():
        assert r["features"] == pytest.approx(r["s"], abs=1e-12)


def test_usable_rows_drop_null_nan_and_infinity_but_keep_negative_zero(spark):
    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (float("-inf"), 1.0),
                                (1.0, float("inf")), (-0.0, 2.0), (1.0, 1.0)], schema)
    assert ft.usable_rows(df, ["x", "y"]).count() == 2


@pytest.mark.parametrize("value,text", [
    (1e7, "1.0E7"), (0.001, "0.001"), (1e-4, "1.0E-4"), (-0.0, "-0.0"), (0.0, "0.0"),
    (2e23, "2.0E23"), (12.0, "12.0"), (-2.5e-4, "-2.5E-4"), (9999999.999, "9999999.999"),
    (-0.5, "-0.5"), (123456.0, "123456.0"),
])
def test_report_number_format(value, text):
    assert shortest_double_text(value) == text


def test_report_lines(spark):
    from outlierscope.sources.sinks import outlier_lines

    df = spark.createDataFrame([(1e7, -0.5)], "x double, y double")
    assert outlier_lines(df).collect()[0]["line"] == "Outlier (x,y): ( 1.0E7 , -0.5)"


def test_neighbour_detector_same_with_sample_in_parts(spark, sf0001):
    pts = spark.read.parquet(f"{sf0001}/points.parquet")
    a = det.knn_outliers(pts, ["x", "y"], "point_id")
    b = det.knn_outliers(pts, ["x", "y"], "point_id", model=a.model, bounds=a.bounds,
                         max_broadcast_bytes=10_000)
    cols = ["point_id", "final_cluster", "sampled", "score", "is_outlier"]
    assert sorted(a.rows.select(cols).collect()) == sorted(b.rows.select(cols).collect())


def test_native_and_arrow_labels_agree_including_ties(spark):
    from outlierscope.functions import nearest

    # coordinates on a coarse grid so that equal distances to two centres occur
    rng = np.random.default_rng(7)
    pts = [([float(a), float(b)],) for a, b in rng.integers(0, 5, (300, 2)) / 4]
    centres = [[0.0, 0.0], [0.5, 0.5], [1.0, 0.0], [0.5, 0.0]]
    df = spark.createDataFrame(pts, "features array<double>")
    xs = [F.col("features")[0], F.col("features")[1]]
    native = df.select("features", nearest.nearest_center(xs, centres).alias("n"),
                       nearest.nearest_other_center(xs, centres, F.lit(1)).alias("o"))
    saved = nearest.NATIVE_TERMS
    nearest.NATIVE_TERMS = 0
    try:
        arrow = df.select("features", nearest.nearest_center(xs, centres).alias("n"),
                          nearest.nearest_other_center(xs, centres, F.lit(1)).alias("o"))
        a = sorted((tuple(r["features"]), r["n"]["c"], r["n"]["d"], r["o"]["c"]) for r in native.collect())
        b = sorted((tuple(r["features"]), r["n"]["c"], r["n"]["d"], r["o"]["c"]) for r in arrow.collect())
    finally:
        nearest.NATIVE_TERMS = saved
    assert a == b


def test_neighbour_score_agrees_with_sql_form(spark, sf0001):
    from outlierscope.plans import saved_model

    _, labelled = saved_model._model4_labelled(spark, sf0001, 1)
    sample = [tuple(r["features"]) for r in labelled.where("sampled").select("features").collect()]
    lit = F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in sample])
    dists = F.transform(lit, lambda s: (F.col("features")[0] - s[0]) * (F.col("features")[0] - s[0])
                        + (F.col("features")[1] - s[1]) * (F.col("features")[1] - s[1]))
    picked = F.slice(F.sort_array(dists), 2, 4)
    sql_form = labelled.select("point_id", F.aggregate(picked, F.lit(0.0), lambda a, b: a + b)
                               .alias("total"), F.size(picked).alias("n"))
    arrow = {r["point_id"]: r["score"] for r in saved_model.sample_knn_distance(spark, sf0001).collect()}
    for r in sql_form.collect():
        assert arrow[r["point_id"]] == pytest.approx(r["total"] / r["n"], rel=1e-12)


def test_detectors_on_input_without_usable_rows(spark):
    schema = "id long, x double, y double"
    df = spark.createDataFrame([(1, None, 1.0), (2, float("nan"), 2.0)], schema)
    a = det.centroid_outliers(df, ["x", "y"], "id", k=3)
    assert a.model.k == 0 and a.rows.count() == 0
    b = det.knn_outliers(df, ["x", "y"], "id", k=3)
    assert b.model.k == 0 and b.rows.count() == 0
    m = det.centroid_outliers(df, ["x", "y"], k=3, method="mllib")
    assert m.rows.count() == 0


def test_fewer_distinct_ids_than_k(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, 0.0), (2, 1.0, 1.0)], "id long, x double, y double")
    a = det.centroid_outliers(df, ["x", "y"], "id", k=5)
    assert a.model.k == 2
    assert sorted(r["cluster"] for r in a.rows.collect()) == [0, 0, 1]


def test_within_cluster_scores_same_with_sample_in_parts(spark, sf0001):
    pts = spark.read.parquet(f"{sf0001}/points.parquet")
    a = det.knn_outliers(pts, ["x", "y"], "point_id", within_cluster=True)
    b = det.knn_outliers(pts, ["x", "y"], "point_id", within_cluster=True, model=a.model,
                         bounds=a.bounds, max_broadcast_bytes=10_000)
    cols = ["point_id", "final_cluster", "score", "is_outlier"]
    assert sorted(a.rows.select(cols).collect()) == sorted(b.rows.select(cols).collect())


def test_copies_of_sampled_points_count_each(spark):
    # one point sampled a thousand times, as when a large micro-cluster moves whole
    sample = [[1.0, 0.0]] * 1000 + [[0.0, 0.0], [3.0, 0.0]]
    query = [[0.0, 0.0], [1.0, 0.0], [3.0, 0.0]]
    s = spark.createDataFrame([(p,) for p in sample], "features array<double>")
    q = spark.createDataFrame([(p,) for p in query], "features array<double>")
    got = {r["features"][0]: r["score"] for r in nb.sample_knn_distance(q, s, 2).collect()}
    assert got == {0.0: 1.0, 1.0: 0.0, 3.0: 4.0}
