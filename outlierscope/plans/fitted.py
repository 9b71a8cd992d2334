"""Jobs that fit k-means to the data and run the detectors on it.

Most jobs use the portable fit (seed 1, 5 rounds) so that a run is
reproducible whatever the partitioning; ``fit_kmeans_mllib`` and the order-line
job use MLlib's randomised k-means as the original detectors do. Jobs that
name a report write one ``Outlier (x,y): ( X , Y)`` line per flagged row to a
fresh folder under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierscope.operators import cleaning as cln
from outlierscope.operators import clustering as cl
from outlierscope.operators import features as ft
from outlierscope.operators import medians as md
from outlierscope.operators import oversampling as ov
from outlierscope.operators import scoring as sc
from outlierscope.plans import detectors as det
from outlierscope.session import fresh_dir
from outlierscope.sources.sinks import write_outliers
from outlierscope.sources.tables import read_table

XY = ["x", "y"]
WIDE = ["m1", "m2", "m3", "m4", "m5", "m6"]
EMBEDDING_DIM = 64
A_COLS = ["cluster", "score", "score_mean", "score_std", "is_outlier"]
B_COLS = ["cluster", "final_cluster", "sampled", "score", "score_mean", "score_std", "is_outlier"]


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def line_id(source: str = "source", line_no: str = "line_no") -> Column:
    """The id of a point-file line: ``source + ':' + line_no``, compared as text."""
    return F.concat(F.col(source), F.lit(":"), F.col(line_no).cast("string"))


def _usable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "point_lines")
    return cln.usable_point_lines(lines, keep=["source", "line_no"])


def _report(spark: SparkSession, rows: DataFrame, name: str) -> None:
    write_outliers(rows, f"{fresh_dir(spark, name)}/report")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of wide_points with m1..m6 packed into one list, NULL and NaN kept."""
    wide = read_table(spark, data_dir, "wide_points")
    return ft.assemble_features(wide, WIDE).select("wide_id", "features")


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of x and y over the usable points."""
    return ft.feature_bounds(ft.usable_rows(_points(spark, data_dir), XY), XY)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable points scaled to [0, 1] by their own global bounds."""
    rows, _ = det.prepare(_points(spark, data_dir), XY)
    return rows.select("point_id", F.col("features")[0].alias("sx"),
                       F.col("features")[1].alias("sy"))


def _fit_points(spark: SparkSession, data_dir: str, k: int = 50, method: str = "portable"):
    rows, bounds = det.prepare(_points(spark, data_dir), XY)
    model = cl.fit_kmeans(rows, k, "point_id" if method == "portable" else None, method=method)
    return rows, bounds, model


def _centres_table(spark: SparkSession, rows: DataFrame, model: cl.KMeansModel) -> DataFrame:
    if model.k == 0:
        schema = "cluster int, center array<double>, size bigint"
        return spark.createDataFrame([], schema)
    return cl.centers_with_sizes(spark, model, cl.assign_clusters(rows, model))


def fit_kmeans_portable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-free k-means (k = 50, seed 1, 5 rounds) on the scaled usable points."""
    rows, _, model = _fit_points(spark, data_dir)
    return _centres_table(spark, rows, model)


def fit_kmeans_mllib(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib k-means (k = 50, seed 1) on the scaled usable points."""
    rows, _, model = _fit_points(spark, data_dir, method="mllib")
    return _centres_table(spark, rows, model)


def fitted_centres_original_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portable centres mapped back to original units, with their sizes."""
    rows, bounds, model = _fit_points(spark, data_dir)
    table = _centres_table(spark, rows, model)
    (xlo, ylo), (xhi, yhi) = bounds.lo, bounds.hi
    return table.select(
        "cluster",
        ft.unscale_expr(F.col("center")[0], xlo, xhi).alias("x"),
        ft.unscale_expr(F.col("center")[1], ylo, yhi).alias("y"),
        "size",
    )


def centroid_outliers_portable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centroid detector on points (k = 50, factor 5), with a report of the outliers."""
    d = det.centroid_outliers(_points(spark, data_dir), XY, "point_id", k=50, factor=5.0)
    out = d.rows.select("point_id", "x", "y", *A_COLS)
    _report(spark, out, "centroid-outliers")
    return out


def knn_outliers_portable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour detector on points (k = 70, factor 6.2), with a report of the outliers."""
    d = det.knn_outliers(_points(spark, data_dir), XY, "point_id")
    out = d.rows.select("point_id", "x", "y", *B_COLS)
    _report(spark, out, "knn-outliers")
    return out


def knn_outliers_large_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour detector on points with every usable row in the sample, so that neighbours are exact."""
    d = det.knn_outliers(_points(spark, data_dir), XY, "point_id", target=None)
    return d.rows.select("point_id", "x", "y", *[c for c in B_COLS if c != "sampled"])


def centroid_outliers_text_portable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centroid detector on the usable lines of point files, id = source:line_no."""
    d = det.centroid_outliers(_usable_lines(spark, data_dir), XY, line_id(), k=50, factor=5.0)
    out = d.rows.select("source", "line_no", "x", "y", *A_COLS)
    _report(spark, out, "centroid-outliers-text")
    return out


def knn_outliers_text_portable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour detector on the usable lines of point files, id = source:line_no."""
    d = det.knn_outliers(_usable_lines(spark, data_dir), XY, line_id())
    out = d.rows.select("source", "line_no", "x", "y", *B_COLS)
    _report(spark, out, "knn-outliers-text")
    return out


def outliers_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point file: its lines, usable lines and how many each detector flags, to spot bad files.

    Both detectors run on the usable lines (id = source:line_no, portable fit).
    Files without a usable line have zeros.
    """
    rows = det.both_detectors(_usable_lines(spark, data_dir), XY, line_id())
    flagged = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("usable"),
        F.count(F.when(F.col("flagged_a"), 1)).alias("centroid_outliers"),
        F.count(F.when(F.col("flagged_b"), 1)).alias("knn_outliers"),
    )
    files = read_table(spark, data_dir, "point_lines").groupBy("source").agg(F.count(F.lit(1)).alias("lines"))
    return (files.join(flagged, "source", "left").na.fill(0, ["usable", "centroid_outliers", "knn_outliers"])
            .select("source", "usable", "centroid_outliers", "knn_outliers", "lines"))


def outliers_by_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and collector: lines, usable lines and how many each detector flags.

    Both come from paths that start ``landing/DAY/COLLECTOR/`` with a real
    date; all other files share one row where both are NULL.
    """
    path = r"^landing/(\d{4}-\d{2}-\d{2})/([^/]+)/"
    date = F.regexp_extract("source", path, 1)
    day = F.when(date != "", F.try_to_date(date, "yyyy-MM-dd"))
    files = outliers_per_source(spark, data_dir).withColumn("day", day)
    collector = F.when(F.col("day").isNotNull(), F.regexp_extract("source", path, 2))
    return files.withColumn("collector", collector).groupBy("day", "collector").agg(
        *[F.sum(c).alias(c) for c in ("lines", "usable", "centroid_outliers", "knn_outliers")])


def centroid_outliers_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centroid detector over the six measures of wide_points."""
    wide = read_table(spark, data_dir, "wide_points")
    d = det.centroid_outliers(wide, WIDE, "wide_id", k=50, factor=5.0)
    return d.rows.select("wide_id", *A_COLS)


def knn_outliers_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour detector over the six measures of wide_points."""
    wide = read_table(spark, data_dir, "wide_points")
    d = det.knn_outliers(wide, WIDE, "wide_id")
    return d.rows.select("wide_id", *B_COLS)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_table(spark, data_dir, "events")
    return ev.select("event_id", F.col("user_id").cast("double").alias("x"),
                     F.col("value").cast("double").alias("y"))


def event_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with an unusual value among their neighbours: centroid detector, k = 8."""
    d = det.centroid_outliers(_events(spark, data_dir), XY, "event_id", k=8, factor=5.0)
    return d.rows.select("event_id", "x", "y", *A_COLS)


def knn_event_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour detector with its default parameters on (user_id, value) of events."""
    d = det.knn_outliers(_events(spark, data_dir), XY, "event_id")
    return d.rows.select("event_id", "x", "y", *B_COLS)


def embedding_coords(df: DataFrame, column: str = "embedding", dim: int = EMBEDDING_DIM
                     ) -> tuple[DataFrame, list[str]]:
    """One double column per element of a fixed-length vector, for vectors of exactly ``dim``."""
    names = [f"e{i:02d}" for i in range(dim)]
    emb = F.col(column)
    wide = df.where(emb.isNotNull() & (F.size(emb) == dim)).select(
        "*", *[F.get(emb, i).cast("double").alias(n) for i, n in enumerate(names)])
    return wide, names


def embedding_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centroid detector (k = 8) on 64-dimensional embedding vectors."""
    wide, names = embedding_coords(read_table(spark, data_dir, "embeddings"))
    d = det.centroid_outliers(wide, names, "vec_id", k=8, factor=5.0)
    return d.rows.select("vec_id", *A_COLS)


def centroid_outliers_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centroid detector with 100 clusters and the mean-only rule, factor 5."""
    d = det.centroid_outliers(_points(spark, data_dir), XY, "point_id", k=100, factor=5.0,
                              rule="mean")
    return d.rows.select("point_id", "x", "y", *A_COLS)


def robust_score_outliers(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Points far from their centre by medians, so that several outliers in one cluster cannot hide each other.

    Distance and clusters are the centroid detector's. 1.4826 makes the median deviation comparable with a standard deviation.
    """
    d = det.centroid_outliers(_points(spark, data_dir), XY, "point_id", k=50)
    rows = d.rows.select("point_id", "cluster", F.sqrt("score").alias("distance"))
    medians = md.exact_medians(rows, "cluster", "distance")
    rows = sc.with_stats_literal(rows, {c: (m, None) for c, m in medians.items()}).withColumn("apart", F.abs(F.col("distance") - F.col("score_mean")))
    spreads = md.exact_medians(rows, "cluster", "apart")
    rows = sc.with_stats_literal(rows, {c: (m, spreads[c]) for c, m in medians.items()})
    limit = F.col("score_mean") + F.lit(factor * 1.4826) * F.col("score_std")
    return rows.select("point_id", "cluster", "distance", F.col("score_mean").alias("distance_median"),
                       F.col("score_std").alias("distance_spread"), (F.col("distance") > limit).alias("is_outlier"))


def fit_kmeans_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means (k = 50, seed 1) from well-spread starting centres, with each centre's rows and cost."""
    rows, _ = det.prepare(_points(spark, data_dir), XY)
    cached = rows.select("point_id", "features").persist()
    try:
        model = ov.fit_kmeans_oversampled(cached, 50, F.col("point_id"))
        found = cl.assign_clusters(cached, model, distance_out="d").groupBy("cluster").agg(
            F.count(F.lit(1)).alias("size"), F.sum("d").alias("cost")).collect() if model.k else []
    finally:
        cached.unpersist()
    own = {r["cluster"]: (r["size"], r["cost"]) for r in found}
    table = [(i, c, *own.get(i, (0, 0.0))) for i, c in enumerate(model.centers)]
    return spark.createDataFrame(table, "cluster int, center array<double>, size long, cost double")


def centroid_outliers_after_reassign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-cluster moves of the neighbour detector, scored by distance to the final centre."""
    d = det.knn_outliers(_points(spark, data_dir), XY, "point_id", score_by="centroid")
    return d.rows.select("point_id", "x", "y", "cluster", "final_cluster", "score",
                         "score_mean", "score_std", "is_outlier")


def knn_outliers_within_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour detector with neighbours drawn only from the row's own final cluster."""
    d = det.knn_outliers(_points(spark, data_dir), XY, "point_id", within_cluster=True)
    return d.rows.select("point_id", "x", "y", *B_COLS)


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged by the centroid detector, the neighbour detector, or both."""
    both = det.both_detectors(_points(spark, data_dir), XY, "point_id")
    return both.where(F.col("flagged_a") | F.col("flagged_b")).select(
        "point_id", "x", "y", "flagged_a", "flagged_b")


def outliers_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster of the centroid detector: size, outliers, statistics and centre."""
    d = det.centroid_outliers(_points(spark, data_dir), XY, "point_id", k=50, factor=5.0)
    per = d.rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.count(F.when(F.col("is_outlier"), 1)).alias("outliers"),
        F.first("score_mean").alias("score_mean"),
        F.first("score_std").alias("score_std"),
    )
    (xlo, ylo), (xhi, yhi) = d.bounds.lo, d.bounds.hi
    centres = d.model.frame(spark).select(
        "cluster",
        ft.unscale_expr(F.col("center")[0], xlo, xhi).alias("center_x"),
        ft.unscale_expr(F.col("center")[1], ylo, yhi).alias("center_y"),
    )
    return per.join(F.broadcast(centres), "cluster").select(
        "cluster", "size", "outliers", "score_mean", "score_std", "center_x", "center_y")


SWEEP_KS = (8, 20, 50, 100)
SWEEP_FACTORS = (3.0, 4.0, 5.0, 6.0)


def outlier_count_sweep(spark: SparkSession, data_dir: str,
                        ks: Sequence[int] = SWEEP_KS,
                        factors: Sequence[float] = SWEEP_FACTORS) -> DataFrame:
    """How many rows the centroid detector flags for each (k, factor), and the clusters used."""
    rows, bounds = det.prepare(_points(spark, data_dir), XY)
    cached = rows.persist()
    try:
        models = cl.fit_kmeans_for_each(cached, ks, F.col("point_id"))
    finally:
        cached.unpersist()
    parts = []
    for k in ks:
        model = models[k]
        scored = sc.with_cluster_stats(cl.assign_clusters(rows, model, distance_out="score"))
        counts = [
            F.count(F.when(F.col("score") > F.col("score_mean")
                           + F.lit(f) * F.col("score_std"), 1)).alias(f"_o{i}")
            for i, f in enumerate(factors)
        ]
        agg = scored.agg(F.countDistinct("cluster").alias("clusters"), *counts)
        per_factor = F.array(*[
            F.struct(F.lit(float(f)).alias("factor"), F.col(f"_o{i}").alias("outliers"))
            for i, f in enumerate(factors)
        ])
        parts.append(agg.select(F.lit(k).alias("k"), F.inline(per_factor), "clusters"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("k", "factor", "outliers", "clusters")


def lineitem_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centroid detector with MLlib k-means on (quantity, extended price) of order lines."""
    li = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", F.col("l_quantity").cast("double").alias("x"),
        F.col("l_extendedprice").cast("double").alias("y"))
    d = det.centroid_outliers(li, XY, k=50, factor=5.0, method="mllib")
    out = det.with_center(d.rows, d.model)
    return out.select("l_orderkey", "l_linenumber", "x", "y", "cluster", "center", "score",
                      "score_mean", "score_std", "is_outlier")


# The same results stated as DuckDB SQL (tables registered as views under their names).

# m1..m6 of every row packed into one list.
ASSEMBLE_FEATURES_SQL = """
SELECT wide_id, [m1::DOUBLE, m2::DOUBLE, m3::DOUBLE, m4::DOUBLE, m5::DOUBLE, m6::DOUBLE] AS features
FROM wide_points
"""

# Bounds of x and y over usable points.
FEATURE_BOUNDS_SQL = """
WITH u AS (SELECT x, y FROM points WHERE isfinite(x) AND isfinite(y))
SELECT 'x' AS feature, min(x) AS lo, max(x) AS hi FROM u
UNION ALL
SELECT 'y', min(y), max(y) FROM u
"""

# Usable points scaled by their own global bounds.
MINMAX_SCALE_SQL = """
WITH u AS (SELECT point_id, x, y FROM points WHERE isfinite(x) AND isfinite(y)),
b AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM u)
SELECT point_id,
  CASE WHEN xhi = xlo THEN 0.5 ELSE (x - xlo) / (xhi - xlo) END AS sx,
  CASE WHEN yhi = ylo THEN 0.5 ELSE (y - ylo) / (yhi - ylo) END AS sy
FROM u, b
"""


POINTS_USABLE_SQL = "SELECT point_id, x, y, NULL AS keep FROM points WHERE isfinite(x) AND isfinite(y)"


def _portable_fit_sql(k: int, rounds: int, usable: str = POINTS_USABLE_SQL) -> str:
    """CTEs ``p`` (usable scaled points) and ``c{rounds}`` (final centres) in DuckDB SQL.

    ``usable`` yields ``point_id`` (the id that orders and samples rows), ``x``,
    ``y`` and ``keep``, a struct of columns carried through to ``scored``.
    """
    ctes = [f"""u AS ({usable}),
b AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM u),
p AS (
  SELECT row_number() OVER () AS rid, point_id, x, y, keep,
    CASE WHEN xhi = xlo THEN 0.5 ELSE (x - xlo) / (xhi - xlo) END AS sx,
    CASE WHEN yhi = ylo THEN 0.5 ELSE (y - ylo) / (yhi - ylo) END AS sy
  FROM u, b
),
firsts AS (
  SELECT point_id, sx, sy, ('0x' || substr(md5('1:' || point_id::VARCHAR), 1, 8))::BIGINT AS h,
         row_number() OVER (PARTITION BY point_id ORDER BY sx, sy) AS rn
  FROM p
),
c0 AS (
  SELECT (row_number() OVER (ORDER BY h, point_id) - 1)::INTEGER AS cluster, sx AS cx, sy AS cy
  FROM (SELECT * FROM firsts WHERE rn = 1 ORDER BY h, point_id LIMIT {k})
)"""]
    for r in range(1, rounds + 1):
        ctes.append(f"""a{r} AS (
  SELECT rid, min({{'d': (sx - cx) * (sx - cx) + (sy - cy) * (sy - cy), 'c': cluster}}).c AS cluster
  FROM p, c{r - 1} GROUP BY rid
),
m{r} AS (
  SELECT a{r}.cluster,
    sum(floor(sx * 1e9)::BIGINT)::DOUBLE / count(*) / 1e9 AS cx,
    sum(floor(sy * 1e9)::BIGINT)::DOUBLE / count(*) / 1e9 AS cy
  FROM a{r} JOIN p USING (rid) GROUP BY a{r}.cluster
),
c{r} AS (
  SELECT c.cluster, coalesce(m.cx, c.cx) AS cx, coalesce(m.cy, c.cy) AS cy
  FROM c{r - 1} c LEFT JOIN m{r} m USING (cluster)
)""")
    ctes.append(f"""fin AS (
  SELECT rid, min({{'d': (sx - cx) * (sx - cx) + (sy - cy) * (sy - cy), 'c': cluster}}) AS best
  FROM p, c{rounds} GROUP BY rid
),
scored AS (
  SELECT p.point_id, p.x, p.y, p.keep, fin.best.c AS cluster, fin.best.d AS score
  FROM p JOIN fin USING (rid)
)""")
    return "WITH " + ",\n".join(ctes)


# Portable k-means (k = 50, seed 1, 5 rounds) on the usable points.
FIT_KMEANS_PORTABLE_SQL = _portable_fit_sql(50, 5) + """
SELECT c.cluster, [c.cx, c.cy] AS center, count(s.point_id) AS size
FROM c5 c LEFT JOIN scored s USING (cluster)
GROUP BY c.cluster, c.cx, c.cy
"""

# The centroid detector on points (k = 50, factor 5, seed 1, 5 rounds).
CENTROID_OUTLIERS_PORTABLE_SQL = _portable_fit_sql(50, 5) + """,
st AS (
  SELECT *, avg(score) OVER (PARTITION BY cluster) AS score_mean,
            stddev_samp(score) OVER (PARTITION BY cluster) AS score_std FROM scored
)
SELECT point_id, x, y, cluster, score, score_mean, score_std,
       coalesce(score > score_mean + 5e0 * score_std, false) AS is_outlier
FROM st
"""

# Portable centres mapped back to original units, with their sizes.
FITTED_CENTRES_ORIGINAL_UNITS_SQL = _portable_fit_sql(50, 5) + """
SELECT c.cluster,
  CASE WHEN xhi = xlo THEN xlo ELSE c.cx * (xhi - xlo) + xlo END AS x,
  CASE WHEN yhi = ylo THEN ylo ELSE c.cy * (yhi - ylo) + ylo END AS y,
  count(s.point_id) AS size
FROM c5 c CROSS JOIN b LEFT JOIN scored s USING (cluster)
GROUP BY c.cluster, c.cx, c.cy, xlo, xhi, ylo, yhi
"""

# Per cluster of the centroid detector: size, outliers, statistics and centre.
OUTLIERS_PER_CLUSTER_SQL = _portable_fit_sql(50, 5) + """,
st AS (
  SELECT cluster, count(*) AS size, avg(score) AS score_mean, stddev_samp(score) AS score_std
  FROM scored GROUP BY cluster
)
SELECT st.cluster, st.size,
  count(*) FILTER (WHERE s.score > st.score_mean + 5e0 * st.score_std) AS outliers,
  st.score_mean, st.score_std,
  CASE WHEN xhi = xlo THEN xlo ELSE c.cx * (xhi - xlo) + xlo END AS center_x,
  CASE WHEN yhi = ylo THEN ylo ELSE c.cy * (yhi - ylo) + ylo END AS center_y
FROM st JOIN scored s USING (cluster) JOIN c5 c USING (cluster) CROSS JOIN b
GROUP BY st.cluster, st.size, st.score_mean, st.score_std, c.cx, c.cy, xlo, xhi, ylo, yhi
"""

# The centroid detector with 100 clusters and the mean-only rule, factor 5.
CENTROID_OUTLIERS_MEAN_RATIO_SQL = _portable_fit_sql(100, 5) + """,
st AS (
  SELECT *, avg(score) OVER (PARTITION BY cluster) AS score_mean,
            stddev_samp(score) OVER (PARTITION BY cluster) AS score_std FROM scored
)
SELECT point_id, x, y, cluster, score, score_mean, score_std,
       coalesce(score > 5e0 * score_mean, false) AS is_outlier
FROM st
"""

# The centroid detector's distances judged by medians.
ROBUST_SCORE_OUTLIERS_SQL = _portable_fit_sql(50, 5) + """,
m AS (SELECT *, sqrt(score) AS distance, median(sqrt(score)) OVER (PARTITION BY cluster) AS distance_median FROM scored),
s AS (SELECT *, median(abs(distance - distance_median)) OVER (PARTITION BY cluster) AS distance_spread FROM m)
SELECT point_id, cluster, distance, distance_median, distance_spread,
       distance > distance_median + 5e0 * 1.4826e0 * distance_spread AS is_outlier
FROM s
"""


def _knn_sql(k: int, usable: str = POINTS_USABLE_SQL, within: bool = False,
             centroid: bool = False, every_row: bool = False) -> str:
    """The neighbour detector's CTEs up to ``st`` (scored rows with final-cluster statistics).

    ``within`` takes neighbours only from the row's own final cluster;
    ``centroid`` scores by the squared distance to the final centre instead;
    ``every_row`` takes all rows as the sample.
    """
    if centroid:
        score = """kn AS (
  SELECT f.rid, (f.sx - c.cx) * (f.sx - c.cx) + (f.sy - c.cy) * (f.sy - c.cy) AS score
  FROM f JOIN c5 c ON c.cluster = f.final_cluster
)"""
    else:
        pairs = ("f JOIN (SELECT sx, sy, final_cluster FROM sm WHERE sampled) s "
                 "ON s.final_cluster = f.final_cluster" if within
                 else "f, (SELECT sx, sy FROM sm) s" if every_row
                 else "f, (SELECT sx, sy FROM sm WHERE sampled) s")
        score = f"""kn AS (
  SELECT f.rid, CASE WHEN count(*) < 2 THEN NULL
    ELSE list_avg(list_sort(list((f.sx - s.sx) * (f.sx - s.sx) + (f.sy - s.sy) * (f.sy - s.sy)))[2:5]) END AS score
  FROM {pairs} GROUP BY f.rid
)"""
    return _portable_fit_sql(k, 5, usable) + f""",
sizes AS (SELECT cluster, count(*) AS size FROM scored GROUP BY cluster),
micro AS (
  SELECT cluster FROM sizes WHERE size < (SELECT count(*) FROM scored) // (4 * {k})
),
lab AS (
  SELECT p.rid, p.point_id, p.x, p.y, p.keep, p.sx, p.sy, fin.best.c AS cluster
  FROM p JOIN fin USING (rid)
),
moved AS (
  SELECT l.rid, min({{'d': (l.sx - c.cx) * (l.sx - c.cx) + (l.sy - c.cy) * (l.sy - c.cy),
                     'c': c.cluster}}).c AS other
  FROM lab l JOIN c5 c ON c.cluster <> l.cluster WHERE l.cluster IN (SELECT cluster FROM micro)
  GROUP BY l.rid
),
f AS (
  SELECT lab.*, coalesce(moved.other, lab.cluster) AS final_cluster
  FROM lab LEFT JOIN moved USING (rid)
),
rates AS (
  SELECT c.cluster,
    CASE WHEN coalesce(s.size, 0) = 0 THEN 1.0::DOUBLE ELSE least(1.0::DOUBLE, 30::DOUBLE / s.size) END AS rate
  FROM c5 c LEFT JOIN sizes s USING (cluster)
),
sm AS (
  SELECT f.*, (('0x' || substr(md5('sample:1:' || f.point_id::VARCHAR), 1, 8))::BIGINT)::DOUBLE
              / 4294967296::DOUBLE < coalesce(r.rate, 1.0) AS sampled
  FROM f LEFT JOIN rates r ON r.cluster = f.final_cluster
),
{score},
j AS (SELECT sm.*, kn.score FROM sm LEFT JOIN kn USING (rid)),
st AS (
  SELECT *, avg(score) OVER (PARTITION BY final_cluster) AS score_mean,
            stddev_samp(score) OVER (PARTITION BY final_cluster) AS score_std FROM j
)"""


KNN_COLUMNS_SQL = """cluster, final_cluster, sampled, score, score_mean, score_std,
       coalesce(score > 6.2e0 * score_mean, false) AS is_outlier
FROM st
"""

# The neighbour detector on points (k = 70, factor 6.2, divisor 4, 30 per cluster).
KNN_OUTLIERS_PORTABLE_SQL = _knn_sql(70) + """
SELECT point_id, x, y, """ + KNN_COLUMNS_SQL

# The neighbour detector with every usable row in the sample.
KNN_OUTLIERS_LARGE_SAMPLE_SQL = _knn_sql(70, every_row=True) + """
SELECT point_id, x, y, cluster, final_cluster, score, score_mean, score_std,
       coalesce(score > 6.2e0 * score_mean, false) AS is_outlier
FROM st
"""

# The neighbour detector with neighbours from the row's own final cluster only.
KNN_OUTLIERS_WITHIN_CLUSTER_SQL = _knn_sql(70, within=True) + """
SELECT point_id, x, y, """ + KNN_COLUMNS_SQL

# Micro-cluster moves scored by the squared distance to the final centre.
CENTROID_OUTLIERS_AFTER_REASSIGN_SQL = _knn_sql(70, centroid=True) + """
SELECT point_id, x, y, cluster, final_cluster, score, score_mean, score_std,
       coalesce(score > 6.2e0 * score_mean, false) AS is_outlier
FROM st
"""

# The neighbour detector on (user_id, value) of events.
KNN_EVENT_OUTLIERS_SQL = _knn_sql(70, """
  SELECT event_id AS point_id, user_id::DOUBLE AS x, value AS y, NULL AS keep FROM events
  WHERE user_id IS NOT NULL AND isfinite(value)""") + """
SELECT point_id AS event_id, x, y, """ + KNN_COLUMNS_SQL


# Events with an unusual value among their neighbours (x = user_id, y = value, k = 8).
EVENT_VALUE_OUTLIERS_SQL = _portable_fit_sql(8, 5, """
  SELECT event_id AS point_id, user_id::DOUBLE AS x, value AS y, NULL AS keep FROM events
  WHERE user_id IS NOT NULL AND isfinite(value)""") + """,
st AS (
  SELECT *, avg(score) OVER (PARTITION BY cluster) AS score_mean,
            stddev_samp(score) OVER (PARTITION BY cluster) AS score_std FROM scored
)
SELECT point_id AS event_id, x, y, cluster, score, score_mean, score_std,
       coalesce(score > score_mean + 5e0 * score_std, false) AS is_outlier
FROM st
"""

# Usable point-file lines with the id source:line_no, compared as text.
TEXT_USABLE_SQL = """
  SELECT source || ':' || line_no::VARCHAR AS point_id, x, y,
         {'source': source, 'line_no': line_no} AS keep
  FROM (
    SELECT source, line_no,
           try_cast(split_part(value, ',', 1) AS DOUBLE) AS x,
           try_cast(split_part(value, ',', 2) AS DOUBLE) AS y
    FROM point_lines
    WHERE regexp_full_match(value, '[+-]?([0-9]*[.])?[0-9]+,[+-]?([0-9]*[.])?[0-9]+')
  ) WHERE isfinite(x) AND isfinite(y)"""

# The centroid detector on usable point-file lines, id = source:line_no as text.
CENTROID_OUTLIERS_TEXT_PORTABLE_SQL = _portable_fit_sql(50, 5, TEXT_USABLE_SQL) + """,
st AS (
  SELECT *, avg(score) OVER (PARTITION BY cluster) AS score_mean,
            stddev_samp(score) OVER (PARTITION BY cluster) AS score_std FROM scored
)
SELECT keep.source AS source, keep.line_no AS line_no, x, y, cluster, score, score_mean,
       score_std, coalesce(score > score_mean + 5e0 * score_std, false) AS is_outlier
FROM st
"""

# The neighbour detector on usable point-file lines, id = source:line_no as text.
KNN_OUTLIERS_TEXT_PORTABLE_SQL = _knn_sql(70, TEXT_USABLE_SQL) + """
SELECT keep.source AS source, keep.line_no AS line_no, x, y, """ + KNN_COLUMNS_SQL
