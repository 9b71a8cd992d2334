"""Jobs that score points against a saved model instead of fitting one.

Each job reads a data folder holding ``points`` (or ``wide_points``) and the
saved-model tables, scales the usable rows with the model's bounds, and
labels them with its centres. Models: 1 has 8 centres over (x, y), 2 has 50
(two of them identical), 3 has 10 over m1..m6, 4 has 70 over (x, y).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlierscope.operators import clustering as cl
from outlierscope.operators import features as ft
from outlierscope.operators import micro as mc
from outlierscope.operators import neighbours as nb
from outlierscope.operators import sampling as sp
from outlierscope.operators import scoring as sc
from outlierscope.plans import detectors as det
from outlierscope.sources.tables import SavedModel, load_saved_model, models_folder, read_table

XY = ["x", "y"]
WIDE = ["m1", "m2", "m3", "m4", "m5", "m6"]


def scaled_usable(df: DataFrame, cols: list[str], model: SavedModel) -> DataFrame:
    """Usable rows of ``df`` scaled with the model's bounds into ``features``."""
    return ft.minmax_scale(ft.usable_rows(df, cols), cols, model.bounds)


def _model_points(spark: SparkSession, data_dir: str, model_id: int) -> tuple[SavedModel, DataFrame]:
    model = load_saved_model(spark, data_dir, model_id)
    return model, scaled_usable(read_table(spark, data_dir, "points"), XY, model)


def minmax_scale_with_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point scaled with model 1's bounds; NULL where a coordinate is not finite."""
    model = load_saved_model(spark, data_dir, 1)
    pts = read_table(spark, data_dir, "points")
    out = ft.minmax_scale(pts, XY, model.bounds, null_unusable=True)
    return out.select("point_id", F.col("features")[0].alias("sx"), F.col("features")[1].alias("sy"))


def minmax_unscale_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every centre of every saved model in original units, one row per feature."""
    natural = [F.regexp_extract("feature", r"^(\D*)", 1), F.regexp_extract("feature", r"(\d*)$", 1).try_cast("int")]
    folder = models_folder(spark, data_dir)
    features = (read_table(spark, folder, "saved_bounds", spread_rows=False).dropDuplicates(["model_id", "feature"])
                .withColumn("_pos", F.row_number().over(Window.partitionBy("model_id").orderBy(*natural)) - 1))
    centres = read_table(spark, folder, "saved_centres", spread_rows=False).dropDuplicates(["model_id", "cluster"])
    exploded = centres.select("model_id", "cluster", F.posexplode("center").alias("_pos", "c"))
    joined = exploded.join(F.broadcast(features), ["model_id", "_pos"])
    value = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(
        F.col("c") * (F.col("hi") - F.col("lo")) + F.col("lo"))
    return joined.select("model_id", "cluster", "feature", value.alias("value"))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centre of model 2 for every usable point (ties to the lower number)."""
    model, rows = _model_points(spark, data_dir, 2)
    return cl.assign_clusters(rows, model.model).select("point_id", "cluster")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable points per centre of model 2, for centres that receive any."""
    model, rows = _model_points(spark, data_dir, 2)
    return cl.cluster_sizes(cl.assign_clusters(rows, model.model)).select("cluster", "size")


def _model1_detection(spark: SparkSession, data_dir: str, factor: float = 5.0,
                      rule: str = "sigma") -> det.Detection:
    model = load_saved_model(spark, data_dir, 1)
    pts = read_table(spark, data_dir, "points")
    return det.centroid_outliers(pts, XY, factor=factor, rule=rule, model=model.model,
                                 bounds=model.bounds)


def centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared scaled distance from each usable point to its nearest centre of model 1."""
    model, rows = _model_points(spark, data_dir, 1)
    return cl.assign_clusters(rows, model.model, distance_out="score").select(
        "point_id", "cluster", "score")


def cluster_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean and sample deviation of the distance score per cluster of model 1."""
    model, rows = _model_points(spark, data_dir, 1)
    scored = cl.assign_clusters(rows, model.model, distance_out="score")
    return sc.cluster_score_stats(scored, "cluster").select(
        "cluster", "size", "score_mean", "score_std")


def flag_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of model 1 whose score exceeds the cluster mean by more than 5 deviations."""
    return _model1_detection(spark, data_dir).rows.select("point_id", "cluster", "score", "is_outlier")


def flag_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of model 1 whose score is more than 6.2 times the cluster mean."""
    d = _model1_detection(spark, data_dir, factor=6.2, rule="mean")
    return d.rows.select("point_id", "cluster", "score", "is_outlier")


def select_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged points of model 1 with their coordinates as given."""
    return sc.select_outliers(_model1_detection(spark, data_dir).rows, ["point_id", "x", "y"])


def _model4_moves(spark: SparkSession, data_dir: str):
    model, rows = _model_points(spark, data_dir, 4)
    assigned = cl.assign_clusters(rows, model.model, second_out="_second")
    sizes = {r["cluster"]: r["size"] for r in cl.cluster_sizes(assigned).collect()}
    n = sum(sizes.values())
    micro = mc.micro_ids(sizes, n, model.model.k)
    final = mc.reassign_micro_clusters(assigned, model.model, micro, second="_second").drop("_second")
    return model, assigned, final, sizes, n


def micro_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of model 4 with fewer usable points than N div (4·70)."""
    model, rows = _model_points(spark, data_dir, 4)
    assigned = cl.assign_clusters(rows, model.model)
    n = ft.count_points(rows).collect()[0]["n"]
    return mc.micro_clusters(cl.cluster_sizes(assigned), n, model.model.k).select("cluster", "size")


def reassign_micro_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and final cluster of every usable point under model 4."""
    _, _, final, _, _ = _model4_moves(spark, data_dir)
    return final.select("point_id", "cluster", "final_cluster")


def micro_cluster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows moved from each micro-cluster of model 4 to each destination."""
    _, _, final, _, _ = _model4_moves(spark, data_dir)
    moved = final.where(F.col("cluster") != F.col("final_cluster"))
    return moved.groupBy("cluster", "final_cluster").agg(F.count(F.lit(1)).alias("rows"))


def sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and sampling rate of each of model 4's 70 clusters."""
    model, rows = _model_points(spark, data_dir, 4)
    sizes = {r["cluster"]: r["size"]
             for r in cl.cluster_sizes(cl.assign_clusters(rows, model.model)).collect()}
    return sp.sampling_rates_frame(spark, sizes, model.model.k)


def _model4_labelled(spark: SparkSession, data_dir: str, seed: int | None):
    model, _, final, sizes, _ = _model4_moves(spark, data_dir)
    rates = sp.sampling_rates(sizes, model.model.k)
    return model, sp.with_sampled_flag(final, rates, F.col("point_id"), seed)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About thirty points per final cluster of model 4, kept by a hash of the point id."""
    _, labelled = _model4_labelled(spark, data_dir, 1)
    return labelled.where("sampled").select("point_id", "x", "y", "final_cluster")


def stratified_sample_unseeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """About thirty points per final cluster of model 4, each row drawn at random."""
    _, labelled = _model4_labelled(spark, data_dir, None)
    return labelled.where("sampled").select("point_id", "x", "y", "final_cluster")


def sample_knn_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour score of every usable point against model 4's seeded sample."""
    model, labelled = _model4_labelled(spark, data_dir, 1)
    scored = nb.sample_knn_distance(labelled, labelled.where("sampled"), 2)
    return scored.select("point_id", "score")


def score_wide_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-measure rows scored against model 3 and flagged by the 5-deviation rule."""
    model = load_saved_model(spark, data_dir, 3)
    wide = read_table(spark, data_dir, "wide_points")
    d = det.centroid_outliers(wide, WIDE, factor=5.0, model=model.model, bounds=model.bounds)
    return d.rows.select("wide_id", "cluster", "score", "is_outlier")


def explain_wide_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measures set each flagged six-measure row apart from its cluster, the strongest first.

    ``share`` is the measure's part of the squared distance to the centre, and ``expected`` the centre's own value.
    """
    model = load_saved_model(spark, data_dir, 3)
    wide = read_table(spark, data_dir, "wide_points")
    d = det.centroid_outliers(wide, WIDE, factor=5.0, model=model.model, bounds=model.bounds)
    flagged = d.rows.where("is_outlier").dropDuplicates(["wide_id"]).join(F.broadcast(model.model.frame(spark)), "cluster")
    measures = []
    for i, (name, (lo, hi)) in enumerate(zip(WIDE, model.bounds.pairs())):
        apart = F.col("features")[i] - F.col("center")[i]
        measures.append(F.struct(
            (-apart * apart / F.col("score")).alias("less"), F.lit(i).alias("place"), F.lit(name).alias("measure"),
            F.col(name).alias("value"), ft.unscale_expr(F.col("center")[i], lo, hi).alias("expected")))
    ranked = flagged.select("wide_id", F.posexplode(F.array_sort(F.array(*measures))).alias("before", "m"))
    return ranked.select("wide_id", "m.measure", "m.value", "m.expected", F.abs("m.less").alias("share"),
                         (F.col("before") + 1).alias("rank"))


def knn_outliers_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour detector on points against model 4, without fitting."""
    model = load_saved_model(spark, data_dir, 4)
    pts = read_table(spark, data_dir, "points")
    d = det.knn_outliers(pts, XY, "point_id", k=model.model.k, model=model.model,
                         bounds=model.bounds)
    return d.rows.select("point_id", "x", "y", "cluster", "final_cluster", "sampled", "score",
                         "score_mean", "score_std", "is_outlier")


# The same results stated as DuckDB SQL (tables registered as views under their names).
# The jobs share their opening tables, which the functions below write out.


def _bounds_sql(model_id: int) -> str:
    """``b``: a model's bounds of x and y in one row."""
    return f"""
WITH b AS (
  SELECT max(lo) FILTER (WHERE feature = 'x') AS xlo, max(hi) FILTER (WHERE feature = 'x') AS xhi,
         max(lo) FILTER (WHERE feature = 'y') AS ylo, max(hi) FILTER (WHERE feature = 'y') AS yhi
  FROM saved_bounds WHERE model_id = {model_id}
)"""


def _labelled_sql(model_id: int) -> str:
    """``c``: a model's centres; ``a``: the usable points, scaled, with nearest centre and distance."""
    return _bounds_sql(model_id) + f""", p AS (
  SELECT row_number() OVER () AS rid, point_id, x, y, observed_at,
    CASE WHEN xhi = xlo THEN 0.5 ELSE (x - xlo) / (xhi - xlo) END AS sx,
    CASE WHEN yhi = ylo THEN 0.5 ELSE (y - ylo) / (yhi - ylo) END AS sy
  FROM points, b WHERE isfinite(x) AND isfinite(y)
), c AS (
  SELECT DISTINCT cluster, center[1] AS cx, center[2] AS cy FROM saved_centres WHERE model_id = {model_id}
), a AS (
  SELECT p.*, best.c AS cluster, best.d AS score FROM p JOIN (
    SELECT rid, min({{'d': (sx - cx) * (sx - cx) + (sy - cy) * (sy - cy), 'c': cluster}}) AS best
    FROM p, c GROUP BY rid) USING (rid)
)"""


def _statistics_sql(rows: str, cluster: str) -> str:
    """``st``: ``rows`` with the mean and deviation of the score in their cluster."""
    return f""", st AS (
  SELECT *, avg(score) OVER (PARTITION BY {cluster}) AS score_mean,
            stddev_samp(score) OVER (PARTITION BY {cluster}) AS score_std FROM {rows}
)"""


# Model 4's cluster sizes and micro-clusters.
_MICRO_SQL = _labelled_sql(4) + """, sizes AS (
  SELECT cluster, count(*) AS size FROM a GROUP BY cluster
), mc AS (
  SELECT cluster, size FROM sizes WHERE size < (SELECT count(*) FROM a) // (4 * 70)
)"""

# Points with their final cluster: those of micro-clusters move to the nearest other centre.
_FINAL_SQL = _MICRO_SQL + """, f AS (
  SELECT a.*, CASE WHEN a.cluster IN (SELECT cluster FROM mc) THEN o.best.c ELSE a.cluster END AS final_cluster
  FROM a LEFT JOIN (
    SELECT rid, min({'d': (sx - cx) * (sx - cx) + (sy - cy) * (sy - cy), 'c': c.cluster}) AS best
    FROM a JOIN c ON c.cluster <> a.cluster GROUP BY rid) o USING (rid)
)"""

# Sampling rate of each of the 70 clusters; needs the table of sizes.
_RATES_SQL = """, r AS (
  SELECT k.range::INTEGER AS cluster, coalesce(s.size, 0) AS size,
    CASE WHEN coalesce(s.size, 0) = 0 THEN 1.0::DOUBLE ELSE least(1.0::DOUBLE, 30::DOUBLE / s.size) END AS rate
  FROM range(70) k LEFT JOIN sizes s ON s.cluster = k.range
)"""

# Points with the mark of the seeded sample.
_SAMPLED_SQL = _FINAL_SQL + _RATES_SQL + """, sm AS (
  SELECT f.*, (('0x' || substr(md5('sample:1:' || f.point_id::VARCHAR), 1, 8))::BIGINT)::DOUBLE
              / 4294967296::DOUBLE < coalesce(r.rate, 1.0) AS sampled
  FROM f LEFT JOIN r ON r.cluster = f.final_cluster
)"""

# Points with their neighbour score.
_NEIGHBOURS_SQL = _SAMPLED_SQL + """, kn AS (
  SELECT f.rid, CASE WHEN count(*) < 2 THEN NULL
    ELSE list_avg(list_sort(list((f.sx - s.sx) * (f.sx - s.sx) + (f.sy - s.sy) * (f.sy - s.sy)))[2:5]) END AS score
  FROM f, (SELECT sx, sy FROM sm WHERE sampled) s GROUP BY f.rid
), j AS (
  SELECT sm.point_id, sm.x, sm.y, sm.cluster, sm.final_cluster, sm.sampled, kn.score FROM sm JOIN kn USING (rid)
)"""

# Every point scaled with model 1's bounds; NULL where a coordinate is not finite.
MINMAX_SCALE_WITH_BOUNDS_SQL = _bounds_sql(1) + """
SELECT point_id,
  CASE WHEN NOT isfinite(x) THEN NULL WHEN xhi = xlo THEN 0.5 ELSE (x - xlo) / (xhi - xlo) END AS sx,
  CASE WHEN NOT isfinite(y) THEN NULL WHEN yhi = ylo THEN 0.5 ELSE (y - ylo) / (yhi - ylo) END AS sy
FROM points, b
"""

# Every saved centre in original units, one row per feature.
MINMAX_UNSCALE_CENTRES_SQL = """
WITH b AS (
  SELECT DISTINCT model_id, feature, lo, hi,
    CASE WHEN feature = 'x' THEN 1 WHEN feature = 'y' THEN 2
         ELSE CAST(substr(feature, 2) AS INTEGER) END AS pos
  FROM saved_bounds
), c AS (
  SELECT DISTINCT model_id, cluster, center FROM saved_centres
)
SELECT c.model_id, c.cluster, b.feature,
  CASE WHEN b.hi = b.lo THEN b.lo ELSE c.center[b.pos] * (b.hi - b.lo) + b.lo END AS value
FROM c JOIN b ON b.model_id = c.model_id
"""

# Nearest centre of model 2 for every usable point, and the points per centre.
ASSIGN_CLUSTERS_SQL = _labelled_sql(2) + " SELECT point_id, cluster FROM a"
CLUSTER_SIZES_SQL = _labelled_sql(2) + " SELECT cluster, count(*) AS size FROM a GROUP BY cluster"

# Squared distance to the nearest centre of model 1, and its statistics per cluster.
CENTROID_DISTANCE_SQL = _labelled_sql(1) + " SELECT point_id, cluster, score FROM a"
CLUSTER_SCORE_STATS_SQL = _labelled_sql(1) + """
SELECT cluster, count(*) AS size, avg(score) AS score_mean, stddev_samp(score) AS score_std FROM a GROUP BY cluster
"""

# Points with their UTC day, cluster and score, under model 1 and under model 4.
_DAYS_SQL = """, d AS (
  SELECT point_id, observed_at::DATE AS day, sx, sy, cluster, score FROM a
)"""
DAILY_SCORES_SQL = _labelled_sql(1) + _DAYS_SQL
DAILY_MODEL_4_SQL = _labelled_sql(4) + _DAYS_SQL

# The 5-deviation rule and the 6.2-times-mean rule under model 1, and the points that the first one flags.
FLAG_SIGMA_SQL = _labelled_sql(1) + _statistics_sql("a", "cluster") + """
SELECT point_id, cluster, score, coalesce(score > score_mean + 5e0 * score_std, false) AS is_outlier FROM st
"""
FLAG_MEAN_RATIO_SQL = _labelled_sql(1) + _statistics_sql("a", "cluster") + """
SELECT point_id, cluster, score, coalesce(score > 6.2e0 * score_mean, false) AS is_outlier FROM st
"""
SELECT_OUTLIERS_SQL = _labelled_sql(1) + _statistics_sql("a", "cluster") + """
SELECT point_id, x, y FROM st WHERE coalesce(score > score_mean + 5e0 * score_std, false)
"""

# Micro-clusters of model 4, final clusters, and the rows moved between clusters.
MICRO_CLUSTERS_SQL = _MICRO_SQL + " SELECT cluster, size FROM mc"
REASSIGN_MICRO_CLUSTERS_SQL = _FINAL_SQL + " SELECT point_id, cluster, final_cluster FROM f"
MICRO_CLUSTER_MOVES_SQL = _FINAL_SQL + """
SELECT cluster, final_cluster, count(*) AS rows FROM f WHERE cluster <> final_cluster GROUP BY cluster, final_cluster
"""

# Size and rate of each cluster of model 4, and the seeded sample.
SAMPLING_RATES_SQL = _MICRO_SQL + _RATES_SQL + " SELECT cluster, size, rate FROM r"
STRATIFIED_SAMPLE_SQL = _SAMPLED_SQL + " SELECT point_id, x, y, final_cluster FROM sm WHERE sampled"

# Neighbour score against the seeded sample under model 4, and the detector built on it.
SAMPLE_KNN_DISTANCE_SQL = _NEIGHBOURS_SQL + " SELECT point_id, score FROM j"
KNN_OUTLIERS_SAVED_MODEL_SQL = _NEIGHBOURS_SQL + _statistics_sql("j", "final_cluster") + """
SELECT point_id, x, y, cluster, final_cluster, sampled, score, score_mean, score_std,
       coalesce(score > 6.2e0 * score_mean, false) AS is_outlier FROM st
"""
