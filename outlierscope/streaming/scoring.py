"""Continuous scoring of arriving points against a saved model.

Each micro-batch is scaled with the model's bounds, labelled with its
nearest centre and scored by the squared distance to it. Scored rows and the
running statistics of each cluster (merged with the parallel-variance
formula) are committed batch by batch, see ``commits``, and a restart resumes from
the stream's checkpoint.
The flags of the final result use the statistics over everything that has
arrived, so late rows are scored like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlierscope.operators import clustering as cl
from outlierscope.operators import scoring as sc
from outlierscope.plans.saved_model import XY, scaled_usable
from outlierscope.session import fresh_dir
from outlierscope.sources.tables import SavedModel, files_of_table, load_saved_model, read_table
from outlierscope.streaming.commits import CommitLog, Stats, attempt_folder, merge_stats, new_attempt, score_stats


def score_batch(batch: DataFrame, model: SavedModel) -> DataFrame:
    """``(point_id, cluster, score)`` of the usable rows of one batch."""
    rows = scaled_usable(batch, XY, model)
    return cl.assign_clusters(rows, model.model, distance_out="score").select(
        "point_id", "cluster", "score")


def run_scoring(stream: DataFrame, model: SavedModel, out: str, checkpoint: str,
                available_now: bool = True):
    """Start scoring the stream into ``out``/scored and ``out``/state."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log = CommitLog(batch.sparkSession, f"{out}/state")
        last, stats = log.latest()
        if batch_id <= last:
            return
        attempt = new_attempt()
        folder = attempt_folder(f"{out}/scored", batch_id, attempt)
        score_batch(batch, model).write.parquet(folder)
        log.commit(batch_id, attempt, merge_stats(stats, score_stats(batch.sparkSession.read.parquet(folder))))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def with_running_flags(scored: DataFrame, stats: Stats, factor: float = 5.0) -> DataFrame:
    """Add ``is_outlier`` by the statistics of a commit."""
    table = {c: (m, (m2 / (n - 1)) ** 0.5 if n > 1 else None) for c, (n, m, m2) in stats.items()}
    return sc.flag_sigma(sc.with_stats_literal(scored, table, "cluster"), factor).drop("score_mean", "score_std")


def flagged_result(spark: SparkSession, out: str, factor: float = 5.0) -> DataFrame:
    """Committed scored rows with ``is_outlier`` from the latest running statistics."""
    log = CommitLog(spark, f"{out}/state")
    return with_running_flags(log.rows(f"{out}/scored", "point_id long, cluster int, score double"), log.latest()[1], factor)


def point_stream(spark: SparkSession, folder: str, schema, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def score_points_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The points table of ``data_dir`` scored as a stream against saved model 1.

    Progress and results are kept in the folder ``out``: a call with the same
    folder goes on where the last one stopped. By default it is a new folder.
    """
    model = load_saved_model(spark, data_dir, 1)
    schema = read_table(spark, data_dir, "points").schema
    out = out or fresh_dir(spark, "score-points-stream")
    folder, files = files_of_table(spark, data_dir, "points")
    stream = point_stream(spark, folder, schema, files)
    run_scoring(stream, model, out, f"{out}/checkpoint").awaitTermination()
    return flagged_result(spark, out)
