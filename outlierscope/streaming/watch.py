"""Outlier detection on landing point files, from arriving lines to a report.

Each batch of lines is parsed, freed of lines that earlier batches had already, scored
against a saved model and written in two parts: usable lines with cluster and score, and
the others with a reason. One commit makes both parts and the statistics of the
distinct lines count together, so a stop between any two writes leaves no trace. Flags
depend on all lines so far, so the report is made anew at the end of each run.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from outlierscope.operators import clustering as cl
from outlierscope.plans.lines import LINE_KEY, split_landed_lines
from outlierscope.plans.saved_model import XY, scaled_usable
from outlierscope.session import fresh_dir
from outlierscope.sources.sinks import path_exists, subfolders, without_known, write_outliers
from outlierscope.sources.tables import SavedModel, files_of_table, load_saved_model
from outlierscope.streaming.commits import CommitLog, attempt_folder, merge_stats, new_attempt, score_stats
from outlierscope.streaming.ingest import line_stream
from outlierscope.streaming.scoring import with_running_flags

CLEAN = "source string, line_no long, x double, y double, cluster int, score double, ingested_at timestamp, landed_on date"
QUARANTINE = "source string, line_no long, value string, reason string, ingested_at timestamp, landed_on date"


def _handle_lines(batch: DataFrame, batch_id: int, model: SavedModel, out: str) -> None:
    spark = batch.sparkSession
    log = CommitLog(spark, f"{out}/commits")
    last, stats = log.latest()
    if batch_id <= last:
        return
    attempt = new_attempt()
    parsed, tables = split_landed_lines(batch)
    try:
        for rows, part, schema in zip(tables, ("clean", "quarantine"), (CLEAN, QUARANTINE)):
            staged = rows.persist(StorageLevel.MEMORY_AND_DISK)
            new = without_known(staged, log.rows(f"{out}/{part}", schema), LINE_KEY, partition="landed_on")
            if part == "clean":
                new = cl.assign_clusters(scaled_usable(new, XY, model), model.model, distance_out="score").drop("features")
            new.write.partitionBy("landed_on").parquet(attempt_folder(f"{out}/{part}", batch_id, attempt))
            staged.unpersist()
    finally:
        parsed.unpersist()
    written = spark.read.schema(CLEAN).parquet(attempt_folder(f"{out}/clean", batch_id, attempt))
    log.commit(batch_id, attempt, merge_stats(stats, score_stats(written)))


def run_watch(stream: DataFrame, model: SavedModel, out: str, available_now: bool = True):
    """Start watching a stream of lines; with ``available_now`` it stops once all arrived files are done."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: _handle_lines(batch, batch_id, model, out))
    writer = writer.option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def watched_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every distinct usable line so far, flagged by the statistics of its cluster's lines."""
    log = CommitLog(spark, f"{out}/commits")
    rows = log.rows(f"{out}/clean", CLEAN).select("source", "line_no", "x", "y", "cluster", "score")
    return with_running_flags(rows, log.latest()[1])


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every distinct line so far that is no usable point, with the reason."""
    return CommitLog(spark, f"{out}/commits").rows(f"{out}/quarantine", QUARANTINE)


def latest_report(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest complete report."""
    complete = [n for n in subfolders(spark, f"{out}/reports") if path_exists(spark, f"{out}/reports/{n}/_SUCCESS")]
    return f"{out}/reports/{max(complete)}" if complete else None


def write_report(spark: SparkSession, out: str) -> str:
    """One text line for each outlier up to the last finished batch, unless that report exists already."""
    last = f"{CommitLog(spark, f'{out}/commits').latest()[0] + 1:012d}"
    report = latest_report(spark, out)
    if report is None or report.rsplit("/", 1)[-1].split("-")[0] != last:
        write_outliers(watched_lines(spark, out), f"{out}/reports/{last}-{uuid.uuid4().hex}")
    return latest_report(spark, out)


def watch_point_files_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The lines of ``data_dir`` watched as a stream under saved model 1, with quarantine and report.

    Everything is kept in the folder ``out``: a call with the same folder goes on where
    the last one stopped, wherever that was. By default it is a new folder.
    """
    out = out or fresh_dir(spark, "watch-point-files")
    run_watch(line_stream(spark, *files_of_table(spark, data_dir, "point_lines")), load_saved_model(spark, data_dir, 1), out).awaitTermination()
    write_report(spark, out)
    return watched_lines(spark, out)
