"""Continuous ingestion of arriving point-file lines.

Each micro-batch is validated like the batch job and merged into the clean
and quarantine tables with an anti-join on (source, line_no). The stream's
checkpoint records progress, and the merge is idempotent, so a batch that is
replayed after a stop or a crash adds nothing, and a copy of a line that
arrives in a later batch is dropped. Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlierscope.plans.lines import write_ingested_lines
from outlierscope.session import fresh_dir
from outlierscope.sources.tables import files_of_table, read_table

LINE_SCHEMA = "source string, line_no bigint, value string, ingested_at timestamp"


def line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of lines arriving in ``folder``, read as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_line_ingestion(stream: DataFrame, clean_path: str, quarantine_path: str,
                       checkpoint: str, available_now: bool = True):
    """Start the ingestion; with ``available_now`` it stops once all arrived files are done."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        write_ingested_lines(batch, clean_path, quarantine_path)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_point_lines_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The point_lines table of ``data_dir`` ingested as a stream; returns the clean table.

    Progress and both tables are kept in the folder ``out``: a call with the
    same folder goes on where the last one stopped. By default it is a new folder.
    """
    out = out or fresh_dir(spark, "ingest-point-lines-stream")
    read_table(spark, data_dir, "point_lines").schema  # fail early if the table is missing
    stream = line_stream(spark, *files_of_table(spark, data_dir, "point_lines"))
    query = run_line_ingestion(stream, f"{out}/clean", f"{out}/quarantine", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/clean").select("source", "line_no", "x", "y", "ingested_at")
