"""Live alerts: every arriving point is judged once, by its cluster's scores so far.

The points of a batch get an order, and blocks of it are judged in parallel: the
statistics before a block are those of earlier batches and of the batch's earlier
blocks, which come from one count, mean and sum of squares for each block and cluster.
Inside a block they run on from point to point. No task ever sees all points of a cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierscope.plans.monitoring import prior_stats
from outlierscope.session import fresh_dir
from outlierscope.sources.sinks import write_table
from outlierscope.sources.tables import SavedModel, files_of_table, load_saved_model
from outlierscope.streaming.commits import CommitLog, Stats, attempt_folder, merge_stats, new_attempt, score_stats
from outlierscope.streaming.scoring import point_stream, score_batch

JUDGED = "point_id long, cluster int, score double, rows_so_far long, score_mean double, score_std double, is_outlier boolean"
BLOCK_BITS = 17  # 131,072 points


def running_stats(score: np.ndarray, before: tuple[int, float, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and sample deviation (NaN for the first) up to and including each score, after (count, mean, M2) of others."""
    n, mean, m2 = before
    start = mean if n else score[0]
    apart = score - start
    count = n + np.arange(1, len(score) + 1)
    total = np.cumsum(apart)
    squares = np.maximum(m2 + np.cumsum(apart * apart) - total * total / count, 0)
    return count, start + total / count, np.where(count > 1, np.sqrt(squares / np.maximum(count - 1, 1)), np.nan)


def _judge(stats: Stats, factor: float):
    # a score among n can lie at most (n - 1) / sqrt(n) deviations above the mean; below that, rounding decides
    def judge(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        cluster, score = block["cluster"].to_numpy(), block["score"].to_numpy()
        count, mean, std = np.zeros(len(score), np.int64), np.zeros(len(score)), np.zeros(len(score))
        for c in np.unique(cluster):
            rows = np.flatnonzero(cluster == c)
            earlier = [block[f"prior_{k}"][int(rows[0])].as_py() for k in ("rows", "mean", "m2")]
            before = merge_stats({c: stats[c]} if c in stats else {}, {c: tuple(earlier)} if earlier[0] else {}).get(c, (0, 0.0, 0.0))
            count[rows], mean[rows], std[rows] = running_stats(score[rows], before)
        possible = (count - 1) / np.sqrt(count) > factor
        return pa.table({"point_id": block["point_id"], "cluster": block["cluster"], "score": score, "rows_so_far": count, "score_mean": mean,
                         "score_std": pa.array(std, mask=np.isnan(std)), "is_outlier": possible & (score > mean + factor * std)})
    return judge


def judge_batch(batch: DataFrame, model: SavedModel, stats: Stats, factor: float = 5.0, block_bits: int = BLOCK_BITS) -> DataFrame:
    """The usable points of ``batch``, each judged by the points of its cluster before it and by itself."""
    place = F.monotonically_increasing_id()
    scored = score_batch(batch, model).withColumn("place", place).withColumn("block", F.shiftright("place", block_bits))
    scored = write_table(scored, fresh_dir(batch.sparkSession, "arrived-points"))  # so that the order stays
    known = scored.join(F.broadcast(prior_stats(scored, "cluster", "block")), ["cluster", "block"])
    return known.groupBy("block").applyInArrow(_judge(stats, factor), JUDGED)


def run_alerts(stream: DataFrame, model: SavedModel, out: str, available_now: bool = True):
    """Start judging a stream of points into the folder ``out``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log = CommitLog(batch.sparkSession, f"{out}/commits")
        last, stats = log.latest()
        if batch_id <= last:
            return
        attempt = new_attempt()
        judged = write_table(judge_batch(batch, model, stats), attempt_folder(f"{out}/judged", batch_id, attempt))
        log.commit(batch_id, attempt, merge_stats(stats, score_stats(judged)))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def judged_points(spark: SparkSession, out: str) -> DataFrame:
    """All points judged so far, as they were judged on arrival."""
    return CommitLog(spark, f"{out}/commits").rows(f"{out}/judged", JUDGED)


def alert_points_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The points of ``data_dir`` judged as they arrive, under saved model 1.

    A call with the same folder ``out`` goes on where the last one stopped. By default it is a new folder.
    """
    out = out or fresh_dir(spark, "alert-points")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/points.parquet").schema
    folder, files = files_of_table(spark, data_dir, "points")
    run_alerts(point_stream(spark, folder, schema, files), load_saved_model(spark, data_dir, 1), out).awaitTermination()
    return judged_points(spark, out)
