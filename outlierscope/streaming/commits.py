"""What a stream has finished: one small table for each batch.

A batch first writes its rows to folders of its own attempt, ``batch_id=B/attempt=A``. Then a
commit names the attempt and holds the statistics of all batches so far. It is a single
file, so it is there or not. Rows of an attempt that no commit names are never read, and a
batch that comes again after its commit is skipped. Nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierscope.sources.sinks import path_exists, subfolders

# Count, mean and sum of squared deviations by cluster.
Stats = dict[int, tuple[int, float, float]]

SCHEMA = "kind string, cluster int, n long, mean double, m2 double, batch_id long, attempt string"


def merge_stats(old: Stats, new: Stats) -> Stats:
    """Combine per-cluster (count, mean, M2) of two disjoint sets of rows."""
    out = dict(old)
    for c, (nb, mb, m2b) in new.items():
        if c not in out:
            out[c] = (nb, mb, m2b)
            continue
        na, ma, m2a = out[c]
        n = na + nb
        delta = mb - ma
        out[c] = (n, ma + delta * nb / n, m2a + m2b + delta * delta * na * nb / n)
    return out


def score_stats(scored: DataFrame) -> Stats:
    """Statistics of the column ``score`` by cluster."""
    n = F.count(F.lit(1))
    rows = scored.groupBy("cluster").agg(n.alias("n"), F.avg("score").alias("mean"), (F.var_pop("score") * n).alias("m2")).collect()
    return {r["cluster"]: (r["n"], r["mean"], r["m2"]) for r in rows}


class CommitLog:
    """Commits under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def latest(self) -> tuple[int, Stats]:
        """Number of the last finished batch (-1 if none) and the statistics up to it."""
        for name in sorted(subfolders(self.spark, self.root), reverse=True):
            if any(f.startswith("part-") for f in subfolders(self.spark, f"{self.root}/{name}")):
                rows = self.spark.read.schema(SCHEMA).parquet(f"{self.root}/{name}").where("kind = 'stat'").collect()
                return int(name.split("-", 1)[0]), {r["cluster"]: (r["n"], r["mean"], r["m2"]) for r in rows}
        return -1, {}

    def commit(self, batch_id: int, attempt: str, stats: Stats) -> None:
        rows = [("stat", c, n, m, m2, None, None) for c, (n, m, m2) in sorted(stats.items())]
        rows.append(("commit", None, None, None, None, batch_id, attempt))
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{self.root}/{batch_id:012d}-{attempt}")

    def rows(self, path: str, schema: str) -> DataFrame:
        """Rows with the columns ``schema`` that finished batches wrote under ``path``."""
        if self.latest()[0] < 0 or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        done = self.spark.read.schema(SCHEMA).option("recursiveFileLookup", True).parquet(self.root).where("kind = 'commit'")
        written = self.spark.read.schema(f"{schema}, batch_id long, attempt string").parquet(path)
        # one row for each batch
        return written.join(F.broadcast(done.select("batch_id", "attempt")), ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex  # never all digits, so it reads back as text


def attempt_folder(path: str, batch_id: int, attempt: str) -> str:
    return f"{path}/batch_id={batch_id}/attempt={attempt}"
