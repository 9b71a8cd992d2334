"""Approximate nearest neighbours with balanced posting lists.

Centroids are fitted on a bounded sample and kept in memory with a graph of
near centroids, which finds a vector's closest ones by walking from neighbour
to neighbour. Every vector is stored in the list of its nearest centroid and,
near a boundary, in a few others. Long lists are stored in parts, so that no
task gets one whole. A query reads the nearest lists until they hold enough
vectors, then those whose centroids are not much farther, and exact distances
decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlierscope.llm.frames import written

LIST_ROWS = 250  # vectors per list, on average, until MAX_LISTS
MAX_LISTS = 8192
SAMPLE_ROWS = 40_000
PART_ROWS = 4000
LINKS = 16  # neighbours of a centroid in the graph
BEAM = 48  # centroids kept while walking it
COPIES, COPY_RATIO = 4, 1.08  # lists that hold a boundary vector, and how much farther they may be
# lists that a query reads once it has enough vectors: at most PROBES or lists**PROBE_POWER, and how much farther they may
# be; vectors without any clusters need this many of 1,000 lists for a recall of about 0.95
PROBES, PROBE_POWER, PROBE_RATIO = 40, 0.7, 1.6


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(-1)[:, None] + (b * b).sum(-1) - 2 * a @ b.T, 0)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """k-means that makes full clusters look farther away, which evens out their sizes."""
    r = np.random.default_rng(seed)
    centres = np.unique(sample, axis=0)
    centres = centres[r.permutation(len(centres))[:lists]]
    weight = np.zeros(len(centres))
    for _ in range(rounds):
        near = np.concatenate([(_squared(part, centres) + weight).argmin(1)
                               for part in np.array_split(sample, max(1, len(sample) // 2000))])
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
        spread = np.mean((sample - centres[near])**2) * sample.shape[1]
        weight = 0.1 * spread * np.log1p(size * len(centres) / len(sample))
    return centres


def link_centroids(centres: np.ndarray) -> np.ndarray:
    """The graph: each centroid's nearest others, and some far ones to cross the space."""
    n = len(centres)
    near = np.concatenate([np.argsort(_squared(part, centres), 1)[:, 1:LINKS + 1]
                           for part in np.array_split(centres, max(1, n // 1000))])
    return np.concatenate([near, np.random.default_rng(5).integers(0, n, (n, 4))], 1)


def walk(vectors: np.ndarray, centres: np.ndarray, graph: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Close centroids of each vector, nearest first, and their distances, by best-first search of the graph."""
    beam = min(beam, len(centres))
    entry = np.linspace(0, len(centres) - 1, beam).astype(np.int64)
    ids = np.tile(entry, (len(vectors), 1))
    distance = np.sqrt(_squared(vectors, centres[entry]))
    rows = np.arange(len(vectors))[:, None]
    order = np.argsort(distance, 1)
    ids, distance = ids[rows, order], distance[rows, order]
    seen = np.zeros((len(vectors), len(centres)), bool)  # walked from
    met = np.zeros_like(seen)
    met[rows, ids] = True
    while True:
        fresh = ~seen[rows, ids]
        live = np.flatnonzero(fresh.any(1))
        if not len(live):
            return ids, distance
        at = ids[live, fresh[live].argmax(1)]
        seen[live, at] = True
        reached = graph[at]
        new = ~met[live[:, None], reached]
        met[live[:, None], reached] = True
        far = np.sqrt(((centres[reached] - vectors[live, None])**2).sum(2))
        far[~new] = np.inf
        # a neighbour may be listed twice: keep one
        every = np.concatenate([ids[live], reached], 1)
        apart = np.concatenate([distance[live], far], 1)
        best = np.argsort(apart, 1, kind="stable")[:, :beam]
        here = np.arange(len(live))[:, None]
        ids[live], distance[live] = every[here, best], apart[here, best]


def _vectors(batch: pa.RecordBatch, column: int) -> np.ndarray:
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def _repeated(ids: np.ndarray) -> np.ndarray:
    """Whether the same id stands earlier in the row."""
    order = np.argsort(ids, 1, kind="stable")
    rows = np.arange(len(ids))[:, None]
    again = np.zeros(ids.shape, bool)
    again[rows, order[:, 1:]] = ids[rows, order[:, 1:]] == ids[rows, order[:, :-1]]
    return again


def _lists_to_store(vectors: np.ndarray, centres: np.ndarray, graph: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, list and place among the nearest of every list that is to hold a vector."""
    ids, distance = walk(vectors, centres, graph)
    chosen = distance <= COPY_RATIO * distance[:, :1]
    chosen[:, COPIES:] = False
    row, place = np.nonzero(chosen & ~_repeated(ids))  # a centroid met twice in one step is listed once
    return row, ids[row, place], place


def lists_to_read(vectors: np.ndarray, centres: np.ndarray, held: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, list and place of every list that a query is to read; ``held`` is the number of vectors that each list has for itself."""
    distance = np.sqrt(_squared(vectors, centres))
    ids = np.argsort(distance, 1, kind="stable")
    distance = np.take_along_axis(distance, ids, 1)
    # one more than k, as the query's own vector may be among them
    enough = (np.cumsum(held[ids], 1) >= min(k + 1, held.sum())).argmax(1)[:, None]
    chosen = distance <= PROBE_RATIO * np.take_along_axis(distance, enough, 1)
    place = np.arange(len(centres))
    chosen &= place < max(PROBES, len(centres)**PROBE_POWER)
    row, place = np.nonzero(chosen | (place <= enough))
    return row, ids[row, place], place


def _assign(shared, choose):
    """Rows (vec_id, vector) to (list, place, vec_id, vector), once for each list that ``choose`` names."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                row, chosen, place = choose(_vectors(batch, 1), *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chosen.astype(np.int32)), pa.array(place.astype(np.int32)),
                     *(c.take(pa.array(row)) for c in batch.columns)], ["list", "place", "vec_id", "vector"])
    return assign


def _nearest(k: int):
    """For one part of a list: the nearest ``k`` of its vectors to each query that reads it."""
    names = ["query_id", "vec_id", "score"]

    def nearest(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[], [], []]
        if queries.num_rows and rows.num_rows:
            ids = rows["vec_id"].to_numpy()
            stored = np.array(rows["vector"].combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
            asked = np.array(queries["vector"].combine_chunks().flatten(), np.float64).reshape(queries.num_rows, -1)
            for query, vector in zip(queries["query_id"].to_pylist(), asked):
                score = np.sqrt(((stored - vector)**2).sum(1))
                score[ids == query] = np.inf
                best = np.lexsort((ids, score))[:k]
                best = best[np.isfinite(score[best])]
                for column, values in zip(out, ([query] * len(best), ids[best], score[best])):
                    column.extend(values)
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], names)
    return nearest


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` without null, zero, empty or non-finite vectors, and of the commonest length."""
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    whole = rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                       & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    length = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("vector") == (length["n"] if length else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` (both ``vec_id, vector``).

    Returns ``query_id, rank, vec_id, score`` with Euclidean distances, ties to
    the smaller vec_id. A query never finds its own vec_id; rows that repeat a
    vec_id count once. Fewer candidates than ``k`` are all returned, and an
    empty table gives no rows. Use ``usable_vectors`` first.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    schema = "list int, place int, vec_id long, vector array<double>"
    share = min(1.0, 1.2 * SAMPLE_ROWS / max(n, 1))
    sample = vectors.sample(share, 11).select("vector").limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.array(sample.flatten(), np.float64).reshape(len(sample), -1)
    centres = fit_centroids(points, max(1, min(n // LIST_ROWS, MAX_LISTS, len(points) // 8)))
    index = spark.sparkContext.broadcast((centres, link_centroids(centres)))
    stored = written(vectors.mapInArrow(_assign(index, _lists_to_store), schema), "postings")
    # each vec_id counts in one list, so that the sum over lists is a number of different ones
    own = stored.where("place = 0").groupBy("vec_id").agg(F.min("list").alias("list")).groupBy("list").count()
    held = np.zeros(len(centres), np.int64)
    for row in own.collect():  # at most MAX_LISTS rows
        held[row["list"]] = row["count"]
    sizes = spark.sparkContext.broadcast((centres, held, k))
    asked = queries.mapInArrow(_assign(sizes, lists_to_read), schema).drop("place").withColumnRenamed("vec_id", "query_id")
    stored = stored.drop("place")
    parts = (stored.groupBy("list").count()  # at most MAX_LISTS rows
             .select("list", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    stored = (stored.join(F.broadcast(parts), "list")
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts"))
    asked = (asked.join(F.broadcast(parts), "list")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
    found = (asked.groupBy("list", "part").cogroup(stored.groupBy("list", "part"))
             .applyInArrow(_nearest(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest of all embeddings to every hundredth one."""
    vectors = usable_vectors(spark.read.parquet(f"{sf_dir.rstrip('/')}/embeddings.parquet"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
