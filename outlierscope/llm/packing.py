"""Packing tokenised documents into as few fixed-length sequences as possible.

Which lengths share a sequence is decided on the length histogram alone, whose
size does not grow with the corpus, as a configuration linear program: choose
how often to use each pattern (a set of lengths that fits) so that every piece
is placed. Multiplicative weights price the lengths by how far they lag behind,
a knapsack dynamic program finds the best-priced pattern, and it is taken a whole
number of times, in small steps where few lengths depend on each other. This is done for each
of a few ways to set the first prices, and the one with the fewest sequences counts. The few pieces
left go to the fullest sequence that still has room for them. Spark then ranks
the pieces of each length and looks up their places.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlierscope.llm.encoding import encoder, shared_vocabulary
from outlierscope.llm.frames import documents, id_and_text, written

CAPACITY = 1024
END_ID = 2
LEARNING_RATE = 0.05
# How much the first prices favour long pieces. With 1, patterns that fill a sequence exactly come first; above 1,
# pieces that are harder to place than their share of a sequence tells. Which is better depends on the lengths.
FAVOURS = (1.0, 1.2)
# With few different lengths, one pattern taken to the end can use up what others need. So the fewer there are, the
# smaller the steps, and prices follow in between; from this many lengths on, a pattern is taken as often as it fits.
MANY_LENGTHS = 200
SMALLEST_STEP = 0.02
RESERVE = 16  # pieces of each length left out of the patterns, so that rare lengths find others to share with
GROUP_ROWS = 100_000


def best_pattern(price: np.ndarray, capacity: int) -> Counter:
    """The lengths, repeats allowed, of the highest total price that fit; price[L] is for length L."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        value = best[room - 1::-1] + price[1:room + 1]  # of using a piece of length 1, 2, ... room
        i = value.argmax()
        best[room], last[room] = value[i], i + 1
    pattern, room = Counter(), capacity
    while room:
        if price[last[room]]:  # else this much room stays free
            pattern[int(last[room])] += 1
        room -= int(last[room])
    return pattern


def solve_packing(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """Patterns and how often to use each, placing exactly ``counts[L]`` pieces of every length L."""
    return min((_solve(counts, capacity, favour) for favour in FAVOURS), key=lambda used: sum(times for _, times in used))


def _solve(counts: np.ndarray, capacity: int, favour: float) -> list[tuple[Counter, int]]:
    total = counts.astype(np.int64)
    left, used = total.copy(), []
    if left[capacity]:
        used.append((Counter({capacity: 1}), int(left[capacity])))
        left[capacity] = 0
    lengths = np.arange(capacity + 1)
    spare = np.maximum(left - RESERVE, 0)
    step = min(1.0, max(SMALLEST_STEP, np.count_nonzero(spare) / MANY_LENGTHS))
    while spare.any():
        price = np.where(spare > 0, (lengths / capacity)**favour * np.exp(LEARNING_RATE * spare / np.maximum(total, 1)), 0)
        pattern = best_pattern(price, capacity)
        times = math.ceil(step * min(int(spare[n]) // k for n, k in pattern.items()))
        for n, k in pattern.items():
            if times:
                spare[n] -= k * times
                left[n] -= k * times
            elif k > spare[n]:
                spare[n] = 0
        if times:
            used.append((pattern, times))
    # best fit, longest first; of a pattern used many times, only as many sequences change as there are pieces
    rooms: dict[int, list[tuple[Counter, int]]] = {}
    for pattern, times in used:
        rooms.setdefault(capacity - sum(n * k for n, k in pattern.items()), []).append((pattern, times))
    for n in range(capacity, 0, -1):
        pieces = int(left[n])
        while pieces:
            room = min((r for r, held in rooms.items() if r >= n and held), default=capacity)
            pattern, times = rooms[room].pop() if rooms.get(room) else (Counter(), 1)
            filled = min(times, pieces)
            if filled < times:
                rooms[room].append((pattern, times - filled))
            rooms.setdefault(room - n, []).append((pattern + Counter({n: 1}), filled))
            pieces -= filled
    return [own for held in rooms.values() for own in held]


def places_of(solution: list[tuple[Counter, int]]) -> dict[int, np.ndarray]:
    """Per length, runs of ranks: first rank, pieces in each sequence, first sequence and offset there."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    first, placed = 0, Counter()
    for pattern, times in solution:
        offset = 0
        for n in sorted(pattern, reverse=True):
            runs.setdefault(n, []).append((placed[n], pattern[n], first, offset))
            placed[n] += pattern[n] * times
            offset += n * pattern[n]
        first += times
    return {n: np.array(r, np.int64).T for n, r in runs.items()}


def find_places(runs: dict[int, np.ndarray], length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these ranks among those of their length."""
    sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    for n in np.unique(length):
        own = length == n
        start, each, first, at = runs[int(n)]
        run = np.searchsorted(start, rank[own], "right") - 1
        inside = rank[own] - start[run]
        sequence[own] = first[run] + inside // each[run]
        offset[own] = at[run] + inside % each[run] * n
    return sequence, offset


def _cut(vocabulary, end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for doc, own in zip(batch.column(0).to_pylist(), encoder(vocabulary).encode(texts)):
                ids = np.append(own, np.uint32(end_id)).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                    piece, start, end = piece + 1, end, end + capacity
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def cut_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                  end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` ids: only longer documents are cut, the odd piece first."""
    shared = shared_vocabulary(docs.sparkSession, vocabulary)
    return id_and_text(docs).mapInArrow(
        _cut(shared, end_id, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    ``pieces`` should be a written table: it is read three times. Repeated rows
    are packed each on their own; no rows give no sequences.
    """
    spark = pieces.sparkSession
    lengths = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for r in lengths:
        counts[r["length"]] = r["count"]
    places = spark.sparkContext.broadcast(places_of(solve_packing(counts, capacity)))
    # ranks within a length: a common length is ranked in groups, and each group's start is added
    groups = max(1, int(counts.max()) // GROUP_ROWS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = keyed.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = keyed.withColumn("place", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1)
    ranked = ranked.join(sizes.select("length", "part", before.alias("before")), ["length", "part"])

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = find_places(places.value, length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (ranked.withColumn("at", find("length", F.col("before") + F.col("place")))
            .select(*pieces.columns, "at.sequence_id", "at.offset"))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Pack the ids of whole ``docs`` (``doc_id``, ``text``) into sequences of at most 1024.

    A null or empty text is its end id alone. Other input columns are ignored.
    """
    return pack(written(cut_documents(docs), "pieces"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_sequences(documents(spark, sf_dir))
