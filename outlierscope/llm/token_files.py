"""Corpora as token ids in succinct files.

Documents are encoded in ascending id order and stored in shards, one row of a
Parquet file each. A shard holds its ids as a wavelet matrix: one bit-plane per
bit of an id, each plane being the ids' next bit after a stable split by the
bits above it. With ranks sampled every ``BLOCK`` bits, the planes alone give
random access, counts of an id in any range, and the places where it occurs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlierscope.llm.encoding import encoder, shared_vocabulary
from outlierscope.llm.frames import documents, id_and_text
from outlierscope.session import fresh_dir

END_ID = 2
SHARD_IDS = 1 << 20
BLOCK = 512
SHARD_SCHEMA = ("part int, shard int, n_ids long, bits int, planes binary, zeros array<long>, "
                "doc_ids array<long>, lengths array<long>")


@dataclass
class WaveletMatrix:
    """``n`` ids of ``bits`` bits: packed planes, highest bit first, and the zeros in each."""

    n: int
    bits: int
    planes: np.ndarray  # (bits, ceil(n / 8)) bytes
    zeros: list[int]

    @classmethod
    def from_ids(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        row = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = np.zeros((bits, -(-len(ids) // 8)), np.uint8), []
        for level in range(bits):
            bit = (row & row.dtype.type(1 << (bits - 1 - level))) != 0
            planes[level] = np.packbits(bit)
            low = row.take(np.flatnonzero(~bit))
            zeros.append(len(low))
            row = np.concatenate([low, row.take(np.flatnonzero(bit))])
        return cls(len(ids), bits, planes, zeros)

    def ids(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane up."""
        row = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            bit = np.unpackbits(self.planes[level], count=self.n).view(bool)
            above = np.empty_like(row)
            above[np.flatnonzero(~bit)] = row[:self.zeros[level]]
            above[np.flatnonzero(bit)] = row[self.zeros[level]:] | row.dtype.type(1 << (self.bits - 1 - level))
            row = above
        return row.astype(np.uint32)

    def _samples(self) -> np.ndarray:
        """Ones before each block of each plane."""
        if not hasattr(self, "_ones"):
            step = BLOCK // 8
            wide = np.pad(self.planes, ((0, 0), (0, -self.planes.shape[1] % step)))
            ones = np.bitwise_count(wide).reshape(self.bits, -1, step).sum(2, dtype=np.int64)
            self._ones = np.pad(np.cumsum(ones, 1), ((0, 0), (1, 0)))
        return self._ones

    def _rank(self, level: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block = place // BLOCK
        tail = np.unpackbits(self.planes[level, block * BLOCK // 8:-(-place // 8)], count=place - block * BLOCK)
        return int(self._samples()[level, block]) + int(tail.sum())

    def access(self, place: int) -> int:
        value = 0
        for level in range(self.bits):
            ones = self._rank(level, place)
            bit = int(self.planes[level, place // 8]) >> (7 - place % 8) & 1
            value = value << 1 | bit
            place = self.zeros[level] + ones if bit else place - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """The rows of the lowest order that hold ``token`` from the first ``end`` places."""
        if token >> self.bits:
            return 0, 0
        low, high = 0, end
        for level in range(self.bits):
            a, b = self._rank(level, low), self._rank(level, high)
            one = token >> (self.bits - 1 - level) & 1
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` in the first ``end`` places (all, by default)."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """The place of occurrence ``k`` (from 0) of ``token``."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        place = low + k
        for level in reversed(range(self.bits)):
            one = token >> (self.bits - 1 - level) & 1
            place = self._find(level, place - self.zeros[level] if one else place, one)
        return place

    def _find(self, level: int, k: int, one: int) -> int:
        """The place of a plane's bit ``k`` (from 0) that equals ``one``."""
        ones = self._samples()[level]
        before = ones if one else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, k, "right")) - 1
        part = np.unpackbits(self.planes[level, block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(part == one)[k - int(before[block])])


def _write_rows(vocabulary, end_id: int, shard_ids: int):
    def shard_row(part: int, shard: int, docs: list, ids: list) -> pa.RecordBatch:
        matrix = WaveletMatrix.from_ids(np.concatenate(ids))
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
            "n_ids": pa.array([matrix.n], pa.int64()), "bits": pa.array([matrix.bits], pa.int32()),
            "planes": pa.array([matrix.planes.tobytes()], pa.binary()), "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
            "doc_ids": pa.array([docs], pa.list_(pa.int64())),
            "lengths": pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
        })

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held, docs, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc, own in zip(batch.column(0).to_pylist(), encoder(vocabulary).encode(texts)):
                docs.append(doc)
                ids.append(np.append(own, np.uint32(end_id)))
                held += len(ids[-1])
                if held >= shard_ids:
                    yield shard_row(part, shard, docs, ids)
                    shard, held, docs, ids = shard + 1, 0, [], []
        if docs:
            yield shard_row(part, shard, docs, ids)
    return encode


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID,
                      shard_ids: int = SHARD_IDS) -> None:
    """Encode ``doc_id`` and ``text`` of ``docs`` into ``folder``, in ascending doc_id order.

    Each document's ids are followed by ``end_id``. Null and empty texts hold
    that id alone. Null doc_ids come first; rows that repeat a doc_id all stay,
    side by side. Other columns are not stored. A shard closes with the document
    that takes it to ``shard_ids`` ids. An empty table gives no shards.
    """
    spark = docs.sparkSession
    shared = shared_vocabulary(spark, vocabulary)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    (id_and_text(docs).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_write_rows(shared, end_id, shard_ids), SHARD_SCHEMA).write.parquet(folder))


def _matrix(row: dict) -> WaveletMatrix:
    planes = np.frombuffer(row["planes"], np.uint8).reshape(row["bits"], -1)
    return WaveletMatrix(row["n_ids"], row["bits"], planes, row["zeros"])


def _each_shard(read, schema: str):
    """Apply ``read`` (shard row to record batch) to one shard at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield read(batch.slice(i, 1).to_pylist()[0])
    return lambda shards: shards.mapInArrow(run, schema)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its ids as packed little-endian 32-bit integers, and its place in the shard."""
    def read(row: dict) -> pa.RecordBatch:
        ids, ends = _matrix(row).ids().astype("<u4"), np.cumsum(row["lengths"])
        starts = ends - row["lengths"]
        return pa.RecordBatch.from_pydict({
            "part": pa.array([row["part"]] * len(ends), pa.int32()), "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts),
            "n_tokens": pa.array(row["lengths"], pa.int64()),
            "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
        })
    return _each_shard(read, "part int, shard int, doc_id long, start long, n_tokens long, ids binary, "
                             "ids_crc32 long")(spark.read.parquet(folder))


def count_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Occurrences of one id per shard, by rank alone."""
    def read(row: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "part": pa.array([row["part"]], pa.int32()), "shard": pa.array([row["shard"]], pa.int32()),
            "n": pa.array([_matrix(row).count(token)], pa.int64())})
    return _each_shard(read, "part int, shard int, n long")(spark.read.parquet(folder))


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids before each shard: prefix sums over parts, then over the shards of a part."""
    sizes = spark.read.parquet(folder).select("part", "shard", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    return (sizes.withColumn("inside", inside).join(before, "part")
            .select("part", "shard", (F.col("part_start") + F.col("inside")).alias("shard_start")))


def corpus_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(documents(spark, sf_dir), folder)
    docs = read_documents(spark, folder).drop("ids")
    return docs.join(shard_starts(spark, folder), ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
