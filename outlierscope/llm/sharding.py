"""Global shuffle of a corpus into training shards.

Two passes, each bounded in memory. The first scatters records over shards and,
within a shard, over buckets of about ``bucket_bytes`` by seeded hashes of the
key. The second loads one bucket at a time, applies a Fisher-Yates shuffle and
writes it. A record's shard depends on nothing but its key and the number of
shards, and adding a shard moves records into the new shard only (jump
consistent hashing).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierscope.llm.frames import documents, id_and_text
from outlierscope.session import fresh_dir

SHARDS = 16
BUCKET_BYTES = 24 << 20
SEED = 20260
ADDED = ("shard", "bucket", "place")


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key; going from n to n + 1 shards moves keys to shard n only."""
    key = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(key), dtype=np.int64)
    step = np.zeros(len(key), dtype=np.float64)
    live = np.arange(len(key))
    while len(live):
        shard[live] = step[live].astype(np.int64)
        key[live] = key[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((key[live] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        step[live] = np.floor((shard[live] + 1) * (float(1 << 31) / draw))
        live = live[step[live] < shards]
    return shard


def shard_of(key_hash, shards: int):
    """Column form of ``jump_hash`` for a column of 64-bit hashes."""
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32))

    return jump(key_hash)


def _shuffle_bucket(key: str, text: str, seed: int):
    def shuffle(names: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, bucket = (k.as_py() for k in names)
        # a fixed order first: the rows of a bucket arrive in any order
        order = np.array(pc.sort_indices(rows, sort_keys=[(key, "ascending"), (text, "ascending")]))
        np.random.default_rng([seed, shard, bucket]).shuffle(order)  # Fisher-Yates
        return rows.take(pa.array(order)).set_column(
            rows.schema.get_field_index("place"), "place", pa.array(np.arange(len(order), dtype=np.int64)))
    return shuffle


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, key: str = "doc_id", text: str = "text",
                 seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Shuffle ``docs`` and write them to ``folder``, one sub-folder ``shard=N`` per shard.

    Rows keep their columns and get ``bucket`` and ``place``: within a shard,
    the shuffled order is by bucket, then place. Input columns named ``shard``,
    ``bucket`` or ``place`` are replaced. Rows with a null key hash alike and
    so share a shard; null and empty texts are ordinary rows; repeated rows
    are all kept; an empty table writes no rows.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ADDED])
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-size // (bucket_bytes * shards)))
    spread = docs.withColumns({
        "shard": shard_of(F.xxhash64(F.lit(seed), F.col(key)), shards),
        # the whole row decides its bucket, so that a repeated key does not fill one bucket
        "bucket": F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text)), F.lit(buckets)).cast("int"),
        "place": F.lit(0).cast("long"),
    })
    (spread.groupBy("shard", "bucket").applyInArrow(_shuffle_bucket(key, text, seed), spread.schema)
     .sortWithinPartitions("shard", "bucket", "place")
     .write.partitionBy("shard").parquet(folder))


def read_shards(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of ``write_shards``; ``schema`` is that of the documents written."""
    own = [f for f in schema.fields if f.name.lower() not in ADDED]
    added = [T.StructField("bucket", T.IntegerType()), T.StructField("place", T.LongType()),
             T.StructField("shard", T.IntegerType())]
    return spark.read.schema(T.StructType(own + added)).parquet(folder)


def with_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, each row's gapless place in its shard from 0, from bucket sizes alone."""
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    return (rows.join(sizes.select("shard", "bucket", before.alias("before")), ["shard", "bucket"])
            .withColumn("slot", F.col("before") + F.col("place")).drop("before"))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 16 shuffled shards and list where each one went."""
    docs = id_and_text(documents(spark, sf_dir))
    folder = fresh_dir(spark, "shards")
    write_shards(docs, folder)
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = read_shards(spark, folder, docs.schema).select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        "shard", "bucket", "place")
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.xxhash64(F.lit(SEED), F.col("doc_id")), SHARDS + 1).alias("grown_shard"))
