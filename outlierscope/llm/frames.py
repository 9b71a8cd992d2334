"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierscope.session import fresh_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Cuts the lineage: later steps read the files, so a lost executor does not
    cost a recomputation, and random or expensive steps run once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key, folds: int):
    """``crc32`` of the key's decimal text modulo ``folds``, as used to hold rows out of a fit."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % folds


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text operators work on; any other input columns are left behind."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
