"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and works
on all that the step before it kept; ``run`` writes each result and reads it
again, so a step never depends on an earlier one's executors.

Documents with a null or empty text pass the toxicity step and go with the language step, as they
are in no language. Of rows that repeat one document, or its text, one stays. An empty table
gives an empty result. All steps but the last keep the columns of documents as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlierscope.llm.decontamination import without_contaminated
from outlierscope.llm.frames import documents, written
from outlierscope.llm.language import fit_languages, with_known_language
from outlierscope.llm.near_duplicates import one_of_each_group
from outlierscope.llm.packing import packed_sequences
from outlierscope.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones does not find toxic."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labelled ones are in; those without a letter, in others or in none go."""
    return with_known_language(docs, fit_languages(docs, others=True))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
