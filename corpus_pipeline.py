"""A corpus from raw documents to packed training sequences, as stages that each keep their result.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written and read
back before the next one.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.llm import language_id, near_duplicates, latent_leaks, packing, secret_ledger
from moodtide.session import scratch_dir
from moodtide.sources.tables import read_table


def recognise_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled documents teach."""
    return language_id.keep_recognised(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    return near_duplicates.keep_representatives(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return latent_leaks.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_ledger.mask_secrets(docs, secret_ledger.scan_unseen(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", recognise_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before wrote."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
