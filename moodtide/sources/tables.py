"""Parquet tables of a table folder: ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.session import ensure_utc, scratch_dir

TABLES = (
    "raw_posts", "search_pages", "score_feed", "price_history", "tickers", "search_periods",
    "stop_words", "verb_lemmas", "sentiment_lexicon", "score_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan through Catalyst."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as a table in the shared scratch folder and read back.

    Later steps survive lost executors, don't compute it again, and know its size.
    """
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
