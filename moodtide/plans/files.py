"""Round trips through the file formats the jobs exchange: what is written reads back unchanged.

Each job writes into a fresh folder under the session's shared checkpoint folder and returns the
rows read back, so a comparison with the source table checks the sink and source together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.plans.prices import daily_sentiment_prices
from moodtide.session import scratch_dir
from moodtide.sources import files as IO
from moodtide.sources.tables import read_table


def search_pages_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search pages written as JSON lines and read back under the declared nested schema."""
    path = scratch_dir(spark, "pages-json")
    IO.write_search_pages(read_table(spark, tables_dir, "search_pages"), path)
    return IO.read_search_pages(spark, path)


def raw_posts_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post archive written as CSV with a header and read back with a declared schema."""
    path = scratch_dir(spark, "posts-csv")
    raw = read_table(spark, tables_dir, "raw_posts").select(*[f.name for f in IO.ARCHIVE_SCHEMA.fields])
    IO.write_csv(raw, path)
    return IO.read_archive_csv(spark, path)


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive written as CSV, then read back as raw text lines, header lines included."""
    path = scratch_dir(spark, "posts-lines")
    IO.write_csv(read_table(spark, tables_dir, "raw_posts"), path)
    return IO.read_text_lines(spark, path)


def price_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars written as price CSVs under both sentiment spellings and read back typed.

    Symbols starting with A to M use one spelling, the rest the other.
    """
    base = scratch_dir(spark, "price-csv")
    daily_sentiment_prices(spark, tables_dir).write.parquet(f"{base}/daily")
    daily = spark.read.parquet(f"{base}/daily")
    first = F.substring("symbol", 1, 1)
    early, late = f"{base}/a_to_m", f"{base}/n_to_z"
    IO.write_price_csv(daily.where(first <= "M"), early, "Sentiment_Score")
    IO.write_price_csv(daily.where(first > "M"), late, "SentimentScore")
    return IO.read_price_csv(spark, early).unionByName(IO.read_price_csv(spark, late))
