"""Search-page jobs over a table folder: what the collector fetched and what it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.operators import pages as G
from moodtide.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_pages")


def flatten_page_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post element of every saved page, whatever its status."""
    return G.flatten_posts(_pages(spark, tables_dir)).select(
        "page_id", "run_id", "page_no", "item_no", "post_id", "author_id", "created_at", "text")


def usable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pages that returned posts."""
    return G.usable(_pages(spark, tables_dir)).select(
        "page_id", "run_id", "symbol", "period_id", "page_no",
        F.col("meta.result_count").alias("result_count"), F.col("meta.next_token").alias("next_token"))


def cap_pages_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole pages of each run, in order, until the run has at least 500 posts."""
    return G.kept_pages(_pages(spark, tables_dir).drop("data")).select(
        "run_id", "page_no", "page_id", "result_count", "posts_before")


def running_post_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative collected posts after each kept page, per symbol across periods and runs."""
    return G.running_totals(G.kept_pages(_pages(spark, tables_dir).drop("data")))


def collect_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per collected post: failed, empty and repeated pages skipped, the run cap honoured."""
    return G.collected_posts(_pages(spark, tables_dir))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected post counts per page, per symbol and period, per symbol and overall."""
    return G.ingest_counts(collect_search_results(spark, tables_dir))
