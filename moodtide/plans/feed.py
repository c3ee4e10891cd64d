"""Jobs over the delivered score feed: re-scoring, per-time and per-day totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.text import split_tokens
from moodtide.operators import aggregate as A
from moodtide.operators.deliveries import delivery_report
from moodtide.operators.sentiment import score_tokens
from moodtide.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_feed")


def rescore_feed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Our lexicon polarity and subjectivity beside the upstream score, and their gap."""
    lexicon = read_table(spark, tables_dir, "sentiment_lexicon")
    feed = _feed(spark, tables_dir).select(
        "feed_id", F.col("score").cast("double").alias("score"), split_tokens("token").alias("tokens"))
    scored = score_tokens(feed, lexicon, tokens_col="tokens", row_key="feed_id")
    return scored.select("feed_id", "score", "polarity", "subjectivity",
                         (F.col("polarity") - F.col("score")).alias("gap"))


def sum_score_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total delivered score per exact post time; every row counts, however late."""
    return A.sum_score_by_time(_feed(spark, tables_dir))


def sorted_time_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-time totals in ascending time order with their 1-based position."""
    sums = A.sum_score_by_time(_feed(spark, tables_dir))
    return A.with_position(sums, "created_time").select("position", "created_time", "sum_score")


def feed_daily_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of delivered scores per symbol, with score and row counts."""
    return A.daily_scores(_feed(spark, tables_dir))


def score_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivered score files were damaged, empty or replaced later, to ask the sender again."""
    return delivery_report(read_table(spark, tables_dir, "score_files"))
