"""Price jobs: current bars, their sanity checks, and the daily table the models read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.times import utc_day
from moodtide.operators import bars as B
from moodtide.operators import posts as P
from moodtide.operators.sentiment import score_tokens
from moodtide.session import scratch_dir
from moodtide.sources.tables import read_table


def price_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current bar per symbol and trading day; later corrections replace earlier rows."""
    return B.current_bars(read_table(spark, tables_dir, "price_history"))


def validate_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars a model cannot use or that break price sanity, with the first reason."""
    return B.bar_quarantine(price_history_upsert(spark, tables_dir))


def write_bar_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Persist the current bars that fail a check with their reason, replacing earlier output."""
    validate_price_bars(spark, tables_dir).write.mode("overwrite").parquet(out_dir)


def publish_load(load: DataFrame, out_dir: str, earlier_dir: str | None = None) -> None:
    """Write the published bars and the quarantine after ``load`` to ``out_dir``.

    ``earlier_dir`` is the output of the load before.  It stays as it is, so a job that fails can be
    run again.  A bad correction is quarantined and never replaces an earlier good bar.
    """
    good, bad = B.split_load(load)
    earlier = None
    if earlier_dir is not None:
        earlier = load.sparkSession.read.parquet(f"{earlier_dir}/bars")
        bad = load.sparkSession.read.parquet(f"{earlier_dir}/quarantine").unionByName(bad).distinct()
    B.merge_bars(earlier, good).write.parquet(f"{out_dir}/bars")
    bad.write.parquet(f"{out_dir}/quarantine")


def publish_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest good bar per symbol and trading day; failing rows go to a quarantine table."""
    out = scratch_dir(spark, "published-bars")
    publish_load(read_table(spark, tables_dir, "price_history"), out)
    return spark.read.parquet(f"{out}/bars")


def open_close_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the naive 'close = open' predictor per symbol, plus an all-symbol row (symbol null)."""
    bars = price_history_upsert(spark, tables_dir).where(F.col("open").isNotNull() & F.col("close").isNotNull())
    sq = (F.col("open") - F.col("close")) ** 2
    return (bars.rollup("symbol").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(sq)).alias("rmse"))
            .select("symbol", F.col("n").cast("bigint").alias("n"), "rmse"))


def matching_posts(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """Valid lines in English naming their company's keyword, the first line per exact (symbol, tweet).

    The filters run before the de-duplication so its shuffle carries only matching lines.
    """
    return P.first_per_text(P.search_keyword(P.valid_posts(raw), tickers), ["line_id", "created_at"])


def matching_post_sentiment(raw: DataFrame, tickers: DataFrame, stop_words: DataFrame,
                            lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Total polarity and count of the day's matching posts per symbol and UTC day."""
    scored = score_tokens(P.clean_tokens(matching_posts(raw, tickers), stop_words, lemmas), lexicon)
    return (scored.groupBy("symbol", utc_day("created_at").alias("day"))
            .agg(F.sum("polarity").alias("sentiment_score"), F.count(F.lit(1)).alias("n_posts")))


def daily_sentiment_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current bar with the total polarity and number of that day's matching posts."""
    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    daily = matching_post_sentiment(t("raw_posts"), t("tickers"), t("stop_words"), t("verb_lemmas"),
                                    t("sentiment_lexicon"))
    bars = B.current_bars(t("price_history"))
    return B.with_daily_sentiment(bars, daily).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "sentiment_score", "n_posts")


def write_daily_sentiment_prices(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Persist the daily table the model jobs read, replacing earlier output."""
    daily_sentiment_prices(spark, tables_dir).write.mode("overwrite").parquet(out_dir)
