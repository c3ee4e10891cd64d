"""Estimates of the day's close from sentiment scores as they arrive, by a model fitted to earlier years.

The state holds the total and number of scores per symbol and day, and rows count however late they come.  Each
batch writes new estimates for the days it changed into its own folder, which a repeated batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtide.functions.times import utc_day

ESTIMATES = "symbol string, trade_date date, sentiment_score double, n_scores long, estimate double, batch_id long"


def expected_without_sentiment(bars: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Per bar what the model says before any score is known, and how much one point of sentiment adds.

    Bars without an open or volume, and symbols without a unique fit, have no row.
    """
    known = bars.where("open IS NOT NULL AND volume IS NOT NULL").join(coefficients.where("intercept IS NOT NULL"), "symbol")
    return known.select("symbol", "trade_date", "coef_sentiment",
                        (F.col("intercept") + F.col("coef_open") * F.col("open") + F.col("coef_volume") * F.col("volume")).alias("base"))


def run_close_estimates(feed: DataFrame, expected: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write estimates for the days with scores; ``expected`` is a stored table of :func:`expected_without_sentiment`."""
    scores = feed.where("score IS NOT NULL").groupBy("symbol", utc_day("created_time").alias("trade_date")).agg(
        F.sum(F.col("score").cast("double")).alias("sentiment_score"), F.count("score").alias("n_scores"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        estimate = F.col("base") + F.col("coef_sentiment") * F.col("sentiment_score")
        (batch.join(expected, ["symbol", "trade_date"])
         .select("symbol", "trade_date", "sentiment_score", "n_scores", estimate.alias("estimate"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    writer = (scores.writeStream.queryName("close_estimates").outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


def read_close_estimates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest estimate of each symbol and day."""
    newest = F.max(F.struct("batch_id", "sentiment_score", "n_scores", "estimate")).alias("e")
    return spark.read.schema(ESTIMATES).parquet(out_dir).groupBy("symbol", "trade_date").agg(newest).select(
        "symbol", "trade_date", "e.sentiment_score", "e.n_scores", "e.estimate")
