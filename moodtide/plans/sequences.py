"""Sequences of several days as training examples, and the forecasts of a network that remembers them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.operators import linear as L
from moodtide.operators import series as S
from moodtide.operators.sequence_lstm import train_sequences
from moodtide.plans.models import LSTM_INPUTS, scaled_series
from moodtide.plans.prices import daily_sentiment_prices
from moodtide.session import scratch_dir
from moodtide.sources.tables import stored

SEQUENCE_STEPS = (1, 5, 20)
DAYS_AHEAD = 5


def examples_of(scaled: DataFrame, steps: Sequence[int] = SEQUENCE_STEPS, ahead: int = DAYS_AHEAD) -> DataFrame:
    """For each number of steps, every stretch of so many rows of one split with the close ``ahead`` rows after it.

    Sequences end where the split does, so no test row gets into a training example.
    """
    by_split = Window.partitionBy("symbol", "split").orderBy("trade_date")
    recent = F.collect_list(F.array(*LSTM_INPUTS)).over(by_split.rowsBetween(1 - max(steps), 0))
    rows = scaled.select("symbol", "trade_date", "split", recent.alias("recent"), F.lead("trade_date", ahead).over(by_split).alias("target_date"),
                         F.lead("close_s", ahead).over(by_split).alias("label")).where("target_date IS NOT NULL")
    each = rows.withColumn("steps", F.explode(F.array(*map(F.lit, steps)))).where(F.size("recent") >= F.col("steps"))
    return each.select("symbol", F.col("steps").cast("int"), "trade_date", "split", F.slice("recent", -F.col("steps"), F.col("steps")).alias("seq"),
                       "target_date", "label")


def sequence_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples of 1, 5 and 20 days of scaled features with the close five rows later."""
    return examples_of(scaled_series(daily_sentiment_prices(spark, tables_dir)))


class SequenceForecast(NamedTuple):
    """Trained networks with their losses, their forecasts in prices, and the error of these per symbol."""

    networks: DataFrame
    predictions: DataFrame
    errors: DataFrame


def forecast_sequences(daily: DataFrame, steps: int = 20, ahead: int = DAYS_AHEAD) -> SequenceForecast:
    """Train one network per symbol on sequences of ``steps`` days and forecast the close ``ahead`` rows later."""
    scaled = stored(scaled_series(daily), "scaled-series")
    examples = examples_of(scaled, [steps], ahead)
    networks = stored(train_sequences(examples), "sequence-networks")
    train_close = F.when(F.col("split") == "train", F.col("close"))
    ranges = scaled.groupBy("symbol").agg(F.min(train_close).alias("low"), F.max(train_close).alias("high"))
    targets = scaled.select("symbol", F.col("trade_date").alias("target_date"), "close")
    predictions = (networks.select("symbol", F.inline("test")).join(examples.select("symbol", "trade_date", "target_date"), ["symbol", "trade_date"])
                   .join(targets, ["symbol", "target_date"]).join(ranges, "symbol")
                   .select("symbol", "trade_date", "target_date", "close", S.unscale(F.col("prediction_s"), F.col("low"), F.col("high")).alias("prediction")))
    return SequenceForecast(networks.drop("test"), predictions, L.rmse(predictions, ["symbol"]))


def write_sequence_forecast(daily: DataFrame, out_dir: str) -> None:
    """Write the trained ``networks`` (weights and losses by epoch), their ``predictions`` and test ``errors``."""
    for name, rows in forecast_sequences(daily)._asdict().items():
        rows.write.parquet(f"{out_dir}/{name}")


def train_sequence_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes five trading days ahead, forecast by a network per symbol that remembers the last 20 days."""
    out = scratch_dir(spark, "sequence-forecast")
    write_sequence_forecast(daily_sentiment_prices(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/predictions")
