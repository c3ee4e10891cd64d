"""Recurrent-network jobs: sequences, fixed-weight checks, training per symbol and look-back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.operators import lstm as N
from moodtide.operators import series as S
from moodtide.plans.models import LSTM_INPUTS, SCALED_NAMES, scaled_series
from moodtide.plans.prices import daily_sentiment_prices
from moodtide.session import scratch_root

# Training epochs per look-back.
EPOCHS = {"3m": 50, "1y": 30, "2y": 30}

GROUP = ("symbol", "lookback")

# The one look-back of the jobs that train on the last three months.
LAST_QUARTER = S.LOOKBACKS[:1]


def _scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_series(daily_sentiment_prices(spark, tables_dir))


def lstm_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scaled series row as a one-step sequence of five features, with its scaled close."""
    scaled = _scaled(spark, tables_dir)
    return scaled.select("symbol", "trade_date", "split",
                         F.array(F.array(*[F.col(c) for c in LSTM_INPUTS])).alias("seq"),
                         F.col("close_s").alias("label"))


def fixed_weight_predictions(scaled: DataFrame) -> DataFrame:
    """Scaled close predicted for test rows by the network with formula-defined weights."""
    pred = N.prediction_expression([F.col(c) for c in LSTM_INPUTS], N.fixed_weights())
    return scaled.where(F.col("split") == "test").withColumn("prediction_s", pred)


def lstm_fixed_weight_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of the one-step network with weights set by formula."""
    return fixed_weight_predictions(_scaled(spark, tables_dir)).select("symbol", "trade_date", "prediction_s")


def _ranges(scaled: DataFrame) -> DataFrame:
    """Per symbol: close range over train rows and open range over test rows."""
    train_close = F.when(F.col("split") == "train", F.col("close"))
    test_open = F.when(F.col("split") == "test", F.col("open"))
    return scaled.groupBy("symbol").agg(
        F.min(train_close).alias("close_lo"), F.max(train_close).alias("close_hi"),
        F.min(test_open).alias("open_lo"), F.max(test_open).alias("open_hi"))


def unscaled(predictions: DataFrame, scaled: DataFrame, p: str = "prediction_s") -> DataFrame:
    """``price_close`` (training close range) and ``price_open`` (test open range) of predictions."""
    r = _ranges(scaled)
    return (predictions.join(r, "symbol", "inner")
            .withColumn("price_close", S.unscale(F.col(p), F.col("close_lo"), F.col("close_hi")))
            .withColumn("price_open", S.unscale(F.col(p), F.col("open_lo"), F.col("open_hi"))))


def unscale_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-weight predictions mapped back to prices: close range by default, open range literal."""
    scaled = _scaled(spark, tables_dir)
    preds = fixed_weight_predictions(scaled).select("symbol", "trade_date", "prediction_s")
    return unscaled(preds, scaled).select("symbol", "trade_date", "price_close", "price_open")


def scaled_error(predictions: DataFrame, p: str = "prediction_s", y: str = "close_s",
                 pad_columns: int = 5, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Per ``keys``: n_test, true RMSE and the zero-padded variant over ``pad_columns`` extra columns."""
    d2 = (F.col(p) - F.col(y)) ** 2
    padded = (d2 + F.lit(pad_columns) * F.col(y) ** 2) / F.lit(pad_columns + 1)
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(d2)).alias("rmse"), F.sqrt(F.avg(padded)).alias("rmse_padded"))


def scaled_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of the fixed-weight scaled predictions per symbol, true and zero-padded."""
    return scaled_error(fixed_weight_predictions(_scaled(spark, tables_dir)))


def attach_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series row with its close, and the unscaled prediction on test rows only."""
    scaled = _scaled(spark, tables_dir)
    preds = unscaled(fixed_weight_predictions(scaled).select("symbol", "trade_date", "prediction_s"), scaled)
    return (scaled.select("symbol", "trade_date", "split", "close")
            .join(preds.select("symbol", "trade_date", F.col("price_close").alias("prediction")),
                  ["symbol", "trade_date"], "left"))


def lookback_series(daily: DataFrame, lookbacks=S.LOOKBACKS) -> DataFrame:
    """Series rows per (symbol, look-back), split and scaled within each look-back window.

    Look-backs count from the symbol's last bar, even if that one is incomplete and no series row.
    """
    rows = S.series_rows(S.lookback_rows(daily, lookbacks))
    split = S.chrono_split(rows, keys=GROUP)
    return S.scale_by_train(split, S.SERIES_FEATURES, SCALED_NAMES, keys=GROUP)


def _epochs_column(epochs: dict[str, int]) -> Column:
    expr = None
    for name, n in epochs.items():
        expr = F.when(F.col("lookback") == name, F.lit(n)) if expr is None else expr.when(F.col("lookback") == name, F.lit(n))
    return expr


@dataclass
class Forecasts:
    """Trained networks per (symbol, look-back) and what they produce."""

    trained: DataFrame
    predictions: DataFrame


def train_forecasts(daily: DataFrame, lookbacks=S.LOOKBACKS, epochs: dict[str, int] | None = None,
                    seed: int = N.SEED) -> Forecasts:
    """Train a network per (symbol, look-back) and unscale its test predictions to prices.

    The daily and the trained table are checkpointed into the session's checkpoint folder, so posts
    are scored and networks trained once, and a lost executor does not repeat that.
    """
    scratch_root(daily.sparkSession)
    daily = daily.checkpoint(eager=True)
    series = lookback_series(daily, lookbacks)
    trained = N.train_series(series, GROUP, LSTM_INPUTS, "close_s", _epochs_column(epochs or EPOCHS), seed)
    trained = trained.checkpoint(eager=True)
    preds = trained.select(*GROUP, F.explode("test").alias("t")).select(*GROUP, "t.trade_date", "t.prediction_s")
    train_close = F.when(F.col("split") == "train", F.col("close"))
    w = Window.partitionBy(*GROUP)
    ranged = series.select(*GROUP, "trade_date", "close", "close_s",
                           F.min(train_close).over(w).alias("lo"), F.max(train_close).over(w).alias("hi"))
    priced = (ranged.join(preds, [*GROUP, "trade_date"], "inner")
              .withColumn("prediction", S.unscale(F.col("prediction_s"), F.col("lo"), F.col("hi"))))
    return Forecasts(trained, priced)


def train_lstm_close_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, a network trained on the last three months; closes predicted for its final fifth."""
    fc = train_forecasts(daily_sentiment_prices(spark, tables_dir), LAST_QUARTER)
    return fc.predictions.select("symbol", "trade_date", "close", "prediction")


def lstm_scaled_test_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error, in scaled units, of each symbol's network trained on the last three months."""
    fc = train_forecasts(daily_sentiment_prices(spark, tables_dir), LAST_QUARTER)
    errors = scaled_error(fc.predictions).select("symbol", "rmse")
    return fc.trained.select("symbol", "n_train", "n_test").join(errors, "symbol")


def compare_lstm_lookbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out price RMSE of the network per symbol for look-backs of 3 months, 1 and 2 years."""
    fc = train_forecasts(daily_sentiment_prices(spark, tables_dir))
    err = F.col("prediction") - F.col("close")
    scores = fc.predictions.groupBy(*GROUP).agg(F.sqrt(F.avg(err * err)).alias("rmse"))
    return (fc.trained.where(F.col("n_test") > 0).select(*GROUP, "n_train", "n_test")
            .join(scores, list(GROUP), "inner")
            .select("symbol", "lookback", "n_train", "n_test", "rmse"))


def lstm_trained_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trained network's weights in long form: (symbol, lookback, param, row, col, value)."""
    fc = train_forecasts(daily_sentiment_prices(spark, tables_dir))
    return fc.trained.select(*GROUP, F.explode("params").alias("p")).select(
        *GROUP, "p.param", "p.row", "p.col", "p.value")


def lstm_loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training loss after every epoch of each symbol's three-month network."""
    fc = train_forecasts(daily_sentiment_prices(spark, tables_dir), LAST_QUARTER)
    return fc.trained.select("symbol", F.posexplode("losses").alias("i", "loss")).select(
        "symbol", (F.col("i") + 1).cast("int").alias("epoch"), "loss")


def write_forecasts(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Persist the trained weights, per-epoch losses, test predictions and scaled test error."""
    fc = train_forecasts(daily_sentiment_prices(spark, tables_dir))
    trained = fc.trained
    trained.select(*GROUP, F.explode("params").alias("p")).select(*GROUP, "p.*").write.mode("overwrite").parquet(
        f"{out_dir}/weights")
    trained.select(*GROUP, F.posexplode("losses").alias("epoch", "loss")).write.mode("overwrite").parquet(
        f"{out_dir}/losses")
    fc.predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    scaled_error(fc.predictions, keys=GROUP).write.mode("overwrite").parquet(f"{out_dir}/scaled_error")
