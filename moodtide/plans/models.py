"""Series and linear-model jobs over the daily price-and-sentiment table.

The daily table (``daily_sentiment_prices``) is derived from the tables by Spark in the same plan;
a deployment that has written it once can pass it in through the ``daily`` argument of the
DataFrame-level functions instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.operators import linear as L
from moodtide.operators import series as S
from moodtide.plans.prices import daily_sentiment_prices, price_history_upsert

SCALED_NAMES = {"open": "open_s", "high": "high_s", "low": "low_s", "volume": "volume_s",
                "sentiment_score": "sentiment_s", "close": "close_s"}
LSTM_INPUTS = ("open_s", "high_s", "low_s", "volume_s", "sentiment_s")


def lead_close_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current bar with the close 1, 2 and 3 trading rows later."""
    bars = price_history_upsert(spark, tables_dir)
    return S.lead_labels(bars).select("symbol", "trade_date", "close", "close_next_1", "close_next_2", "close_next_3")


def shift_close_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's features with the close five trading rows later."""
    bars = price_history_upsert(spark, tables_dir)
    return S.shift_target(bars).select("symbol", "trade_date", "open", "high", "low", "volume", "target_close")


def split_series(daily: DataFrame) -> DataFrame:
    """Series rows with ``row_no``, ``n_train`` and ``split``."""
    return S.chrono_split(S.series_rows(daily))


def chrono_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's first 80% of series rows (rounded up) train, the rest test."""
    return split_series(daily_sentiment_prices(spark, tables_dir)).select("symbol", "trade_date", "row_no", "split")


def number_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows numbered from 1 in time order per symbol."""
    split = split_series(daily_sentiment_prices(spark, tables_dir))
    return S.number_test_rows(split).select("symbol", "trade_date", "test_no")


def split_minmax_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min and max of each series column per symbol and split."""
    split = split_series(daily_sentiment_prices(spark, tables_dir))
    return S.minmax_stats(split, ["symbol", "split"])


def scaled_series(daily: DataFrame) -> DataFrame:
    """Split series rows with every feature and close scaled by the training range."""
    return S.scale_by_train(split_series(daily), S.SERIES_FEATURES, SCALED_NAMES)


def scale_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series features and close scaled to 0..1 with each symbol's training range."""
    scaled = scaled_series(daily_sentiment_prices(spark, tables_dir))
    return scaled.select("symbol", "trade_date", "split", "open_s", "high_s", "low_s", "volume_s",
                         "sentiment_s", "close_s")


def feature_series_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled training features by day in long form (the feature plots' table)."""
    train = scale_series_features(spark, tables_dir).where(F.col("split") == "train")
    cols = {"open": "open_s", "high": "high_s", "low": "low_s", "volume": "volume_s", "sentiment": "sentiment_s"}
    renamed = train.select("symbol", "trade_date", *[F.col(v).alias(k) for k, v in cols.items()])
    return renamed.unpivot(["symbol", "trade_date"], list(cols), "feature", "value")


def lookback_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, first and last date of each look-back window per symbol."""
    rows = S.lookback_rows(S.series_rows(daily_sentiment_prices(spark, tables_dir)))
    return rows.groupBy("symbol", "lookback").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """[open, volume, sentiment] per day, or null and ``valid = false`` when a value is missing."""
    daily = daily_sentiment_prices(spark, tables_dir)
    ok = F.col("open").isNotNull() & F.col("volume").isNotNull() & F.col("sentiment_score").isNotNull()
    features = F.array(*[F.col(c).cast("double") for c in L.LINEAR_FEATURES])
    return daily.select("symbol", "trade_date", F.when(ok, features).alias("features"),
                        F.col("close").alias("label"), ok.alias("valid"))


def with_minmax_scaled(rows: DataFrame) -> DataFrame:
    """``<feature>_s`` for open, volume and sentiment over all the symbol's rows; constant gives 0.5."""
    out = rows
    for f in L.LINEAR_FEATURES:
        x = F.col(f).cast("double")
        out = out.withColumn(f"{f}_s", S.scale(x, F.min(x).over(S.whole_symbol()), F.max(x).over(S.whole_symbol()), "half"))
    return out


def minmax_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, volume and sentiment scaled to 0..1 per symbol; close left as the label."""
    rows = with_minmax_scaled(S.model_rows(daily_sentiment_prices(spark, tables_dir)))
    return rows.select("symbol", "trade_date", F.array(*[f"{f}_s" for f in L.LINEAR_FEATURES]).alias("scaled"),
                       F.col("close").alias("label"))


def random_split_rows(spark: SparkSession, tables_dir: str, seed: int = L.SEED) -> DataFrame:
    """Seeded 80/20 split of model rows, a function of seed, symbol and trade date only."""
    rows = S.model_rows(daily_sentiment_prices(spark, tables_dir))
    return rows.select("symbol", "trade_date", L.random_split(rows, ["symbol", "trade_date"], seed).alias("split"))


def close_coefficients(daily: DataFrame) -> DataFrame:
    """Least squares of close on same-day open, volume and sentiment per symbol, with intercept.

    Null coefficients when the minimiser is not unique: fewer than 4 rows, or a constant or
    collinear feature.
    """
    rows = S.model_rows(daily)
    fit = L.solve(L.moments(rows, ["symbol"], L.LINEAR_FEATURES, "close"), L.LINEAR_FEATURES, "close")
    unique = (F.col("n") >= len(L.LINEAR_FEATURES) + 1) & (F.col("rank") == len(L.LINEAR_FEATURES))
    names = ["intercept", *[f"coef_{f}" for f in L.LINEAR_FEATURES]]
    return fit.select("symbol", F.col("n").cast("bigint").alias("n_rows"),
                      *[F.when(unique, F.col(c)).alias(c) for c in names]).withColumnRenamed(
        "coef_sentiment_score", "coef_sentiment")


def linear_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear model of close per symbol, fitted to the whole daily table."""
    return close_coefficients(daily_sentiment_prices(spark, tables_dir))


@dataclass
class LinearFit:
    """A fitted per-symbol linear model: its scaling, coefficients, test predictions and report."""

    scaling: DataFrame
    model: DataFrame
    predictions: DataFrame
    report: DataFrame


def fit_linear(rows: DataFrame, label: str = "close", seed: int = L.SEED) -> LinearFit:
    """Scale features per symbol, split at random, fit on train, predict and score test rows."""
    scaled = with_minmax_scaled(rows).withColumn("split", L.random_split(rows, ["symbol", "trade_date"], seed))
    scaling = S.minmax_stats(rows, ["symbol"], L.LINEAR_FEATURES)
    feats = [f"{f}_s" for f in L.LINEAR_FEATURES]
    train = scaled.where(F.col("split") == "train")
    model = L.solve(L.moments(train, ["symbol"], feats, label), feats, label)
    test = scaled.where(F.col("split") == "test")
    predictions = L.predict(test, model, ["symbol"], feats).select("symbol", "trade_date", label, "prediction")
    counts = scaled.groupBy("symbol").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
    report = (counts.where((F.col("n_train") > 0) & (F.col("n_test") > 0))
              .join(L.rmse(predictions, ["symbol"], label), "symbol", "inner")
              .select("symbol", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), "rmse"))
    return LinearFit(scaling, model, predictions, report)


def fit_linear_close_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: n_train, n_test and held-out RMSE of the same-day linear model of close."""
    return fit_linear(S.model_rows(daily_sentiment_prices(spark, tables_dir))).report


def linear_next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: held-out RMSE of predicting the next model row's close from today's features."""
    rows = S.model_rows(daily_sentiment_prices(spark, tables_dir))
    scaled = with_minmax_scaled(rows)
    labelled = (scaled.withColumn("next_close", F.lead("close").over(Window.partitionBy("symbol").orderBy("trade_date")))
                .where(F.col("next_close").isNotNull()))
    labelled = labelled.withColumn("split", L.random_split(labelled, ["symbol", "trade_date"]))
    feats = [f"{f}_s" for f in L.LINEAR_FEATURES]
    model = L.solve(L.moments(labelled.where(F.col("split") == "train"), ["symbol"], feats, "next_close"), feats, "next_close")
    predictions = L.predict(labelled.where(F.col("split") == "test"), model, ["symbol"], feats)
    counts = labelled.groupBy("symbol").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
    return (counts.where((F.col("n_train") > 0) & (F.col("n_test") > 0))
            .join(L.rmse(predictions, ["symbol"], "next_close"), "symbol", "inner")
            .select("symbol", F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), "rmse"))


def write_linear_fit(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Persist the per-symbol scaling, coefficients, test predictions and report."""
    fit = fit_linear(S.model_rows(daily_sentiment_prices(spark, tables_dir)))
    fit.scaling.write.mode("overwrite").parquet(f"{out_dir}/scaling")
    fit.model.write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    fit.predictions.write.mode("overwrite").parquet(f"{out_dir}/test_predictions")
    fit.report.write.mode("overwrite").parquet(f"{out_dir}/report")
