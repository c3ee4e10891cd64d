"""Forecasts of the next close from past rows only, and a comparison of the close models on the same days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.operators import linear as L
from moodtide.operators import series as S
from moodtide.plans.prices import daily_sentiment_prices
from moodtide.plans.recurrent import LAST_QUARTER, lookback_series, train_forecasts
from moodtide.session import scratch_dir
from moodtide.sources.tables import stored

LABEL = "next_close"


def running_moments(rows: DataFrame) -> DataFrame:
    """Per symbol and month, the moments of all (features, next close) pairs known before that month.

    A pair is known once the next row is there, so it belongs to the next row's month.  Sums of products
    are taken per month, counted from the symbol's first values to keep them exact, and then added up over the
    earlier months: later rows never change an earlier month's moments.
    """
    columns = [*L.LINEAR_FEATURES, LABEL]
    first = {c: F.first("close" if c == LABEL else c).over(S.by_day()).cast("double") for c in columns}
    pairs = rows.select(
        "symbol", F.trunc("trade_date", "month").alias("month"), *[first[c].alias(f"first__{c}") for c in columns],
        *[(F.lag(c).over(S.by_day()).cast("double") - first[c]).alias(c) for c in L.LINEAR_FEATURES], (F.col("close") - first[LABEL]).alias(LABEL),
        F.lag("trade_date").over(S.by_day()).isNotNull().alias("is_pair"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("is_pair"), value)), F.lit(0.0))

    products = {f"{a}__{b}": F.col(a) * F.col(b) for i, a in enumerate(columns) for b in columns[i:]}
    monthly = pairs.groupBy("symbol", "month").agg(
        F.count_if("is_pair").alias("n"), *[F.first(f"first__{c}").alias(f"first__{c}") for c in columns],
        *[total(F.col(c)).alias(f"sum__{c}") for c in columns], *[total(p).alias(f"sum__{name}") for name, p in products.items()])
    before = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = ["n", *[f"sum__{c}" for c in [*columns, *products]]]
    known = monthly.select("symbol", "month", *[f"first__{c}" for c in columns], *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums])
    mean = {c: F.try_divide(f"sum__{c}", "n") for c in columns}
    covariance = {name: F.try_divide(f"sum__{name}", "n") - mean[name.split("__")[0]] * mean[name.split("__")[1]] for name in products}
    return known.select("symbol", "month", "n", *[(mean[c] + F.col(f"first__{c}")).alias(f"mean__{c}") for c in columns],
                        *[c.alias(f"cov__{name}") for name, c in covariance.items()])


def unique_fit(stats: DataFrame, features: tuple[str, ...], label: str) -> DataFrame:
    """The least-squares fits of the groups whose fit is unique: enough rows, no constant or collinear feature."""
    enough = stats.where(F.col("n") > len(features))
    return L.solve(enough, features, label).where(F.col("rank") == len(features))


def walk_forward(daily: DataFrame) -> DataFrame:
    """Each model row with the next row's close and its forecast by the fit of all earlier months."""
    rows = S.model_rows(daily)
    stats = running_moments(rows)
    fits = stats.select("symbol", "month", F.col("n").alias("n_train")).join(
        unique_fit(stats, L.LINEAR_FEATURES, LABEL).drop("n"), ["symbol", "month"], "left")
    labelled = rows.select("symbol", "trade_date", F.trunc("trade_date", "month").alias("month"), *L.LINEAR_FEATURES,
                           F.lead("close").over(S.by_day()).alias(LABEL))
    forecast = labelled.join(fits.select("symbol", "month", "n_train", "intercept", *[f"coef_{f}" for f in L.LINEAR_FEATURES]), ["symbol", "month"])
    return forecast.select("symbol", "trade_date", LABEL, F.col("n_train").cast("long"), L.fitted_value(L.LINEAR_FEATURES).alias("prediction"))


def write_walk_forward_forecasts(daily: DataFrame, out_dir: str) -> None:
    walk_forward(daily).write.parquet(out_dir)


def walk_forward_close_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every next close forecast from past data only, the newest day's included; one fit per symbol and month."""
    out = scratch_dir(spark, "walk-forward")
    write_walk_forward_forecasts(stored(daily_sentiment_prices(spark, tables_dir), "daily"), out)
    return spark.read.parquet(out)


def is_price(column: str) -> Column:
    return (F.col(column) > 0) & ~F.isnan(column)


def held_growth(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Per symbol, what holding the share only on days with a forecast rise would have made of 1, and holding it always."""
    rows = forecasts.where("prediction IS NOT NULL").join(daily.select("symbol", "trade_date", "close"), ["symbol", "trade_date"])
    held, growth = F.col("prediction") > F.col("close"), F.col("next_close") / F.col("close")
    return rows.where(is_price("close") & is_price("next_close")).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(held).alias("n_held"),
        F.coalesce(F.product(F.when(held, growth)), F.lit(1.0)).alias("growth_held"), F.product(growth).alias("growth_all"))


def backtest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Would the walk-forward forecasts have earned money?"""
    daily = stored(daily_sentiment_prices(spark, tables_dir), "daily")
    return held_growth(walk_forward(daily), daily)


def sentiment_effects(daily: DataFrame, horizons: tuple[int, ...] = (1, 2, 3, 5)) -> DataFrame:
    """Per horizon, how the price move so many rows later goes with a day's sentiment, both less their symbol's mean.

    Each symbol adds its own sums of squares and products, so companies of any price level count alike.
    """
    later = F.array(*[F.struct(F.lit(h).alias("horizon"), (F.lead("close", h).over(S.by_day()) / F.col("close") - 1).alias("move"))
                      for h in horizons]).alias("later")
    rows = daily.where(is_price("close")).select("symbol", F.col("sentiment_score").alias("s"), later).select("symbol", "s", F.inline("later"))
    sums = rows.where("move IS NOT NULL").groupBy("horizon", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("s", "move").alias("sm"), F.var_pop("s").alias("ss"), F.var_pop("move").alias("mm"))
    total = {c: F.sum(F.col("n") * F.col(c)) for c in ("sm", "ss", "mm")}
    effects = sums.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.sum("n").alias("n_rows"), F.try_divide(total["sm"], total["ss"]).alias("effect"),
        F.try_divide(total["sm"], F.sqrt(total["ss"] * total["mm"])).alias("correlation"))
    every = daily.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, horizons))).alias("horizon"))
    return every.join(effects, "horizon", "left").fillna(0, ["n_symbols", "n_rows"])


def sentiment_effect_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does sentiment come before price moves? The effect 1, 2, 3 and 5 trading days later across all companies."""
    return sentiment_effects(daily_sentiment_prices(spark, tables_dir))


def price_errors(rows: DataFrame) -> DataFrame:
    """Per symbol, row counts of the split and test errors of the open as prediction and of two nested linear models.

    Both models are solved from one table of moments: the smaller one uses part of it.
    """
    stats = L.moments(rows.where("split = 'train'"), ["symbol"], L.LINEAR_FEATURES, "close")
    errors = rows.groupBy("symbol").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"),
        F.sqrt(F.avg(F.when(F.col("split") == "test", (F.col("open") - F.col("close")) ** 2))).alias("rmse_open")).where("n_test > 0")
    test = rows.where("split = 'test'")
    for name, features in (("rmse_prices", L.LINEAR_FEATURES[:2]), ("rmse_sentiment", L.LINEAR_FEATURES)):
        predicted = L.predict(test, unique_fit(stats, features, "close"), ["symbol"], features)
        errors = errors.join(L.rmse(predicted, ["symbol"]).withColumnRenamed("rmse", name), "symbol", "left")
    return errors


def compare_close_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the test errors of four models of the close over the last three months.

    The models are the day's open, a linear one of open and volume, the same with sentiment, and the recurrent network.
    """
    daily = stored(daily_sentiment_prices(spark, tables_dir), "daily")
    network = L.rmse(train_forecasts(daily, LAST_QUARTER).predictions, ["symbol"]).withColumnRenamed("rmse", "rmse_network")
    errors = price_errors(lookback_series(daily, LAST_QUARTER)).join(network, "symbol")
    return errors.select("symbol", "n_train", "n_test", "rmse_open", "rmse_prices", "rmse_sentiment", "rmse_network")
