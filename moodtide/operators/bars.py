"""Daily price bars: merging vendor loads into current bars, sanity checks, sentiment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_VALUES = ("open", "high", "low", "close", "volume")
BAR_KEY = ("symbol", "trade_date")


def current_bars(loads: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): the row with the latest ``loaded_at``.

    Ties on ``loaded_at`` go to the greatest source, then close, open, high, low and volume, each
    descending with nulls last -- exactly the order ``max`` gives a struct, where a null field
    sorts below any value.  Identical copies collapse.  ``max`` is combined map-side, so the
    reduction happens before the shuffle on (symbol, trade_date).
    """
    latest = F.max(F.struct("loaded_at", "source", "close", "open", "high", "low", "volume")).alias("_cur")
    return (loads.groupBy(*BAR_KEY).agg(latest)
            .select(*BAR_KEY, *[F.col(f"_cur.{c}").alias(c) for c in BAR_VALUES],
                    F.col("_cur.loaded_at").alias("loaded_at"), F.col("_cur.source").alias("source")))


def merge_bars(current: DataFrame | None, load: DataFrame) -> DataFrame:
    """Merge a new load into the current bars; merging the same rows again changes nothing."""
    columns = [*BAR_KEY, *BAR_VALUES, "loaded_at", "source"]
    combined = load.select(*columns) if current is None else current.select(*columns).unionByName(load.select(*columns))
    return current_bars(combined)


def bar_problem() -> F.Column:
    """The first failing sanity check of a bar, or null when it passes."""
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    any_null = F.lit(False)
    for c in BAR_VALUES:
        any_null = any_null | F.col(c).isNull() | F.isnan(c)
    not_positive = F.lit(False)
    for p in prices:
        not_positive = not_positive | (p <= 0)
    not_positive = not_positive | (F.col("volume") < 0)
    outside = ((F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))
               | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")))
    return (F.when(any_null, F.lit("missing_value"))
            .when(not_positive, F.lit("not_positive"))
            .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
            .when(outside, F.lit("outside_range")))


def bar_quarantine(bars: DataFrame) -> DataFrame:
    """Bars that fail a check, with the first failing reason."""
    return (bars.withColumn("reason", bar_problem()).where(F.col("reason").isNotNull())
            .select(*BAR_KEY, "reason"))


def split_load(load: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The load's rows that pass all checks, and each distinct failing row with its first reason."""
    checked = load.withColumn("reason", bar_problem())
    return checked.where("reason IS NULL").drop("reason"), checked.where("reason IS NOT NULL").distinct()


def with_daily_sentiment(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Each bar with its day's ``sentiment_score`` and ``n_posts``; 0.0 and 0 without posts.

    Both sides are at the (symbol, day) grain, so the join is between two aggregates; posts on
    days without a bar are unused.
    """
    d = daily.select("symbol", F.col("day").alias("trade_date"), "sentiment_score", "n_posts")
    return (bars.join(d, list(BAR_KEY), "left")
            .withColumn("sentiment_score", F.coalesce("sentiment_score", F.lit(0.0)))
            .withColumn("n_posts", F.coalesce("n_posts", F.lit(0)).cast("bigint")))
