"""Time roll-ups of scores and ordered positions without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sum_score_by_time(df: DataFrame, time_col: str = "created_time", score_col: str = "score") -> DataFrame:
    """Total score per exact time as a double; null when every score of the time is null."""
    return df.groupBy(time_col).agg(F.sum(F.col(score_col).cast("double")).alias("sum_score"))


def daily_scores(df: DataFrame, time_col: str = "created_time", score_col: str = "score") -> DataFrame:
    """Per symbol and UTC day: total score, rows with a score, all rows."""
    score = F.col(score_col).cast("double")
    return (df.groupBy("symbol", F.to_date(time_col).alias("day"))
            .agg(F.sum(score).alias("sentiment_score"), F.count(score).alias("n_scores"),
                 F.count(F.lit(1)).alias("n_rows")))


def with_position(df: DataFrame, time_col: str, name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in ascending order of ``time_col`` (ties broken arbitrarily).

    A global ``row_number()`` would move every row into one task.  Rows are numbered within their UTC
    day instead, and shifted by the number of rows of all earlier days, a table with one row per day.
    """
    days = df.withColumn("_day", F.coalesce(F.to_date(time_col), F.lit("0001-01-01").cast("date")))
    sizes = days.groupBy("_day").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_day", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_day").orderBy(time_col))
    return (days.withColumn("_place", place).join(offsets, "_day")
            .withColumn(name, (F.col("_offset") + F.col("_place")).cast("bigint"))
            .drop("_day", "_place", "_offset"))
