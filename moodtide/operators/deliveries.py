"""Delivered score files as text: their lines told apart into scores, broken lines and lines without data.

A file has one row with its whole ``content``.  Lines end with a line feed; one carriage return before it is
ignored.  Empty lines and the header hold no data.  A good line has exactly four fields between commas (quotation
marks mean nothing): a post time, a token, a score that may be empty, and a symbol.  Any other line is broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.times import parse_post_time

HEADER = "CreatedTime,Token,Score,Symbol"
SCORE_FORM = r"\A(-?[0-9]+(\.[0-9]+)?)?\z"


def data_lines(content: Column | str) -> Column:
    """The lines of a file that hold data, good or broken, in order; none for a null or empty file."""
    lines = F.transform(F.split(content, "\n"), lambda line: F.regexp_replace(line, r"\r\z", ""))
    return F.coalesce(F.filter(lines, lambda line: (line != "") & (line != HEADER)), F.array().cast("array<string>"))


def is_good(line: Column) -> Column:
    fields = F.split(line, ",", -1)
    return (F.size(fields) == 4) & parse_post_time(F.get(fields, F.lit(0))).isNotNull() & F.get(fields, F.lit(2)).rlike(SCORE_FORM)


def read_lines(files: DataFrame) -> DataFrame:
    """One row per data line, and one without a line for a file that has none.

    ``created_time`` and ``score`` are those of a good line; ``broken`` holds a broken line's text.
    """
    rows = files.select("file_name", "file_id", F.explode_outer(data_lines("content")).alias("line"))
    rows = rows.withColumn("good", is_good(F.col("line")))
    fields = F.split("line", ",", -1)
    return rows.select("file_name", "file_id",
                       F.when(F.col("good"), parse_post_time(F.get(fields, F.lit(0)))).alias("created_time"),
                       F.when(F.col("good"), F.expr("try_cast(get(split(line, ',', -1), 2) AS double)")).alias("score"),
                       F.when(~F.col("good"), F.col("line")).alias("broken"))


def delivery_report(files: DataFrame) -> DataFrame:
    """Good and broken lines of each file, and whether a later file of the same name replaces it.

    Lines are counted where the file is read; only names and numbers are shuffled, and the newest file of a
    name is a ``max`` that Spark combines before the shuffle.
    """
    newest = files.groupBy("file_name").agg(F.max("file_id").alias("newest"))
    lines = files.select("file_id", "file_name", data_lines("content").alias("lines"))
    counted = lines.select("file_id", "file_name", F.size("lines").cast("long").alias("n_lines"),
                           F.size(F.filter("lines", is_good)).cast("long").alias("n_good"))
    return counted.join(newest, "file_name").select(
        "file_id", "file_name", "n_good", (F.col("n_lines") - F.col("n_good")).alias("n_broken"),
        (F.col("newest") > F.col("file_id")).alias("replaced"))
