"""File sources and sinks: search pages as JSON lines, the post archive and price files as CSV.

Readers always declare a schema for nested or archive data (never inferred), and writers keep
edge spaces, quotes and newlines: CSV fields are quoted as needed with doubled quotes, white space
is not trimmed, and multi-line records are read with ``multiLine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Instants written with microseconds and an explicit offset, so nothing is lost on the way back.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("author_id", T.StringType()), T.StructField("created_at", T.StringType()),
])
META_SCHEMA = T.StructType([
    T.StructField("result_count", T.IntegerType()), T.StructField("next_token", T.StringType()),
    T.StructField("newest_id", T.StringType()), T.StructField("oldest_id", T.StringType()),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()), T.StructField("query", T.StringType()),
    T.StructField("period_id", T.IntegerType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("data", T.ArrayType(POST_SCHEMA)), T.StructField("meta", META_SCHEMA),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("post_id", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("author_id", T.StringType()),
    T.StructField("created_at", T.StringType()), T.StructField("tweet", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

_CSV_OPTIONS = {"header": True, "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False, "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}


def write_search_pages(pages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per page and line; keys whose value is null are left out."""
    (pages.write.mode(mode).option("ignoreNullFields", True)
     .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages under the declared nested schema; absent keys read as null."""
    return spark.read.schema(PAGE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True) -> None:
    """UTF-8 CSV, one header line per file, fields quoted as needed, white space kept."""
    opts = dict(_CSV_OPTIONS, header=header)
    df.write.mode(mode).options(**opts).csv(path)


def append_posts_csv(df: DataFrame, path: str) -> None:
    """Append a batch of archive lines; each new file carries its own header line."""
    write_csv(df, path, mode="append")


# Stand-in the parser gives a quoted empty field, so that it is told apart from a missing one.
_EMPTY_MARK = "\u0000"

#: Options for reading CSV as :func:`write_csv` writes it, in batch or as a stream.
CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "emptyValue": _EMPTY_MARK}


def with_empty_strings(raw: DataFrame) -> DataFrame:
    """Rows read with ``CSV_READ_OPTIONS``: an unquoted empty field is null and a quoted one (``""``) the empty string."""
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in raw.schema.fields])


def read_archive_csv(spark: SparkSession, path: str, schema: T.StructType = ARCHIVE_SCHEMA) -> DataFrame:
    """Archive CSV with a header and a declared schema; records may span several lines."""
    return with_empty_strings(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files, header lines included (a first look at a file)."""
    return spark.read.text(path)


# Price-file columns as the price files spell them, and the sentiment column's two spellings.
PRICE_FILE_COLUMNS = ("Symbol", "Date", "Open", "High", "Low", "Close", "Volume")
SENTIMENT_SPELLINGS = ("Sentiment_Score", "SentimentScore")


def write_price_csv(daily: DataFrame, path: str, sentiment_column: str = "Sentiment_Score") -> None:
    """Daily bars with sentiment as a price CSV under the given sentiment spelling."""
    out = daily.select(F.col("symbol").alias("Symbol"), F.col("trade_date").alias("Date"),
                       F.col("open").alias("Open"), F.col("high").alias("High"), F.col("low").alias("Low"),
                       F.col("close").alias("Close"), F.col("volume").alias("Volume"),
                       F.col("sentiment_score").alias(sentiment_column))
    out.write.mode("overwrite").option("header", True).csv(path)


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """A price CSV with inferred types, either sentiment spelling mapped to ``sentiment_score``."""
    raw = spark.read.option("header", True).option("inferSchema", True).csv(path)
    sentiment = next(c for c in raw.columns if c in SENTIMENT_SPELLINGS)
    return raw.select(
        F.col("Symbol").cast("string").alias("symbol"), F.col("Date").cast("date").alias("trade_date"),
        F.col("Open").cast("double").alias("open"), F.col("High").cast("double").alias("high"),
        F.col("Low").cast("double").alias("low"), F.col("Close").cast("double").alias("close"),
        F.col("Volume").cast("bigint").alias("volume"), F.col(sentiment).cast("double").alias("sentiment_score"))
