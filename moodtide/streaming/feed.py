"""Structured Streaming jobs over the delivered score feed.

The feed arrives as small files in a folder; each job reads it with a declared schema, a bounded
number of files per micro-batch, and keeps its state in a checkpoint folder, so a stopped job
resumes where it left off without counting a row twice.

* :func:`run_sum_scores_by_time` -- running total per exact post time, every row counted however
  late: update mode, each micro-batch's changed totals appended under its batch id.
* :func:`run_load_scores` -- delivered CSV files appended to a table, each once.
* :func:`run_sorted_snapshot` -- complete mode: a new time-ordered snapshot of all totals each batch.
* :func:`run_final_sums` -- append mode under a one-day watermark: each total emitted once, late
  rows dropped, state bounded.
* :func:`run_daily_sentiment` -- per symbol and UTC day, emitted once the watermark passes the day.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from moodtide.functions.times import parse_post_time
from moodtide.operators.aggregate import sum_score_by_time, with_position
from moodtide.sources.files import CSV_READ_OPTIONS, with_empty_strings

FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("created_time", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("score", T.FloatType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

WATERMARK_DELAY = "1 day"
PROCESSING_TRIGGER = "60 seconds"


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """The feed folder as a stream with the declared schema, ``files_per_trigger`` files per batch."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


# Delivered CSV files: the columns under their header line, times as the collector writes them.
SCORE_FILE_SCHEMA = "CreatedTime string, Token string, Score float, Symbol string, FeedId long"


def read_score_files(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A folder of delivered CSV score files as a stream; missing and empty tokens are told apart."""
    raw = spark.readStream.schema(SCORE_FILE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).options(**CSV_READ_OPTIONS).csv(path)
    return with_empty_strings(raw).select(
        F.col("FeedId").alias("feed_id"), parse_post_time("CreatedTime").alias("created_time"), F.col("Symbol").alias("symbol"),
        F.col("Token").alias("token"), F.col("Score").alias("score"))


def run_load_scores(stream: DataFrame, table_dir: str, checkpoint: str, name: str = "load_scores",
                    available_now: bool = True) -> StreamingQuery:
    """Append the rows of each file to a Parquet table, once: the checkpoint knows the files, the table's log the batches."""
    writer = (stream.writeStream.queryName(name).outputMode("append").format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=PROCESSING_TRIGGER)


def run_sum_scores_by_time(stream: DataFrame, out_dir: str, checkpoint: str, name: str = "sum_scores_by_time",
                           available_now: bool = True) -> StreamingQuery:
    """Running total per exact time; each batch's changed totals land in ``out_dir/batch_id=N``.

    Replaying a batch after a failure overwrites its own folder, so output is exactly once.
    """
    totals = sum_score_by_time(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (totals.writeStream.queryName(name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    return _trigger(writer, available_now).start()


def read_latest_totals(spark: SparkSession, out_dir: str, key: str = "created_time") -> DataFrame:
    """The current total per key: each key's row from the latest batch that changed it."""
    changes = spark.read.parquet(out_dir)
    latest = changes.groupBy(key).agg(F.max(F.struct("batch_id", "sum_score")).alias("_l"))
    return latest.select(key, F.col("_l.sum_score").alias("sum_score"))


def run_sorted_snapshot(stream: DataFrame, out_dir: str, checkpoint: str, name: str = "sorted_snapshot",
                        available_now: bool = True) -> StreamingQuery:
    """Complete mode: after each batch all totals in time order become the new snapshot.

    Each snapshot has its own folder and counts once it is whole, so readers never meet half of one.
    """
    totals = sum_score_by_time(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ordered = with_position(batch, "created_time").select("position", "created_time", "sum_score")
        ordered.write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch_id={batch_id}")
        batch.sparkSession.range(batch_id, batch_id + 1).write.mode("append").parquet(f"{out_dir}/finished")

    writer = (totals.writeStream.queryName(name).outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    return _trigger(writer, available_now).start()


def read_sorted_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest whole snapshot."""
    newest = spark.read.parquet(f"{out_dir}/finished").agg(F.max("id")).first()[0]
    return spark.read.parquet(f"{out_dir}/snapshots/batch_id={newest}")


def final_sums(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per exact time under a watermark: late rows dropped, each total final once emitted."""
    return sum_score_by_time(stream.withWatermark("created_time", delay))


def run_final_sums(stream: DataFrame, out_dir: str, checkpoint: str, delay: str = WATERMARK_DELAY,
                   name: str = "final_sums", available_now: bool = True) -> StreamingQuery:
    """Append-mode CSV sink of :func:`final_sums`; the file sink's log makes output exactly once.

    With one stateful operator, the query is started with multi-operator watermark propagation
    off, so a row is late exactly when its time is at or before the watermark in force when its
    micro-batch starts (propagation would judge lateness by the watermark one batch older).
    """
    spark = stream.sparkSession
    writer = (final_sums(stream, delay).writeStream.queryName(name).outputMode("append").format("csv")
              .option("header", True).option("path", out_dir).option("checkpointLocation", checkpoint))
    return _start_single_watermark(spark, _trigger(writer, available_now))


def _start_single_watermark(spark: SparkSession, writer) -> StreamingQuery:
    with _settings(spark, {"spark.sql.streaming.statefulOperator.allowMultiple": "false"} | _state_partitions(spark)):
        return writer.start()


def _state_partitions(spark: SparkSession) -> dict[str, str]:
    """A partition of the state per core at most.

    Every partition is committed to the checkpoint in every micro-batch, however few rows it has, and a
    state that the watermark keeps small gains nothing from more of them.
    """
    key = "spark.sql.shuffle.partitions"
    return {key: str(min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism))}


@contextmanager
def _settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Session settings for a query's start, which keeps its own copy of them."""
    before = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


DAILY_OUT = "symbol string, day date, sentiment_score double, n_scores bigint"
DAILY_STATE = "symbols array<string>, totals array<double>, counts array<bigint>"
SYMBOL_GROUPS = 4


def daily_state_function():
    """State update for a day and a group of symbols, built here so that Spark ships it to workers by value.

    Rows at or before the current watermark are late and dropped.  The state holds the running
    total and count of each symbol; an event-time timeout one millisecond before the day's end fires
    once the watermark reaches the end of the day, and the day is emitted then, exactly once.
    """
    import datetime as dt

    import pandas as pd

    def emitted(day, symbols, totals, counts):
        return pd.DataFrame({"symbol": symbols, "day": day, "sentiment_score": totals, "n_scores": counts})

    def update(key, batches, state):
        day, _ = key
        held = state.get if state.exists else ([], [], [])
        if state.hasTimedOut:
            state.remove()
            yield emitted(day, *held)
            return
        watermark = state.getCurrentWatermarkMs()
        totals, counts = dict(zip(held[0], held[1])), dict(zip(held[0], held[2]))
        for pdf in batches:
            ms = pdf["created_time"].to_numpy("datetime64[ms]").astype("int64")
            fresh = ms > watermark
            for symbol, score in zip(pdf["symbol"].to_numpy()[fresh].tolist(), pdf["score"].to_numpy("float64")[fresh].tolist()):
                total = totals.setdefault(symbol, None)
                counts.setdefault(symbol, 0)
                if score == score:  # a missing score is NaN here
                    totals[symbol] = score if total is None else total + score
                    counts[symbol] += 1
        if not totals:
            return
        found = list(totals), list(totals.values()), list(counts.values())
        end = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        timeout = int(end.timestamp() * 1000) - 1
        if timeout > watermark:
            state.update(found)
            state.setTimeoutTimestamp(timeout)
        else:  # only late rows came, for a day that is over: its timeout would lie in the past
            state.remove()
            yield emitted(day, *found)

    return update


def daily_sentiment_stream(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per symbol and UTC day, total and count of non-null scores, emitted once the day has passed.

    A row is late, and dropped, when its time is at or before the watermark in force when its
    micro-batch starts; a day is emitted once the watermark reaches its end.  Keyed state per day and
    group of symbols in ``applyInPandasWithState`` with event-time timeouts, so state is bounded by
    the days the watermark has not passed yet, and many symbols need few calls.
    """
    keyed = (stream.withWatermark("created_time", delay)
             .select(F.to_date("created_time").alias("day"), F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS)).alias("symbol_group"),
                     "symbol", "created_time", "score"))
    return keyed.groupBy("day", "symbol_group").applyInPandasWithState(
        daily_state_function(), DAILY_OUT, DAILY_STATE, "append", "EventTimeTimeout")


def run_daily_sentiment(stream: DataFrame, table_dir: str, checkpoint: str, delay: str = WATERMARK_DELAY,
                        name: str = "daily_sentiment", available_now: bool = True) -> StreamingQuery:
    """Append emitted days to a Parquet table."""
    writer = (daily_sentiment_stream(stream, delay).writeStream.queryName(name).outputMode("append")
              .format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint))
    with _settings(stream.sparkSession, _state_partitions(stream.sparkSession)):
        return _trigger(writer, available_now).start()
