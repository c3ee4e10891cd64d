"""Structured Streaming job that validates, de-duplicates, cleans and scores archive lines on arrival.

One query with one checkpoint has two outputs: the scored posts, and the lines that can't be used with their
reason.  Its state maps each text, by symbol and SHA-256, to the lowest line number seen; an unusable line is
a key of its own.  A later copy of a text never lowers that number, so it never yields a second post.

A micro-batch gives the numbers of the lines that are new or came to be first.  The lines themselves are read
from the archive folder again, which keeps texts out of the state.  Both outputs are written under the
batch's number; a batch that is repeated after a stop replaces its own folders.

Cleaning and scoring use the inline word tables (map literals) where these are small.  They take far longer than
reading, so posts are dealt evenly to tasks first, however few files the lines came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtide.operators import posts as P
from moodtide.operators.sentiment import score_tokens
from moodtide.sources.files import ARCHIVE_SCHEMA

SCORED = "line_id long, symbol string, text_key string, created_at timestamp, tokens array<string>, polarity double, subjectivity double"
UNUSABLE = "line_id long, source_file string, reason string"
POSTS_PER_TASK = 10_000


def read_posts_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """The archive folder as a stream with the declared schema."""
    return spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def first_lines(stream: DataFrame) -> DataFrame:
    """Streaming state: the lowest line number per text of usable lines, and each unusable line's own."""
    lines, usable = P.with_validation(stream), F.col("reason").isNull()
    return lines.groupBy(
        F.when(usable, F.col("symbol")).alias("symbol"),  # null marks unusable lines
        F.when(usable, F.sha2("tweet", 256)).otherwise(F.col("line_id").cast("string")).alias("text_key"),
    ).agg(F.min("line_id").alias("line_id"))


def write_outputs(lines: DataFrame, stop_words: DataFrame, lemmas: DataFrame, lexicon: DataFrame, out_dir: str, batch_id: int, tasks: int) -> None:
    """The scored posts, by ``tasks`` tasks, and the unusable ones among ``lines``, each in the batch's own folder."""
    posts = P.valid_posts(lines.repartition(tasks, "line_id")).withColumn("text_key", F.sha2("tweet", 256))
    scored = score_tokens(P.clean_tokens(posts, stop_words, lemmas), lexicon)
    for name, schema, rows in (("scored", SCORED, scored), ("quarantine", UNUSABLE, P.quarantine(lines))):
        columns = [field.split()[0] for field in schema.split(", ")]
        rows.select(*columns).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")


def run_post_stream(stream: DataFrame, archive_dir: str, stop_words: DataFrame, lemmas: DataFrame, lexicon: DataFrame,
                    out_dir: str, checkpoint: str, name: str = "scored_posts", available_now: bool = True) -> StreamingQuery:
    """Score new posts and set unusable lines aside; ``archive_dir`` is the folder that ``stream`` reads."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbers = batch.select("line_id").persist()
        low, high, count = numbers.agg(F.min("line_id"), F.max("line_id"), F.count(F.lit(1))).first()
        archive = batch.sparkSession.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir)
        lines = archive.where(F.col("line_id").between(low, high)).join(numbers, "line_id", "left_semi")
        write_outputs(lines, stop_words, lemmas, lexicon, out_dir, batch_id, count // POSTS_PER_TASK + 1)
        numbers.unpersist()

    writer = (first_lines(stream).writeStream.queryName(name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_scored_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The scored posts: per text, the row of its earliest line."""
    rows = spark.read.schema(SCORED).parquet(f"{out_dir}/scored")
    first = F.min(F.struct("line_id", "created_at", "tokens", "polarity", "subjectivity")).alias("_f")
    return rows.groupBy("symbol", "text_key").agg(first).select(
        "_f.line_id", "symbol", "_f.created_at", "_f.tokens", "_f.polarity", "_f.subjectivity")


def read_unusable_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that were set aside, with their first failing reason."""
    return spark.read.schema(UNUSABLE).parquet(f"{out_dir}/quarantine")
