"""Totals per post time of delivered score files, where a corrected file replaces the one it corrects.

Two streams, each with its own checkpoint, do the work, so that every batch costs what its own files cost:

* :func:`run_file_changes` remembers, per file name, the newest file and its totals.  A newer file yields
  what it adds and takes back what its predecessor added.  Broken lines of every file are set aside.
* :func:`run_corrected_sums` adds these changes up per post time.

The file sink between them has a log of finished batches, so a repeated batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtide.operators.deliveries import read_lines

FILES = "file_id long, file_name string, delivered_at timestamp, content string"
CHANGES = "micros long, sum_score double, n_scores long, n_lines long, file_id long, broken string"
STATE = "file_id long, totals string"


def read_files_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files whose rows are whole delivered files."""
    return spark.readStream.schema(FILES).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def replacement_function():
    """State update per file name, built here so that Spark ships it to workers by value."""
    import json

    import pandas as pd

    names = ["micros", "sum_score", "n_scores", "n_lines", "file_id", "broken"]

    def update(key, parts, state):
        stored, old = state.get if state.exists else (None, "{}")
        newest, totals = stored, {}
        for part in parts:
            broken = part[part["broken"].notna()]
            if len(broken):
                yield pd.DataFrame([(None, None, None, None, int(file_id), line) for file_id, line in zip(broken["file_id"], broken["broken"])],
                                   columns=names, dtype=object)
            latest = int(part["file_id"].max())
            if newest is None or latest > newest:
                newest, totals = latest, {}
            if newest == stored:
                continue
            good = part[(part["file_id"] == newest) & part["micros"].notna()]
            for micros, *found in good.groupby("micros")["score"].agg(["sum", "count", "size"]).itertuples():
                before = totals.get(micros, (0.0, 0, 0))
                totals[micros] = (before[0] + float(found[0]), before[1] + int(found[1]), before[2] + int(found[2]))
        if newest != stored:
            state.update((newest, json.dumps(totals)))
            changes = [(int(micros), *(sign * value for value in values), None, None)
                       for sign, sums in ((-1, json.loads(old)), (1, totals)) for micros, values in sums.items()]
            yield pd.DataFrame(changes, columns=names, dtype=object)

    return update


def file_changes(files: DataFrame) -> DataFrame:
    """What each file changes in the totals per post time, and every file's broken lines."""
    lines = read_lines(files).select("file_name", "file_id", F.unix_micros("created_time").cast("string").alias("micros"), "score", "broken")
    return lines.groupBy("file_name").applyInPandasWithState(replacement_function(), CHANGES, STATE, "append", "NoTimeout")


def run_file_changes(files: DataFrame, changes_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the changes and the broken lines to a Parquet table, once."""
    writer = (file_changes(files).writeStream.queryName("file_changes").outputMode("append").format("parquet")
              .option("path", changes_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


def run_corrected_sums(spark: SparkSession, changes_dir: str, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add up the changes; the totals that a batch changed land in its own folder, which a repeated batch replaces."""
    changes = spark.readStream.schema(CHANGES).parquet(changes_dir).where("micros IS NOT NULL")
    totals = changes.groupBy("micros").agg(*[F.sum(c).alias(c) for c in ("sum_score", "n_scores", "n_lines")])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (totals.writeStream.queryName("corrected_sums").outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


def read_corrected_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: ``sum_score`` is null where no line of the time has a score; times without lines are gone."""
    rows = spark.read.schema("micros long, sum_score double, n_scores long, n_lines long, batch_id long").parquet(out_dir)
    newest = rows.groupBy("micros").agg(F.max(F.struct("batch_id", "sum_score", "n_scores", "n_lines")).alias("t")).where("t.n_lines > 0")
    return newest.select(F.timestamp_micros("micros").alias("created_time"),
                         F.when(F.col("t.n_scores") > 0, F.col("t.sum_score")).alias("sum_score"), F.col("t.n_lines").alias("n_lines"))


def read_broken_lines(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The quarantine: each broken line with the file that held it."""
    return spark.read.schema(CHANGES).parquet(changes_dir).where("broken IS NOT NULL").select("file_id", F.col("broken").alias("line"))
