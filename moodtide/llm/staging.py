"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodtide.session import scratch_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as a table and read back: later steps survive lost executors and don't recompute it."""
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, made longer until ``rows`` has no such column; Spark doesn't tell capitals apart in names."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
