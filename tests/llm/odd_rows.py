"""Rows that every text operator must accept: nulls, empty and long texts, repeated rows, clashing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, spans string, row string, blob string"


def frame(spark: SparkSession, texts: dict[int | None, str | None] | list, lang: str | None = "en",
          source: str | None = "host") -> DataFrame:
    """Documents with further columns whose names the operators also use for themselves."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(k, t, lang, source, len(t or ""), 1, "x", "y", "z") for k, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "same row"), (4, "same row"), (5, "word " * 40_000),
       (6, "7" * 50_000), (7, "naïve \U0001f600 text end")]
