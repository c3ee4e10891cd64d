"""Line de-duplication across documents: a line that several documents share stays in one of them.

Lines are exploded and compared by two 64-bit hashes of their key: the line without surrounding white
space and with A-Z in lower case.  Spark counts each key's distinct documents; a key found in enough of
them keeps its lines only in the document with the largest id.  The other lines' positions go back to
their documents, whose text is put together again from what lies between those positions.

A line that a third of all documents share is no burden: counts are combined before each shuffle, and the
join that looks up shared keys is one that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.staging import stored

SPACES = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACES)), CAPITALS, SMALL)


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted positions ``dropped``: the slices between them, in one pass."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def long_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """(id, text_key, position, key): every line whose key has at least ``min_chars`` code points."""
    lines = texts.select("id", "text_key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keyed = lines.select("id", "text_key", "position", line_key(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
    return keyed.select("id", "text_key", "position", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("key"))


def repeated_positions(lines: DataFrame, min_documents: int) -> DataFrame:
    """(id, text_key, dropped): sorted positions of the lines that each text loses."""
    shared = (lines.groupBy("key").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
              .where(F.col("documents") >= min_documents).select("key", "keeper"))
    # As a table of its own it has a known size: Spark sends it to all tasks if it is small, or splits its hot keys.
    lost = lines.join(stored(shared, "shared-lines"), "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("id", "text_key").agg(F.sort_array(F.collect_set("position")).alias("dropped"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                      min_documents: int = 5) -> DataFrame:
    """One row per input row: its id, ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line is dropped if its key has at least ``min_chars`` code points, at least ``min_documents`` documents
    hold it, and another document with a larger id does.  All its copies within the document that keeps it
    stay.  A null or empty text is one empty line.  Rows with the same id count as one document, and each gets
    its own result; rows without an id don't count as documents, but lose shared lines too.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    # Read twice below; one pass over the texts is enough.
    lost = repeated_positions(stored(long_lines(texts, min_chars), "long-lines"), min_documents)
    lost = lost.select(F.col("id").alias("lost_id"), F.col("text_key").alias("lost_key"), "dropped")
    found = texts.join(lost, F.col("id").eqNullSafe(F.col("lost_id")) & (F.col("text_key") == F.col("lost_key")), "left")
    # The one-element array binds the split lines to a name, so that they aren't split anew for each slice.
    kept = F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(without_positions(lines, F.col("dropped")), "\n"))[0]
    return found.select(
        F.col("id").alias(id_col), F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text"))
