"""Quality rules: statistics of each text, and lines that many documents of one host share.

A line is compared by a hash of its normalised form (lower case, digits as 0, single spaces).  For
each host the distinct texts that hold a line are counted; a line found in more than
``max_documents`` of them is boilerplate.  A document that loses most of its words with its
boilerplate lines is rejected.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Set

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.staging import stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
DIGIT = re.compile("[0-9]")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for k, window in enumerate(windows):
        if times[window] > 1:
            covered += k + 3 - max(k, end)
            end = k + 3
    return covered


def line_key(line: str) -> int | None:
    """Hash of the normalised line; none for a blank one."""
    tokens = line.encode("utf-8", "surrogatepass").lower().split()
    return xxhash.xxh3_64_intdigest(DIGIT.sub("0", b" ".join(tokens).decode("utf-8", "surrogatepass"))) - 2**63 if tokens else None


def repeated_lines(text: str) -> int:
    """Count of lines, blank ones aside, that equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def without_lines(text: str, common: Set[int]) -> str:
    return "\n".join(line for line in text.split("\n") if line_key(line) not in common) if common else text


def listed_lines(texts: DataFrame) -> DataFrame:
    """(host, text_key, line): each distinct line of each distinct text of a host."""

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list({line_key(line) for line in (text.as_py() or "").split("\n")} - {None}) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))], ["host", "text_key", "lines"])

    # Read again for texts with common lines; one pass over the texts is enough.
    listed = stored(texts.select("host", "text_key", "text").mapInArrow(list_lines, "host string, text_key long, lines array<long>"), "text-lines")
    return listed.select("host", "text_key", F.explode("lines").alias("line")).distinct()


def common_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """(host, line) of the lines found in too many texts of their host."""
    found = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > max_documents)
    return stored(found.select("host", "line"), "common-lines")


def measure(batches: Iterator[pa.RecordBatch], common_of: Callable[[pa.Scalar], Set[int]]) -> Iterator[pa.RecordBatch]:
    """Measures of each text, its words in common lines, and the text without those lines."""
    for batch in batches:
        rows: list[list] = [[] for _ in range(len(MEASURES) + 1)]
        cleaned = []
        for value, common in zip(batch.column(1), batch.column(2)):
            text = value.as_py() or ""
            words = text.encode().split()
            clean = without_lines(text, common_of(common))
            row = (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
                   repeated_words(words), len(words) - len(clean.encode().split()) if clean != text else 0)
            for column, item in zip(rows, row):
                column.append(item)
            cleaned.append(clean if value.is_valid else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(column, pa.int64()) for column in rows], pa.array(cleaned, pa.string())],
                                         ["id", *MEASURES, "removed_words", "clean_text"])


def measured_texts(texts: DataFrame, max_documents: int, max_sent_lines: int) -> DataFrame:
    """Measures of all texts; their hosts' common lines are sent to every task, or joined to the texts if there are too many."""
    lines = listed_lines(texts)
    common = common_lines(lines, max_documents)
    schema = f"id long, {', '.join(f'{m} long' for m in MEASURES)}, removed_words long, clean_text string"
    if common.count() > max_sent_lines:
        by_text = lines.join(common, ["host", "line"]).groupBy("host", "text_key").agg(F.collect_list("line").alias("common"))
        joined = texts.join(by_text, ["host", "text_key"], "left").select("id", "text", "common")
        return joined.mapInArrow(lambda batches: measure(batches, lambda keys: set(keys.as_py() or ())), schema)
    by_host = defaultdict(set)
    for row in common.toLocalIterator():
        by_host[row["host"]].add(row["line"])
    sent = texts.sparkSession.sparkContext.broadcast(dict(by_host))
    return texts.select("id", "text", "host").mapInArrow(
        lambda batches: measure(batches, lambda host: sent.value.get(host.as_py(), frozenset())), schema)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  max_documents: int = 100, min_kept_share: float = 0.3, min_words: int = 50,
                  max_repeat_percent: int = 50, max_sent_lines: int = 500_000) -> DataFrame:
    """One row per input row: its measures, ``removed_words`` (in boilerplate lines), verdicts and ``clean_text``.

    ``clean_text`` is the text without its boilerplate lines.  ``base_failed`` marks texts that are
    short or repeat themselves.  ``kept`` is false for those and for depleted texts, of which less
    than ``min_kept_share`` of the words remain.  Copies of one text count once for its lines, so
    that a popular text isn't taken for boilerplate.  Null texts count as empty, null hosts as one
    host of their own.  Up to ``max_sent_lines`` common lines are held by every task, more are joined to
    the texts; the result is the same.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                        F.col(text_col).alias("text"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    depleted = F.col("n_words") - F.col("removed_words") < min_kept_share * F.col("n_words")
    return (measured_texts(texts, max_documents, max_sent_lines)
            .select(F.col("id").alias(id_col), *MEASURES, "removed_words", base_failed.alias("base_failed"),
                    (~base_failed & ~depleted).alias("kept"), "clean_text"))
