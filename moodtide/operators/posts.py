"""Archive lines to clean posts: validation, de-duplication, keyword search, time ranges, cleaning.

The post archive is append-only and dirty: header lines from every later run of a file, lines
without symbol or text, unparseable times, re-appended copies and repeated texts.  These operators
turn it into one row per usable post.  All of them are narrow expressions or map-side-combined
aggregations, so one hot symbol or one text copied many times is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions import text as T
from moodtide.functions.lookup import INLINE_MAX_ENTRIES, drop_listed, replace_mapped, sized_broadcast
from moodtide.functions.times import parse_post_time

# The header line that every later run of an archive file begins with.
HEADER_VALUES = {"author_id": "author id", "created_at": "created_at", "tweet": "tweet"}

REASONS = ("header", "no_symbol", "no_text", "bad_time")


def invalid_reason(created_at_parsed: Column | None = None) -> Column:
    """The first failing check of an archive line, or null for a valid line."""
    parsed = parse_post_time("created_at") if created_at_parsed is None else created_at_parsed
    is_header = ((F.col("author_id") == HEADER_VALUES["author_id"])
                 & (F.col("created_at") == HEADER_VALUES["created_at"])
                 & (F.col("tweet") == HEADER_VALUES["tweet"]))
    return (F.when(F.coalesce(is_header, F.lit(False)), F.lit("header"))
            .when(F.col("symbol").isNull(), F.lit("no_symbol"))
            .when(F.col("tweet").isNull(), F.lit("no_text"))
            .when(parsed.isNull(), F.lit("bad_time")))


def with_validation(raw: DataFrame) -> DataFrame:
    """Archive lines with ``created_at_ts`` (parsed) and ``reason`` (null when valid)."""
    parsed = raw.withColumn("created_at_ts", parse_post_time("created_at"))
    return parsed.withColumn("reason", invalid_reason(F.col("created_at_ts")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Invalid lines with their first failing reason: line_id, source_file, reason."""
    return (with_validation(raw).where(F.col("reason").isNotNull())
            .select("line_id", "source_file", "reason"))


def valid_posts(raw: DataFrame) -> DataFrame:
    """Valid lines, ``created_at`` replaced by the parsed UTC instant."""
    return (with_validation(raw).where(F.col("reason").isNull())
            .drop("created_at", "reason").withColumnRenamed("created_at_ts", "created_at"))


def first_per_text(posts: DataFrame, keep: list[str], keys: tuple[str, ...] = ("symbol", "tweet"),
                   order: str = "line_id") -> DataFrame:
    """One row per exact ``keys`` value: the row with the lowest ``order``, plus ``n_copies``.

    ``min(struct(order, ...))`` is combined map-side, so a text repeated across a third of the
    archive collapses to one partial row per task before the shuffle.  Grouping by one struct makes
    Spark deal the rows anew by the whole key after a join on ``symbol``, whose hot keys it can then split.
    """
    payload = [c for c in keep if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in payload])).alias("_first")
    grouped = posts.groupBy(F.struct(*keys).alias("_key")).agg(first, F.count(F.lit(1)).alias("n_copies"))
    return grouped.select(F.col(f"_first.{order}").alias(order), *[F.col(f"_key.{k}").alias(k) for k in keys],
                          *[F.col(f"_first.{c}").alias(c) for c in payload], "n_copies")


def case_folded(text: str) -> Column:
    """``text`` in the form in which a case-insensitive pattern compares it: equal for all that it matches."""
    return F.translate(F.lower(F.translate(F.upper(text), "\u0130", "I")), "\u03c2", "\u03c3")


def search_keyword(posts: DataFrame, tickers: DataFrame, lang: str = "en") -> DataFrame:
    """Lines in ``lang`` whose tweet names their symbol's keyword as a whole word, in any case.

    Whole word: not preceded or followed by a letter, digit or '_'.  The keyword is quoted, so it
    is matched literally.  ``tickers`` is a dimension table; Spark broadcasts it when its measured
    size is small and shuffles otherwise.
    """
    keywords = tickers.select("symbol", F.col("keyword").alias("_keyword"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{Nd}_])\Q"), F.col("_keyword"), F.lit(r"\E(?![\p{L}\p{Nd}_])"))
    joined = posts.where(F.col("lang") == lang).join(keywords, "symbol", "inner")
    # A cheap containment test first, so the per-row pattern is compiled only for candidates.
    candidates = joined.where(F.contains(case_folded("tweet"), case_folded("_keyword")))
    matched = candidates.withColumn("_pattern", pattern).where(F.expr("tweet RLIKE _pattern"))
    return matched.drop("_pattern", "_keyword")


def in_time_range(posts: DataFrame, start: str, end: str, time_col: str = "created_at") -> DataFrame:
    """Rows with ``start <= time < end`` (a half-open range, bounds as UTC timestamp literals)."""
    t = F.col(time_col)
    return posts.where((t >= F.to_timestamp(F.lit(start))) & (t < F.to_timestamp(F.lit(end))))


def assign_periods(posts: DataFrame, periods: DataFrame, time_col: str = "created_at",
                   max_period_days: int = 4000) -> DataFrame:
    """Pair each row with every period whose ``[start_time, end_time)`` contains its time.

    A range join done as an equi-join: each period is expanded to the UTC days it touches (a
    small table, size-checked before it is broadcast), each row is keyed by its UTC day, and the
    exact bounds are checked after the equi-join.  Rows outside every period get no row.
    """
    days = (periods
            .withColumn("_day", F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))))
            .select("period_id", "start_time", "end_time", "_day"))
    days = sized_broadcast(days, max_period_days * 64)
    keyed = posts.withColumn("_day", F.to_date(time_col))
    t = F.col(time_col)
    return (keyed.join(days, "_day", "inner")
            .where((t >= F.col("start_time")) & (t < F.col("end_time")))
            .drop("_day", "start_time", "end_time"))


def clean_tokens(posts: DataFrame, stop_words: DataFrame, lemmas: DataFrame, text_col: str = "tweet",
                 row_key: str = "line_id", trim_chars: bool = False,
                 inline_limit: int = INLINE_MAX_ENTRIES) -> DataFrame:
    """Add ``tokens``: the text cleaned, tokenised, without stop words, verbs lemmatised."""
    tokenized = posts.withColumn("tokens", T.clean_text_steps(text_col, trim_chars))
    no_stop = drop_listed(tokenized, row_key, "tokens", stop_words, "word", inline_limit)
    return replace_mapped(no_stop, row_key, "tokens", lemmas, "form", "lemma", inline_limit)
