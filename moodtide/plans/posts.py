"""Post jobs over a table folder: validation, cleaning, scoring and daily roll-ups.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a lazy DataFrame; writers that persist a result take an
output folder as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.functions import text as T
from moodtide.functions.lookup import drop_listed, replace_mapped
from moodtide.functions.times import parse_post_time, utc_day
from moodtide.operators import posts as P
from moodtide.operators.sentiment import score_tokens
from moodtide.sources.tables import read_table

RAW_COLUMNS = ("line_id", "post_id", "symbol", "author_id", "created_at", "tweet", "lang",
               "source_file", "ingested_at")

# The collector's time-range parameters used by the range query.
RANGE_START = "2023-01-01 00:00:00"
RANGE_END = "2023-04-01 00:00:00"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def validate_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that cannot be used, with the first failing reason."""
    return P.quarantine(_raw(spark, tables_dir))


def parse_post_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's written post time beside its parsed UTC instant (null when not accepted)."""
    return _raw(spark, tables_dir).select(
        "line_id", F.col("created_at").alias("created_at_text"), parse_post_time("created_at").alias("created_at"))


def null_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every archive column in one pass; ``kept`` marks the columns without nulls."""
    raw = _raw(spark, tables_dir)
    counts = raw.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in raw.columns])
    long = counts.unpivot([], list(raw.columns), "column_name", "null_count")
    return long.select("column_name", F.col("null_count").cast("bigint").alias("null_count"),
                       (F.col("null_count") == 0).alias("kept"))


def drop_null_columns(df: DataFrame) -> DataFrame:
    """The loader's table: every column holding a null dropped, every row kept."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns if counts[c] == 0])


def first_post_per_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exact (symbol, tweet) of valid lines: the first line written and the copy count."""
    valid = P.valid_posts(_raw(spark, tables_dir))
    return P.first_per_text(valid, ["line_id"]).select("line_id", "symbol", "tweet", "n_copies")


def search_posts_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English lines whose text names their company's keyword as a whole word."""
    tickers = read_table(spark, tables_dir, "tickers")
    return P.search_keyword(_raw(spark, tables_dir), tickers).select("line_id", "symbol", "tweet")


def posts_in_time_range(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                        end: str = RANGE_END) -> DataFrame:
    """Lines whose parsed post time lies in ``[start, end)``."""
    parsed = _raw(spark, tables_dir).select("line_id", "symbol", parse_post_time("created_at").alias("created_at"))
    return P.in_time_range(parsed, start, end)


def assign_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines tagged with each collection period containing their post time."""
    valid = P.valid_posts(_raw(spark, tables_dir)).select("line_id", "symbol", "created_at")
    periods = read_table(spark, tables_dir, "search_periods")
    return P.assign_periods(valid, periods).select("line_id", "period_id", "symbol", "created_at")


def strip_post_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text with mentions, links, hashtags and media labels removed."""
    raw = _raw(spark, tables_dir).where(F.col("tweet").isNotNull())
    return raw.select("line_id", T.strip_noise("tweet").alias("stripped"))


def strip_links_char_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal link removal: links deleted, then the characters of '[link]' trimmed off the ends."""
    raw = _raw(spark, tables_dir).where(F.col("tweet").isNotNull())
    return raw.select("line_id", T.strip_links("tweet", trim_chars=True).alias("stripped"))


def normalize_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped text lower-cased, punctuation and space runs collapsed, digits deleted."""
    return strip_post_noise(spark, tables_dir).select("line_id", T.normalize("stripped").alias("normalized"))


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised text split into word tokens of 2 to 15 letters."""
    return normalize_post_text(spark, tables_dir).select("line_id", T.tokenize("normalized").alias("tokens"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists without stop words, order and repeats kept."""
    stop = read_table(spark, tables_dir, "stop_words")
    return drop_listed(tokenize_posts(spark, tables_dir), "line_id", "tokens", stop, "word")


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists with verb forms replaced by their lemmas."""
    lemmas = read_table(spark, tables_dir, "verb_lemmas")
    return replace_mapped(remove_stop_words(spark, tables_dir), "line_id", "tokens", lemmas, "form", "lemma")


def clean_posts(raw: DataFrame, stop_words: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Valid lines, first line per exact (symbol, tweet), reduced to lemmatised tokens."""
    valid = P.valid_posts(raw)
    first = P.first_per_text(valid, ["line_id", "post_id", "author_id", "lang", "created_at"])
    cleaned = P.clean_tokens(first, stop_words, lemmas)
    return cleaned.select("line_id", "post_id", "symbol", "author_id", "lang", "created_at", "tokens")


def clean_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean post per first line of each repeated text, with its tokens."""
    return clean_posts(_raw(spark, tables_dir), read_table(spark, tables_dir, "stop_words"),
                       read_table(spark, tables_dir, "verb_lemmas"))


def clean_token_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean-posts file content: post time and space-joined tokens."""
    return clean_raw_posts(spark, tables_dir).select(
        "line_id", "created_at", T.join_tokens("tokens").alias("tokens_text"))


def scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts with polarity and subjectivity (all columns kept)."""
    lexicon = read_table(spark, tables_dir, "sentiment_lexicon")
    return score_tokens(clean_raw_posts(spark, tables_dir), lexicon)


def score_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean post scored with the sentiment lexicon."""
    return scored_posts(spark, tables_dir).select(
        "line_id", "symbol", "created_at", "tokens", "polarity", "subjectivity")


def daily_sentiment(scored: DataFrame, how: str = "sum") -> DataFrame:
    """Post scores rolled up per symbol and UTC day: the total (``how="sum"``) or the means."""
    grouped = scored.groupBy("symbol", utc_day("created_at").alias("day"))
    if how == "sum":
        return grouped.agg(F.sum("polarity").alias("sentiment_score"), F.count(F.lit(1)).alias("n_posts"))
    if how == "mean":
        return grouped.agg(F.avg("polarity").alias("mean_polarity"),
                           F.avg("subjectivity").alias("mean_subjectivity"),
                           F.count(F.lit(1)).alias("n_posts"))
    raise ValueError(f"unknown roll-up {how!r}")


def daily_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total polarity and post count per symbol and UTC day."""
    return daily_sentiment(score_clean_posts(spark, tables_dir), "sum")


def daily_mean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean polarity and subjectivity per symbol and UTC day."""
    return daily_sentiment(score_clean_posts(spark, tables_dir), "mean")


def first_scored_posts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Preview: the first ``n`` scored posts by (created_at, line_id); only those are cleaned and scored."""
    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    posts = P.first_per_text(P.valid_posts(t("raw_posts")), ["line_id", "created_at"])
    first = posts.orderBy("created_at", "line_id").limit(n)
    top = score_tokens(P.clean_tokens(first, t("stop_words"), t("verb_lemmas")), t("sentiment_lexicon"))
    w = Window.orderBy("created_at", "line_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "line_id", "symbol", "created_at", "polarity")


POST_FIELDS = ("line_id", "symbol", "author_id", "created_at", "tweet", "lang")


def combine_posts(current: DataFrame | None, valid: DataFrame) -> DataFrame:
    """An earlier post table, or None, with usable lines that it doesn't hold yet."""
    parts = valid.select("post_id", F.struct(*POST_FIELDS).alias("_first"),
                         F.lit(1).cast("bigint").alias("n_lines"), F.col("ingested_at").alias("last_ingested_at"))
    if current is not None:
        parts = current.select("post_id", F.struct(*POST_FIELDS).alias("_first"),
                               "n_lines", "last_ingested_at").unionByName(parts)
    return (parts.groupBy("post_id")
            .agg(F.min("_first").alias("_first"), F.sum("n_lines").alias("n_lines"),
                 F.max("last_ingested_at").alias("last_ingested_at"))
            .select("post_id", *[F.col(f"_first.{c}").alias(c) for c in POST_FIELDS],
                    F.col("n_lines").cast("bigint").alias("n_lines"), "last_ingested_at"))


def upsert_posts(current: DataFrame | None, merged_lines: DataFrame | None,
                 lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge archive lines into the post table keyed by post id.

    ``current`` is an earlier post table from this function and ``merged_lines`` its ledger, the
    one-column table of line ids already merged (both None for the first load).  Lines in the
    ledger are skipped, so loading the same lines again changes nothing.  Returns the new post
    table and the new ledger.  Per post, the first line is a ``min(struct)`` and the counts are
    sums: all combined map-side, so a post copied many times never gathers in one task.
    """
    valid = P.valid_posts(lines).where(F.col("post_id").isNotNull())
    if merged_lines is not None:
        valid = valid.join(merged_lines.select("line_id"), "line_id", "left_anti")
    posts = combine_posts(current, valid)
    ledger = valid.select("line_id")
    if merged_lines is not None:
        ledger = merged_lines.select("line_id").unionByName(ledger)
    return posts, ledger


def upsert_posts_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id, from its first valid line, with line count and latest ingest time."""
    return upsert_posts(None, None, _raw(spark, tables_dir))[0]


def write_clean_posts(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Persist the quarantine and the clean posts, replacing earlier output."""
    validate_raw_posts(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean_raw_posts(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/clean_posts")


def write_scored_posts(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Persist the scored posts, replacing earlier output."""
    score_clean_posts(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/scored_posts")


def write_clean_token_text(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The clean-posts CSV: created_at and tokens_text with a header."""
    (clean_token_text(spark, tables_dir).select("created_at", "tokens_text")
     .write.mode("overwrite").option("header", True).option("escape", '"').csv(out_dir))
