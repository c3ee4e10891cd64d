"""The stored daily table of prices and sentiment, kept up to date by what new rows can change.

A refresh takes the archive lines and price rows that came since the last one (or more; known rows change
nothing) and follows their effects:

* a new text counts on its day; a line with a lower number than the stored first line of its text takes that
  line's place, so the text leaves the old line's day and counts on the new one's;
* a price row can replace the current bar of its symbol and day;
* only the days and bars touched that way are put together again, and compared with the stored rows.

The table folder holds four logs that are only ever appended to, and a ledger of finished refreshes.  Rows
whose refresh isn't in the ledger don't count: a refresh that was stopped can simply be run again.  One
refresh may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.times import utc_day
from moodtide.operators import bars as B
from moodtide.operators import posts as P
from moodtide.operators.sentiment import score_tokens
from moodtide.session import scratch_dir
from moodtide.sources.tables import read_table, stored

BAR_FIELDS = "symbol string, trade_date date, open double, high double, low double, close double, volume long"
LOGS = {
    "refreshes": "refresh_id string, refresh_no long",
    "texts": "symbol string, text_key string, line_id long, trade_date date, polarity double, old_date date, old_polarity double",
    "days": "symbol string, trade_date date, sentiment_score double, n_posts long",
    "bars": f"{BAR_FIELDS}, loaded_at timestamp, source string",
    "daily": f"{BAR_FIELDS}, sentiment_score double, n_posts long, change string",
}
DAILY_VALUES = [*B.BAR_VALUES, "sentiment_score", "n_posts"]
TOLERANCE = 1e-9  # sums of the same scores differ that much when added in another order

# Lines and price rows written before this instant make up the stored table that the refresh job starts from.
STORED_UNTIL = "2023-12-01 00:00:00"


class Refresh:
    """Reads the logs as of one refresh, and appends its own rows to them."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark, self.table_dir, self.refresh_id = spark, table_dir, uuid.uuid4().hex
        for name in LOGS:  # so that every log can be read
            fields = [field.split() for field in self.schema(name).split(", ")]
            spark.range(0).select(*[F.lit(None).cast(kind).alias(c) for c, kind in fields]).write.mode("append").parquet(f"{table_dir}/{name}")
        self.number = self.log("refreshes").agg(F.coalesce(F.max("refresh_no") + 1, F.lit(0))).first()[0]

    def schema(self, name: str) -> str:
        return LOGS[name] if name == "refreshes" else f"{LOGS[name]}, refresh_id string"

    def log(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(f"{self.table_dir}/{name}")

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a log and return them as stored."""
        columns = [field.split()[0] for field in LOGS[name].split(", ")]
        rows.select(*columns, F.lit(self.refresh_id).alias("refresh_id")).write.mode("append").parquet(f"{self.table_dir}/{name}")
        return self.log(name).where(F.col("refresh_id") == self.refresh_id).drop("refresh_id")

    def finished(self, name: str) -> DataFrame:
        """The log's rows of all finished refreshes, with their ``refresh_no``."""
        return self.log(name).join(self.log("refreshes"), "refresh_id").drop("refresh_id")

    def latest(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """The newest row per symbol and day of a log, if given only for the symbols and days in ``keys``."""
        rows = self.finished(name)
        if keys is not None:
            rows = rows.join(keys, list(B.BAR_KEY), "left_semi")
        values = [c for c in rows.columns if c not in (*B.BAR_KEY, "refresh_no")]
        newest = F.max(F.struct("refresh_no", *values)).alias("newest")
        return rows.groupBy(*B.BAR_KEY).agg(newest).select(*B.BAR_KEY, *[F.col(f"newest.{c}").alias(c) for c in values])

    def finish(self) -> None:
        """Make all rows of this refresh count."""
        row = [(self.refresh_id, self.number)]
        self.spark.createDataFrame(row, LOGS["refreshes"]).write.mode("append").parquet(f"{self.table_dir}/refreshes")


def changed_texts(refresh: Refresh, lines: DataFrame, tickers: DataFrame, stop_words: DataFrame, lemmas: DataFrame,
                  lexicon: DataFrame) -> DataFrame:
    """Texts that are new or got an earlier first line, scored, with the day and score they had before."""
    matching = P.search_keyword(P.valid_posts(lines), tickers)
    first = P.first_per_text(matching, ["line_id", "created_at"]).select(
        "symbol", F.sha2("tweet", 256).alias("text_key"), "line_id", utc_day("created_at").alias("trade_date"), "tweet")
    first, key = stored(first, "new-texts"), ["symbol", "text_key"]
    known = (refresh.finished("texts").join(first, key, "left_semi").groupBy(*key)
             .agg(F.min(F.struct("line_id", "trade_date", "polarity")).alias("old")))
    earlier = first.join(known, key, "left").where(F.col("old").isNull() | (F.col("line_id") < F.col("old.line_id")))
    scored = score_tokens(P.clean_tokens(earlier, stop_words, lemmas), lexicon)
    return scored.withColumns({"old_date": F.col("old.trade_date"), "old_polarity": F.col("old.polarity")})


def changed_days(refresh: Refresh, texts: DataFrame) -> DataFrame:
    """New totals of the days that texts joined or left."""
    moves = texts.select("symbol", F.explode(F.array(
        F.struct("trade_date", F.col("polarity").alias("score"), F.lit(1).alias("n")),
        F.struct(F.col("old_date").alias("trade_date"), (-F.col("old_polarity")).alias("score"), F.lit(-1).alias("n")))).alias("move"))
    moves = moves.select("symbol", "move.*").where("trade_date IS NOT NULL")
    before = refresh.latest("days", moves.select(*B.BAR_KEY)).select(*B.BAR_KEY, F.col("sentiment_score").alias("score"), F.col("n_posts").alias("n"))
    total = before.unionByName(moves).groupBy(*B.BAR_KEY).agg(F.sum("score").alias("score"), F.sum("n").alias("n_posts"))
    return total.withColumn("sentiment_score", F.when(F.col("n_posts") > 0, F.col("score")).otherwise(0.0))


def differs(column: str) -> Column:
    new, old = F.col(column), F.col(f"old.{column}")
    same = F.abs(new - old) <= TOLERANCE if column == "sentiment_score" else new.eqNullSafe(old)
    return ~same


def changed_rows(new: DataFrame, old: DataFrame, values: list[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks (``change`` is 'new') or holds with other values ('changed')."""
    before = old.select(*B.BAR_KEY, F.struct(*values).alias("old"))
    change = F.when(F.col("old").isNull(), "new").when(F.greatest(*map(differs, values)), "changed")
    return new.join(before, list(B.BAR_KEY), "left").withColumn("change", change).where("change IS NOT NULL").drop("old")


def refresh_daily_table(table_dir: str, lines: DataFrame, price_rows: DataFrame, tickers: DataFrame, stop_words: DataFrame,
                        lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Bring the table in ``table_dir`` up to date after new lines and price rows; returns the changed rows.

    Each has its new values and ``change``: 'new' or 'changed'.  The first refresh builds the table.
    """
    refresh = Refresh(lines.sparkSession, table_dir)
    texts = refresh.append("texts", changed_texts(refresh, lines, tickers, stop_words, lemmas, lexicon))
    days = refresh.append("days", changed_days(refresh, texts))
    old_bars = refresh.latest("bars", price_rows.select(*B.BAR_KEY))
    merged = B.merge_bars(old_bars, price_rows)
    bars = refresh.append("bars", changed_rows(merged, old_bars, [*B.BAR_VALUES, "loaded_at", "source"]))

    touched = days.select(*B.BAR_KEY).union(bars.select(*B.BAR_KEY)).distinct()
    current_bars = bars.unionByName(refresh.latest("bars", touched).join(bars, list(B.BAR_KEY), "left_anti"))
    current_days = days.unionByName(refresh.latest("days", touched).join(days, list(B.BAR_KEY), "left_anti"))
    rows = B.with_daily_sentiment(current_bars, current_days.withColumnRenamed("trade_date", "day"))
    changes = refresh.append("daily", changed_rows(rows, refresh.latest("daily", touched), DAILY_VALUES))
    refresh.finish()
    return changes


def read_daily_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored daily table as of the last finished refresh."""
    return Refresh(spark, table_dir).latest("daily").drop("change")


def refresh_daily_sentiment_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late posts and price corrections changed in a stored daily table, after they were merged into it."""
    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    lines, price_rows, table_dir = t("raw_posts"), t("price_history"), scratch_dir(spark, "daily-table")
    words = [t(name) for name in ("tickers", "stop_words", "verb_lemmas", "sentiment_lexicon")]
    until = F.lit(STORED_UNTIL).cast("timestamp")
    refresh_daily_table(table_dir, lines.where(F.col("ingested_at") < until), price_rows.where(F.col("loaded_at") < until), *words)
    changes = refresh_daily_table(table_dir, lines.where(F.col("ingested_at") >= until), price_rows.where(F.col("loaded_at") >= until), *words)
    return changes.select(*B.BAR_KEY, "change", *DAILY_VALUES)
