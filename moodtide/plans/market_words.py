"""Words of posts against the price moves that followed: raw material for a lexicon made from the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.times import utc_day
from moodtide.operators import bars as B
from moodtide.operators import posts as P
from moodtide.operators.series import by_day
from moodtide.plans.prices import matching_posts
from moodtide.sources.tables import read_table


def next_moves(bars: DataFrame) -> DataFrame:
    """For every calendar day, the move from the latest close on or before it to the next one.

    Each bar stands for the days up to the next bar, so posts find theirs by an equal key instead of a search
    in time.  A symbol's days number those between its first and last bar.  Bars whose close isn't above 0 don't count.
    """
    usable = bars.where((F.col("close") > 0) & ~F.isnan("close")).select(
        "symbol", "trade_date", "close", F.lead("trade_date").over(by_day()).alias("next_date"), F.lead("close").over(by_day()).alias("next_close"))
    days = F.explode(F.sequence("trade_date", F.date_sub("next_date", 1)))
    return usable.where("next_date IS NOT NULL").select(
        "symbol", days.alias("day"), (F.col("next_close") / F.col("close") - 1).alias("move"), (F.col("next_close") > F.col("close")).alias("rises"))


def moves_by_word(posts: DataFrame, moves: DataFrame) -> DataFrame:
    """Per distinct token of ``posts``: the posts that hold it, how many came before a rise, and their mean move."""
    words = (posts.select("symbol", utc_day("created_at").alias("day"), F.array_distinct("tokens").alias("tokens"))
             .join(moves, ["symbol", "day"]).select(F.explode("tokens").alias("token"), "move", "rises"))
    return words.groupBy("token").agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("rises").alias("n_rises"), F.avg("move").alias("mean_move"))


def word_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word in posts that name their company, the price move that followed them."""
    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    posts = P.clean_tokens(matching_posts(t("raw_posts"), t("tickers")), t("stop_words"), t("verb_lemmas"))
    return moves_by_word(posts, next_moves(B.current_bars(t("price_history"))))
