"""The collector as a job: saved search pages appended to the post archive, and what is left to collect.

Collected lines are kept beside the archive's earlier ones.  They name the page they came from, so
the archive itself tells which pages it holds: a job that was stopped, or is run again, appends only
the pages that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.times import parse_post_time
from moodtide.operators import pages as G
from moodtide.operators import posts as P
from moodtide.session import scratch_dir
from moodtide.sources.tables import read_table

COLLECTED_SCHEMA = ("run_id long, page_no int, item_no int, symbol string, period_id int, post_id string, "
                    "author_id string, created_at string, tweet string, ingested_at timestamp")
COLLECTED_COLUMNS = [field.split()[0] for field in COLLECTED_SCHEMA.split(", ")]


def append_pages(pages: DataFrame, collected_dir: str) -> None:
    """Append the posts of all kept pages that ``collected_dir`` doesn't hold yet."""
    spark = pages.sparkSession
    lines = (G.kept_posts(pages)
             .withColumnsRenamed({"text": "tweet", "fetched_at": "ingested_at"}).select(*COLLECTED_COLUMNS))
    spark.createDataFrame([], COLLECTED_SCHEMA).write.mode("append").parquet(collected_dir)
    held = spark.read.schema(COLLECTED_SCHEMA).parquet(collected_dir).select(*G.PAGE_KEY).distinct()
    lines.join(held, list(G.PAGE_KEY), "left_anti").write.mode("append").parquet(collected_dir)


def distinct_posts(archive: DataFrame, collected: DataFrame) -> DataFrame:
    """One row per post id of all valid lines: its first line's values, its lines and the collected ones.

    Collected lines come after all lines of ``archive``, by run, page and place on the page.
    """
    values = ["symbol", "author_id", "created_at", "tweet"]
    place = ["is_collected", "line_id", *G.PAGE_KEY, "item_no"]
    lines = (archive.select("line_id", "post_id", *values).withColumn("is_collected", F.lit(False))
             .unionByName(collected.select(*G.PAGE_KEY, "item_no", "post_id", *values)
                          .withColumn("is_collected", F.lit(True)), allowMissingColumns=True))
    first = F.min(F.struct(*place, *values)).alias("first")
    return (P.valid_posts(lines).where("post_id IS NOT NULL").groupBy("post_id")
            .agg(first, F.count(F.lit(1)).alias("n_lines"), F.count_if("is_collected").alias("n_collected"))
            .select("post_id", *[f"first.{c}" for c in values], "n_lines", "n_collected"))


def collect_into(archive: DataFrame, pages: DataFrame, out_dir: str) -> None:
    """Append new pages under ``out_dir`` and bring the counts and the table of posts there up to date."""
    append_pages(pages, f"{out_dir}/collected")
    collected = pages.sparkSession.read.schema(COLLECTED_SCHEMA).parquet(f"{out_dir}/collected")
    G.ingest_counts(collected).write.mode("overwrite").parquet(f"{out_dir}/counts")
    distinct_posts(archive, collected).write.mode("overwrite").parquet(f"{out_dir}/posts")


def append_collected_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts of the archive after the posts of all saved pages were appended to it."""
    out = scratch_dir(spark, "collector")
    collect_into(read_table(spark, tables_dir, "raw_posts"), read_table(spark, tables_dir, "search_pages"), out)
    return spark.read.parquet(f"{out}/posts")


def finished_searches(pages: DataFrame, cap: int = G.POST_CAP) -> DataFrame:
    """(symbol, period_id) with a run that came to its last page before the cap stopped it."""
    narrow = pages.drop("data")
    last = (narrow.where("http_status = 200 AND meta IS NOT NULL AND meta.next_token IS NULL")
            .groupBy("symbol", "period_id", "run_id").agg(F.min("page_no").alias("last_page")))
    kept = G.kept_pages(narrow, cap, require_ok_status=True).select("run_id", "page_no", "result_count")
    earlier = F.sum(F.when(F.col("page_no") < F.col("last_page"), F.col("result_count")))
    return (last.join(kept, "run_id", "left").groupBy("symbol", "period_id", "run_id")
            .agg(F.coalesce(earlier, F.lit(0)).alias("earlier")).where(F.col("earlier") < cap)
            .select("symbol", "period_id").distinct())


def collection_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts collected for every company and search period, and whether the search reached its end.

    The result has a row for each pair of the two small tables, so they are paired in full.
    """
    pages = read_table(spark, tables_dir, "search_pages")
    pairs = (read_table(spark, tables_dir, "tickers").select("symbol")
             .crossJoin(read_table(spark, tables_dir, "search_periods").select("period_id")))
    posts = G.kept_posts(pages)
    # Each post once per pair first, so that a hot pair's posts are counted in many tasks.
    counts = (posts.groupBy("symbol", "period_id", "post_id")
              .agg(F.count(F.lit(1)).alias("n"), F.min(parse_post_time("created_at")).alias("oldest"))
              .groupBy("symbol", "period_id")
              .agg(F.sum("n").alias("n_posts"), F.count("post_id").alias("n_distinct"), F.min("oldest").alias("oldest_post")))
    ended = finished_searches(pages).withColumn("ended", F.lit(True))
    status = F.when(F.col("ended"), "complete").when(F.col("n_posts") > 0, "partial").otherwise("missing")
    key = ["symbol", "period_id"]
    return (pairs.join(counts, key, "left").join(ended, key, "left")
            .select(*key, F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
                    F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "oldest_post", status.alias("status")))
