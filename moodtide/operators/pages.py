"""Saved search-response pages: flattening, usable pages, the per-run cap and ingest counts.

A paging run fetches up to a dozen pages for one symbol and period.  Failed pages (HTTP 429) have
no ``meta``; empty pages a ``result_count`` of 0; some pages were fetched twice.  Every window here
is partitioned by a run, or by a (symbol, period), so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.times import parse_post_time

POST_CAP = 500

PAGE_KEY = ("run_id", "page_no")


def flatten_posts(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` with its 1-based ``item_no``; null or empty data gives none."""
    return pages.select("*", F.posexplode("data").alias("_pos", "_post")).select(
        *[c for c in pages.columns if c not in ("data", "meta")],
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        F.col("_post.id").alias("post_id"), F.col("_post.author_id").alias("author_id"),
        F.col("_post.created_at").alias("created_at"), F.col("_post.text").alias("text"))


def usable(pages: DataFrame, require_ok_status: bool = False) -> DataFrame:
    """Pages whose ``meta.result_count`` is non-null and positive (optionally also HTTP 200)."""
    cond = F.coalesce(F.col("meta.result_count") > 0, F.lit(False))
    if require_ok_status:
        cond = cond & (F.col("http_status") == 200)
    return pages.where(cond)


def first_copies(pages: DataFrame) -> DataFrame:
    """One page per (run_id, page_no): the copy fetched first, then the lowest page_id.

    ``min(struct(fetched_at, page_id, ...))`` is combined map-side.
    """
    rest = [c for c in pages.columns if c not in (*PAGE_KEY, "fetched_at", "page_id")]
    first = F.min(F.struct("fetched_at", "page_id", *rest)).alias("_first")
    return pages.groupBy(*PAGE_KEY).agg(first).select(
        *PAGE_KEY, *[F.col(f"_first.{c}").alias(c) for c in ("fetched_at", "page_id", *rest)])


def cap_per_run(pages: DataFrame, cap: int = POST_CAP) -> DataFrame:
    """Whole pages of each run in page order while the run's earlier total is below ``cap``.

    Adds ``result_count`` and ``posts_before``.  Because the earlier total only grows, the kept
    pages are a prefix of the run and only the last one may pass the cap.
    """
    w = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    counted = pages.withColumn("result_count", F.col("meta.result_count"))
    before = counted.withColumn("posts_before", F.coalesce(F.sum("result_count").over(w), F.lit(0)).cast("bigint"))
    return before.where(F.col("posts_before") < cap)


def kept_pages(pages: DataFrame, cap: int = POST_CAP, require_ok_status: bool = False) -> DataFrame:
    """Usable pages, first copy of each, capped per run."""
    return cap_per_run(first_copies(usable(pages, require_ok_status)), cap)


def kept_posts(pages: DataFrame, cap: int = POST_CAP) -> DataFrame:
    """One row per post of each kept HTTP-200 page.

    Pages are chosen by their narrow columns, and the posts of the chosen ones joined by page id.
    """
    chosen = kept_pages(pages.drop("data"), cap, require_ok_status=True)
    return flatten_posts(chosen.join(pages.select("page_id", "data"), "page_id"))


def running_totals(kept: DataFrame) -> DataFrame:
    """Cumulative ``result_count`` per symbol over (period_id, run_id, page_no), as ``running_total``.

    A prefix sum in three levels -- periods of a symbol, runs of a (symbol, period), pages of a run
    -- so every window partition is bounded by the number of periods, runs of one period, or pages
    of one run, and a hot symbol never sorts all its pages in one task.
    """
    pages = kept.select("symbol", "period_id", "run_id", "page_no", F.col("result_count").cast("bigint").alias("n"))
    period_totals = pages.groupBy("symbol", "period_id").agg(F.sum("n").alias("_pn"))
    w_period = Window.partitionBy("symbol").orderBy("period_id").rowsBetween(Window.unboundedPreceding, -1)
    period_offsets = period_totals.select(
        "symbol", "period_id", F.coalesce(F.sum("_pn").over(w_period), F.lit(0)).alias("_period_offset"))
    run_totals = pages.groupBy("symbol", "period_id", "run_id").agg(F.sum("n").alias("_rn"))
    w_run = Window.partitionBy("symbol", "period_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    run_offsets = run_totals.select(
        "symbol", "period_id", "run_id", F.coalesce(F.sum("_rn").over(w_run), F.lit(0)).alias("_run_offset"))
    w_page = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    within = pages.withColumn("_in_run", F.sum("n").over(w_page))
    total = F.col("_period_offset") + F.col("_run_offset") + F.col("_in_run")
    return (within.join(run_offsets, ["symbol", "period_id", "run_id"])
            .join(period_offsets, ["symbol", "period_id"])
            .select("symbol", "period_id", "run_id", "page_no", F.col("n").cast("int").alias("result_count"),
                    total.cast("bigint").alias("running_total")))


def collected_posts(pages: DataFrame, cap: int = POST_CAP) -> DataFrame:
    """One row per post of each kept HTTP-200 page, its time parsed as a UTC instant."""
    return kept_posts(pages, cap).select("run_id", "page_no", "item_no", "symbol", "period_id", "post_id", "author_id",
                       parse_post_time("created_at").alias("created_at"), "text")


LEVELS = ("page", "period", "symbol", "all")


def ingest_counts(posts: DataFrame) -> DataFrame:
    """Post counts per page, per (symbol, period), per symbol and overall, in one grouping-sets pass."""
    keys = ["symbol", "period_id", "run_id", "page_no"]
    grouped = posts.groupingSets(
        [keys, ["symbol", "period_id"], ["symbol"], []], *keys
    ).agg(F.count(F.lit(1)).alias("n_posts"), F.grouping_id().alias("_gid"))
    level: Column = (F.when(F.col("_gid") == 0, F.lit("page"))
                     .when(F.col("_gid") == 3, F.lit("period"))
                     .when(F.col("_gid") == 7, F.lit("symbol"))
                     .otherwise(F.lit("all")))
    return grouped.select(level.alias("level"), *keys, F.col("n_posts").cast("bigint").alias("n_posts"))
