"""Incremental merges: re-loading lines changes nothing, and two loads equal one."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodtide.operators import bars as B
from moodtide.plans import posts
from moodtide.sources.tables import read_table


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_post_merge_is_idempotent_and_incremental(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_posts")
    whole, _ = posts.upsert_posts(None, None, raw)
    first, ledger = posts.upsert_posts(None, None, raw.where(F.col("line_id") % 2 == 0))
    first, ledger = first.cache(), ledger.cache()
    both, ledger2 = posts.upsert_posts(first, ledger, raw)
    again, _ = posts.upsert_posts(both.cache(), ledger2.cache(), raw)
    assert _same(both, whole)
    assert _same(again, whole)


def test_bar_merge_is_idempotent(spark, small_dir):
    loads = read_table(spark, small_dir, "price_history")
    once = B.merge_bars(None, loads)
    twice = B.merge_bars(once, loads)
    assert _same(once, twice)
