"""Plan properties: no Python UDF in the text path, filters and projections reach the scan."""

from __future__ import annotations

from moodtide.plans import posts, prices


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_path_has_no_python(spark, small_dir):
    plan = _plan(posts.score_clean_posts(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_daily_table_reads_only_needed_columns(spark, small_dir):
    plan = _plan(prices.daily_sentiment_prices(spark, small_dir))
    assert "ingested_at" not in plan and "source_file" not in plan


def test_language_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(posts.search_posts_keyword(spark, small_dir))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)" in plan or "EqualTo(lang,en)" in plan
