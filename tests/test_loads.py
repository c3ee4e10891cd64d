"""Jobs that add to stored tables: repeated, overlapping and interrupted loads give one result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodtide.plans import collector, post_table, posts, prices
from moodtide.plans.recurrent import lookback_series
from moodtide.sources.files import ARCHIVE_SCHEMA, PAGE_SCHEMA
from moodtide.sources.tables import read_table

LOAD_COLUMNS = ("symbol string, trade_date date, open double, high double, low double, close double, "
                "volume long, loaded_at timestamp, source string")
DAY, NOW = dt.date(2023, 3, 1), dt.datetime(2023, 3, 2)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_interrupted_and_repeated_collection_gives_the_same_archive(spark, small_dir, tmp_path):
    archive, pages = read_table(spark, small_dir, "raw_posts"), read_table(spark, small_dir, "search_pages")
    collector.collect_into(archive, pages, f"{tmp_path}/whole")
    collector.append_pages(pages.where("page_no <= 2"), f"{tmp_path}/parts/collected")  # stopped between pages
    for _ in range(2):
        collector.collect_into(archive, pages, f"{tmp_path}/parts")
    for table in ("collected", "counts", "posts"):
        assert same(*(spark.read.parquet(f"{tmp_path}/{run}/{table}") for run in ("whole", "parts"))), table
    found = spark.read.parquet(f"{tmp_path}/whole/posts")
    assert found.where("n_collected > n_lines").isEmpty() and not found.where("n_collected > 0").isEmpty()
    known = posts.upsert_posts_by_id(spark, small_dir)
    columns = ["post_id", "symbol", "author_id", "created_at", "tweet"]  # archive lines come before collected ones
    assert same(known.select(*columns), found.where("n_lines > n_collected").select(*columns))
    counts = known.select("post_id", F.col("n_lines").alias("before")).join(found, "post_id")
    assert counts.where("before <> n_lines - n_collected").isEmpty()


def page(run: int, symbol: str, number: int, n: int, more: bool, status: int = 200):
    """A made-up saved page of ``n`` posts."""
    items = [(f"{run}-{number}-{k % 400}", "text", "1", f"2023-03-0{number}T00:00:00.000Z") for k in range(n)]
    meta = (n, "next" if more else None, None, None) if status == 200 else None
    return run * 100 + number, run, symbol, symbol, 1, number, NOW, status, items or None, meta


def test_coverage_of_searches(spark, tmp_path):
    rows = [page(1, "AAA", 1, 300, True), page(1, "AAA", 2, 10, False),  # came to its end
            page(2, "BBB", 1, 500, True), page(2, "BBB", 2, 10, False),  # stopped by the cap
            page(3, "CCC", 1, 0, False, 429), page(4, "DDD", 1, 0, False), page(5, "ZZZ", 1, 5, False)]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/search_pages.parquet")
    spark.createDataFrame([(s,) for s in ("AAA", "BBB", "CCC", "DDD")], "symbol string").write.parquet(f"{tmp_path}/tickers.parquet")
    spark.createDataFrame([(1,)], "period_id int").write.parquet(f"{tmp_path}/search_periods.parquet")
    found = {r.symbol: (r.n_posts, r.n_distinct, r.oldest_post and r.oldest_post.day, r.status)
             for r in collector.collection_coverage(spark, str(tmp_path)).collect()}
    assert found == {"AAA": (310, 310, 1, "complete"), "BBB": (500, 400, 1, "partial"),
                     "CCC": (0, 0, None, "missing"), "DDD": (0, 0, None, "complete")}


def test_bad_correction_does_not_replace_a_good_bar(spark, tmp_path):
    def bar(symbol, close, day_loaded, high=12.0):
        return symbol, DAY, 10.0, high, 9.0, close, 5, NOW + dt.timedelta(days=day_loaded), "v"

    rows = [bar("A", 11.0, 0), bar("A", float("nan"), 1), bar("A", 99.0, 2), bar("A", 99.0, 2),
            bar("B", 10.0, 0), bar("B", 11.0, 1), bar("C", 10.0, 0, high=1.0)]
    load = spark.createDataFrame(rows, LOAD_COLUMNS)
    prices.publish_load(load, f"{tmp_path}/one")
    prices.publish_load(spark.createDataFrame(rows[3:], LOAD_COLUMNS), f"{tmp_path}/first")
    prices.publish_load(load, f"{tmp_path}/two", f"{tmp_path}/first")
    for run in ("one", "two"):
        bars = {r.symbol: r.close for r in spark.read.parquet(f"{tmp_path}/{run}/bars").collect()}
        reasons = sorted((r.symbol, r.reason) for r in spark.read.parquet(f"{tmp_path}/{run}/quarantine").collect())
        assert bars == {"A": 11.0, "B": 11.0}
        assert reasons == [("A", "missing_value"), ("A", "outside_range"), ("C", "high_below_low")]


def test_failing_current_bars_are_written(spark, small_dir, tmp_path):
    prices.write_bar_quarantine(spark, small_dir, f"{tmp_path}/bars")
    found = spark.read.parquet(f"{tmp_path}/bars")
    assert same(found, prices.validate_price_bars(spark, small_dir)) and not found.isEmpty()


def test_two_post_loads_equal_one(spark, small_dir):
    assert same(post_table.merge_posts_incremental(spark, small_dir), posts.upsert_posts_by_id(spark, small_dir))


def lines_of(spark, numbers, text="text"):
    """Made-up archive lines; two successive ones share a post."""
    rows = [(k, f"post {k // 2}", "ABC", "1", "2023-03-01 10:00:00+00:00", text, "en", "f", NOW) for k in numbers]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_a_small_load_rewrites_only_its_buckets(spark, tmp_path, monkeypatch):
    table = f"{tmp_path}/posts"
    files = lambda: {v.bucket: v.folder for v in post_table.newest_versions(spark, table)}
    assert post_table.merge_lines(lines_of(spark, range(0, 200, 2)), table, buckets=8) == list(range(8))
    before = files()
    with monkeypatch.context() as patch:  # a load that stops before its end changes nothing
        patch.setattr(post_table, "combine_posts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            post_table.merge_lines(lines_of(spark, [1]), table)
    assert files() == before
    changed = post_table.merge_lines(lines_of(spark, [0, 1, 2]), table)  # only line 1 is new
    assert len(changed) == 1
    assert {b for b, folder in files().items() if folder != before[b]} == set(changed)
    assert post_table.merge_lines(lines_of(spark, range(0, 100, 2)), table) == []
    assert same(post_table.read_posts(spark, table), posts.upsert_posts(None, None, lines_of(spark, [1, *range(0, 200, 2)]))[0])


def test_lookback_counts_from_an_incomplete_last_bar(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=k) for k in range(120)]
    rows = [("A", d, None if d == days[-1] else 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0) for d in days]
    daily = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, "
                                        "close double, volume long, sentiment_score double, n_posts long")
    first, last = lookback_series(daily, [("3m", 3)]).agg(F.min("trade_date"), F.max("trade_date")).first()
    assert (first, last) == (dt.date(2023, 1, 30), days[-2])
