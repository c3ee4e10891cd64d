"""Results that must not depend on how many rows, partitions or table entries there are."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from moodtide.functions.lookup import drop_listed, replace_mapped
from moodtide.operators.aggregate import with_position
from moodtide.operators.posts import search_keyword
from moodtide.plans import pages


def test_positions_over_many_days_and_partitions(spark):
    times = spark.range(60_000, numPartitions=13).selectExpr("timestamp_seconds(1640995200 + (id * 7919 % 60000) * 611) AS created_time")
    rows = with_position(times, "created_time").orderBy("created_time").select("position").collect()
    assert [r.position for r in rows] == list(range(1, 60_001))


def test_keyword_matches_every_case_form(spark):
    posts = spark.createDataFrame([(k, "AAA", "en", t) for k, t in enumerate(
        ["the boſs left", "BOSS", "bossy", "ΤΕΛΟΣ", "an embossed boss!"])], "line_id long, symbol string, lang string, tweet string")
    found = search_keyword(posts, spark.createDataFrame([("AAA", "Boss"), ("AAA", "Τέλος".replace("έ", "ε"))], "symbol string, keyword string"))
    assert sorted(r.line_id for r in found.collect()) == [0, 1, 3, 4]


@pytest.mark.parametrize("inline_limit", [256, -1])
def test_repeated_words_give_the_same_on_both_lookup_paths(spark, inline_limit):
    rows = spark.createDataFrame([(1, ["the", "cat", "ran", "the"]), (2, []), (3, None), (4, ["ran"])], "line_id long, tokens array<string>")
    stop = spark.createDataFrame([("the",), ("the",), ("a",)], "word string")
    verbs = spark.createDataFrame([("ran", "run"), ("ran", "run")], "form string, lemma string")
    kept = replace_mapped(drop_listed(rows, "line_id", "tokens", stop, "word", inline_limit), "line_id", "tokens", verbs, "form", "lemma", inline_limit)
    assert {r.line_id: r.tokens for r in kept.collect()} == {1: ["cat", "run"], 2: [], 3: None, 4: ["run"]}


def test_page_counts_do_not_read_post_text(spark, small_dir):
    for job in (pages.cap_pages_per_run, pages.running_post_total):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "text:string" not in plan
