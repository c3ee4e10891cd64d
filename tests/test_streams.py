"""Stream jobs give the same result in one go, with stops between deliveries, and after a failure inside a batch."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from moodtide.operators import posts as P
from moodtide.plans import posts as plans
from moodtide.sources.files import ARCHIVE_SCHEMA, write_csv
from moodtide.streaming import feed, posts


def feed_file(k: int) -> list[tuple]:
    """Made-up score rows of the ``k``-th delivery: times of its own days, and some of earlier ones."""
    at = dt.datetime(2023, 1, 1)
    rows = [(at + dt.timedelta(days=3 * k, hours=j % 40), "AB"[j % 2], "good", None if j % 7 == 0 else j / 8) for j in range(30)]
    rows += [(at + dt.timedelta(days=3 * k - back, hours=1), "A", "late", 0.5) for back in (1, 5)]
    return [(100 * k + j, t, symbol, token, score, f"f{k}", at) for j, (t, symbol, token, score) in enumerate(rows)]


JOBS = {
    "sums": (feed.run_sum_scores_by_time, feed.read_latest_totals),
    "snapshot": (feed.run_sorted_snapshot, feed.read_sorted_snapshot),
    "final": (feed.run_final_sums, lambda spark, out: spark.read.schema("created_time timestamp, sum_score double").option("header", True).csv(out)),
    "daily": (feed.run_daily_sentiment, lambda spark, out: spark.read.parquet(out)),
}


def deliver(spark, folder: str, k: int) -> None:
    spark.createDataFrame(feed_file(k), feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.01)  # files are read in the order of their times


@pytest.mark.parametrize("name", JOBS)
def test_stops_between_deliveries_change_nothing(spark, tmp_path, name):
    run, read = JOBS[name]
    results = []
    for stops in (False, True):
        source, out, checkpoint = (f"{tmp_path}/{stops}/{part}" for part in ("in", "out", "checkpoint"))
        for k in range(4):
            deliver(spark, source, k)
            if stops or k == 3:
                run(feed.read_feed_stream(spark, source), out, checkpoint).awaitTermination()
        results.append(sorted(map(repr, read(spark, out).collect())))
    assert results[0] == results[1] != []


@pytest.mark.parametrize("name", ["final", "daily"])
def test_small_states_have_no_more_partitions_than_cores(spark, tmp_path, name):
    key, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, str(cores + 5))
    try:
        deliver(spark, f"{tmp_path}/in", 0)
        query = JOBS[name][0](feed.read_feed_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        assert spark.conf.get(key) == str(cores + 5)
    finally:
        spark.conf.set(key, before)
    assert {state["numShufflePartitions"] for batch in query.recentProgress for state in batch["stateOperators"]} == {cores}


def test_score_files_are_loaded_once(spark, tmp_path):
    source, out, checkpoint = (f"{tmp_path}/{part}" for part in ("in", "out", "checkpoint"))
    rows = [(k, f"2023-03-04 12:01:{k:02d}+00:00", token, score, "ABC") for k, (token, score) in enumerate(
        [("good, \"really\" good", 0.5), ("", None), (None, -0.125), (" edge ", 0.0), ("Token", 1.0), ("two\nlines", 0.25)])]
    files = spark.createDataFrame(rows, "FeedId long, CreatedTime string, Token string, Score float, Symbol string").select(
        "CreatedTime", "Token", "Score", "Symbol", "FeedId")
    for part in (F.col("FeedId") < 3, F.col("FeedId") >= 3):
        write_csv(files.where(part), source, mode="append")
        feed.run_load_scores(feed.read_score_files(spark, source), out, checkpoint).awaitTermination()
    found = sorted((r.feed_id, r.created_time, r.symbol, r.token, r.score) for r in spark.read.parquet(out).collect())
    assert found == [(k, dt.datetime(2023, 3, 4, 12, 1, k), "ABC", token, score) for k, _, token, score, _ in rows]


def archive_lines(first: int) -> list[tuple]:
    """Made-up archive lines: new texts, texts that every part repeats, and unusable lines."""
    now = dt.datetime(2023, 3, 1)
    rows = [(f"only {first} {k} is good", "2023-03-01 10:00:00+00:00") for k in range(5)]
    rows += [("the same bad text", "2023-03-01 10:00:00+00:00"), (None, "2023-03-01 10:00:00+00:00"), ("no time", "yesterday"), ("no time", "yesterday")]
    return [(first + k, str(k), "ABC", "1", at, text, "en", "f", now) for k, (text, at) in enumerate(rows)]


def test_failure_between_both_outputs_of_the_post_stream(spark, tmp_path, monkeypatch):
    source, out, checkpoint = (f"{tmp_path}/{part}" for part in ("in", "out", "checkpoint"))
    words = [spark.createDataFrame([], "word string"), spark.createDataFrame([], "form string, lemma string"),
             spark.createDataFrame([("good", 0.5, 0.5, 1.0, False)], "word string, polarity double, subjectivity double, intensity double, is_modifier boolean")]

    def resume() -> None:
        posts.run_post_stream(posts.read_posts_stream(spark, source), source, *words, out, checkpoint).awaitTermination()

    for first in (100, 0, 200):  # the second part holds earlier lines than the first
        spark.createDataFrame(archive_lines(first), ARCHIVE_SCHEMA).write.mode("append").parquet(source)
        with monkeypatch.context() as patch:
            scored = posts.score_tokens
            patch.setattr(posts, "score_tokens", lambda rows, lexicon: scored(rows, lexicon).withColumn("polarity", F.lit(9.0)))  # to tell the batch's first try
            patch.setattr(P, "quarantine", lambda lines: 1 / 0)
            with pytest.raises(StreamingQueryException):
                resume()
        resume()
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(source)
    found = {r.line_id: r.polarity for r in posts.read_scored_posts(spark, out).collect()}
    assert found == {r.line_id: 0.5 * ("good" in r.tokens) for r in plans.clean_posts(archive, *words[:2]).collect()}
    assert len(found) == 16
    unusable = posts.read_unusable_lines(spark, out)
    assert sorted(map(tuple, unusable.select("line_id", "source_file", "reason").collect())) == sorted(map(tuple, P.quarantine(archive).collect()))


def test_posts_of_one_file_are_scored_by_several_tasks(spark, tmp_path, monkeypatch):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    words = [spark.createDataFrame([], "word string"), spark.createDataFrame([], "form string, lemma string"),
             spark.createDataFrame([("good", 0.5, 0.5, 1.0, False)], "word string, polarity double, subjectivity double, intensity double, is_modifier boolean")]
    lines = [line for first in range(0, 100, 10) for line in archive_lines(first)]
    spark.createDataFrame(lines, ARCHIVE_SCHEMA).repartition(1).write.parquet(source)
    monkeypatch.setattr(posts, "POSTS_PER_TASK", 20)
    posts.run_post_stream(posts.read_posts_stream(spark, source), source, *words, out, f"{tmp_path}/checkpoint").awaitTermination()
    assert len(list((tmp_path / "out" / "scored" / "batch_id=0").glob("part-*"))) > 1
    assert posts.read_scored_posts(spark, out).count() == 51
