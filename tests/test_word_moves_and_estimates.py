"""Words against later price moves, and streamed close estimates, with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from moodtide.plans.market_words import moves_by_word, next_moves
from moodtide.streaming import estimates, feed

DAY = dt.date(2023, 3, 3)


def later(days: int) -> dt.date:
    return DAY + dt.timedelta(days=days)


def test_words_get_the_move_to_the_next_usable_close(spark):
    bars = spark.createDataFrame([("A", later(0), 10.0), ("A", later(1), 0.0), ("A", later(2), float("nan")), ("A", later(3), 15.0),
                                  ("A", later(4), 12.0), ("B", later(0), 5.0)], "symbol string, trade_date date, close double")
    at = lambda days: dt.datetime.combine(later(days), dt.time(23, 59))
    posts = spark.createDataFrame([("A", at(0), ["up", "up", "word"]), ("A", at(2), ["up"]), ("A", at(3), ["up", "down"]),
                                   ("A", at(4), ["last"]), ("A", at(-1), ["early"]), ("B", at(0), ["only"]), ("A", at(1), [])],
                                  "symbol string, created_at timestamp, tokens array<string>")
    found = {r.token: (r.n_posts, r.n_rises, r.mean_move) for r in moves_by_word(posts, next_moves(bars)).collect()}
    assert found == {"up": (3, 2, pytest.approx((0.5 + 0.5 - 0.2) / 3)), "word": (1, 1, 0.5), "down": (1, 0, pytest.approx(-0.2))}


@pytest.mark.parametrize("stops", [False, True])
def test_late_scores_change_the_estimate(spark, tmp_path, stops):
    bars = spark.createDataFrame([("A", DAY, 2.0, 10), ("A", later(1), None, 10), ("B", DAY, 1.0, 1)],
                                 "symbol string, trade_date date, open double, volume long")
    fits = spark.createDataFrame([("A", 1.0, 3.0, 0.5, 4.0), ("B", None, None, None, None)],
                                 "symbol string, intercept double, coef_open double, coef_volume double, coef_sentiment double")
    expected = estimates.expected_without_sentiment(bars, fits)
    at = dt.datetime.combine(DAY, dt.time(12))
    rows = [[(1, at, "A", "x", 0.5, "f", at), (2, at, "A", "x", None, "f", at), (3, at, "B", "x", 1.0, "f", at)],
            [(4, at + dt.timedelta(days=9), "A", "x", 1.0, "f", at)], [(5, at, "A", "x", 0.25, "f", at), (5, at, "A", "x", 0.25, "f", at)]]
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("in", "out", "checkpoint"))
    for k, part in enumerate(rows):
        spark.createDataFrame(part, feed.FEED_SCHEMA).write.mode("append").parquet(source)
        if stops or k == len(rows) - 1:
            estimates.run_close_estimates(feed.read_feed_stream(spark, source), expected, out, checkpoint).awaitTermination()
    assert [tuple(r) for r in estimates.read_close_estimates(spark, out).collect()] == [("A", DAY, 1.0, 3, 1 + 6 + 5 + 4.0)]
