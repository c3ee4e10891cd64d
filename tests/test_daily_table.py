"""The stored daily table: refreshes equal full builds, whatever they are made of and wherever they stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodtide.plans import daily_table as D
from moodtide.plans.prices import daily_sentiment_prices
from moodtide.sources.tables import read_table

WORDS = ("tickers", "stop_words", "verb_lemmas", "sentiment_lexicon")
KEY = ("symbol", "trade_date")


def values(rows) -> dict[tuple, tuple]:
    return {(r.symbol, r.trade_date): tuple(round(r[c], 8) if c == "sentiment_score" else r[c] for c in D.DAILY_VALUES) for r in rows.collect()}


def test_refreshes_equal_a_full_build(spark, small_dir, tmp_path):
    lines, prices = read_table(spark, small_dir, "raw_posts"), read_table(spark, small_dir, "price_history")
    words = [read_table(spark, small_dir, name) for name in WORDS]
    full = values(daily_sentiment_prices(spark, small_dir))
    table = str(tmp_path / "table")
    # The parts follow no order of time: later ones hold earlier lines of known texts.
    state: dict = {}
    for part in (2, 0, 1):
        changes = D.refresh_daily_table(table, lines.where(F.crc32(F.col("line_id").cast("string").cast("binary")) % 3 == part),
                                        prices.where(F.hash("loaded_at", *KEY) % 3 == part - 1), *words)
        new = {(r.symbol, r.trade_date) for r in changes.where("change = 'new'").collect()}
        assert new == set(values(changes)) - set(state)
        assert all(state.get(k) != v for k, v in values(changes).items())
        state |= values(changes)
        assert values(D.read_daily_table(spark, table)) == state
    remaining = D.refresh_daily_table(table, lines, prices, *words)
    assert values(remaining).keys() <= full.keys()
    state |= values(remaining)
    assert state == full
    assert D.refresh_daily_table(table, lines, prices, *words).isEmpty()


# Made-up lines and bars for the cases below.
LINE = "line_id long, symbol string, author_id string, created_at string, tweet string, lang string"
BAR = "symbol string, trade_date date, open double, high double, low double, close double, volume long, loaded_at timestamp, source string"


def line(number: int, day: int, tweet: str) -> tuple:
    return number, "ACM", "1", f"2023-03-{day:02d} 10:00:00+00:00", tweet, "en"


def bar(day: int, close: float, loaded: int = 1) -> tuple:
    return "ACM", dt.date(2023, 3, day), 1.0, 9.0, 1.0, close, 5, dt.datetime(2023, 4, loaded), "v"


@pytest.fixture()
def words(spark):
    return [spark.createDataFrame([("ACM", "Acme")], "symbol string, keyword string"), spark.createDataFrame([], "word string"),
            spark.createDataFrame([], "form string, lemma string"),
            spark.createDataFrame([("good", 0.5, 0.5, 1.0, False), ("bad", -0.25, 0.5, 1.0, False)],
                                  "word string, polarity double, subjectivity double, intensity double, is_modifier boolean")]


def refreshed(spark, table: str, words, lines: list, bars: list) -> dict[int, tuple]:
    changes = D.refresh_daily_table(table, spark.createDataFrame(lines, LINE), spark.createDataFrame(bars, BAR), *words)
    return {r.trade_date.day: (r.change, r.close, r.sentiment_score, r.n_posts) for r in changes.collect()}


def test_effects_of_late_rows(spark, tmp_path, words):
    table = str(tmp_path / "table")
    assert refreshed(spark, table, words, [line(5, 2, "Acme is good"), line(6, 2, "Acme is bad"), line(7, 4, "Acme good")],
                     [bar(1, 2.0), bar(2, 2.0), bar(3, 2.0)]) == {1: ("new", 2.0, 0.0, 0), 2: ("new", 2.0, 0.25, 2), 3: ("new", 2.0, 0.0, 0)}
    # An earlier line of a known text moves it to another day; a later one changes nothing.
    assert refreshed(spark, table, words, [line(3, 1, "Acme is good"), line(9, 3, "Acme is bad")], []) == {
        1: ("changed", 2.0, 0.5, 1), 2: ("changed", 2.0, -0.25, 1)}
    # A bar can come after its day's posts; an older price row doesn't replace a newer one.
    assert refreshed(spark, table, words, [], [bar(4, 3.0), bar(3, 5.0, 2)]) == {3: ("changed", 5.0, 0.0, 0), 4: ("new", 3.0, 0.5, 1)}
    assert refreshed(spark, table, words, [], [bar(3, 2.0)]) == {}
    # The day's last text leaves it.
    assert refreshed(spark, table, words, [line(1, 3, "Acme is bad")], []) == {2: ("changed", 2.0, 0.0, 0), 3: ("changed", 5.0, -0.25, 1)}


def test_a_stopped_refresh_can_be_run_again(spark, tmp_path, words, monkeypatch):
    table, first = str(tmp_path / "table"), ([line(5, 2, "Acme is good")], [bar(1, 2.0), bar(2, 2.0)])
    refreshed(spark, table, words, *first)
    late = [line(4, 1, "Acme is good")], [bar(2, 7.0, 2)]
    for step in ("changed_days", "finish"):
        with monkeypatch.context() as patch:
            patch.setattr(D if step == "changed_days" else D.Refresh, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                refreshed(spark, table, words, *late)
        assert values(D.read_daily_table(spark, table))["ACM", dt.date(2023, 3, 2)][3] == 2.0
    assert refreshed(spark, table, words, *late) == {1: ("changed", 2.0, 0.5, 1), 2: ("changed", 7.0, 0.0, 0)}
