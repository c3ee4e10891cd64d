"""Small inputs with answers worked out by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodtide.operators import linear as L
from moodtide.plans import recurrent
from moodtide.plans.posts import drop_null_columns
from moodtide.plans.prices import daily_sentiment_prices
from moodtide.sources import files


def test_text_lines_keep_the_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("author id,created_at,tweet\n1,2023-03-01,\"two, words\"\n\n", encoding="utf-8")
    assert [r.value for r in files.read_text_lines(spark, str(tmp_path)).collect()] == ["author id,created_at,tweet", "1,2023-03-01,\"two, words\"", ""]


def test_appended_posts_have_no_header_lines_between_them(spark, tmp_path):
    rows = [(k, str(k), "ABC", "1", "2023-03-01", text, "en", "f", dt.datetime(2023, 3, 1)) for k, text in enumerate(["a, \"b\"", " two\nlines ", "", None])]
    posts = spark.createDataFrame(rows, files.ARCHIVE_SCHEMA)
    for part in (0, 1):
        files.append_posts_csv(posts.where(F.col("line_id") % 2 == part), str(tmp_path / "posts"))
    found = files.read_archive_csv(spark, str(tmp_path / "posts"))
    assert sorted(map(tuple, found.collect())) == rows


def test_columns_with_a_null_are_dropped(spark):
    rows = spark.createDataFrame([(1, None, ""), (2, "x", "y")], "a int, b string, c string")
    assert [tuple(r) for r in drop_null_columns(rows).orderBy("a").collect()] == [(1, ""), (2, "y")]


def test_predictions_and_their_error(spark):
    model = spark.createDataFrame([("A", 1.0, 2.0), ("B", 0.0, -1.0)], "symbol string, intercept double, coef_x double")
    rows = spark.createDataFrame([("A", 3, 8.0), ("A", 0, 5.0), ("B", 2, -2.0), ("C", 1, 1.0)], "symbol string, x int, close double")
    predicted = L.predict(rows, model, ["symbol"], ["x"])
    assert sorted((r.symbol, r.x, r.prediction) for r in predicted.collect()) == [("A", 0, 1.0), ("A", 3, 7.0), ("B", 2, -2.0)]
    errors = {r.symbol: r.rmse for r in L.rmse(predicted, ["symbol"]).collect()}
    assert errors == {"A": pytest.approx(math.sqrt((1 + 16) / 2)), "B": 0.0}


def test_loss_falls_over_fifty_epochs(spark, small_dir):
    losses = defaultdict(dict)
    for r in recurrent.lstm_loss_history(spark, small_dir).collect():
        losses[r.symbol][r.epoch] = r.loss
    assert all(sorted(history) == list(range(1, 51)) for history in losses.values())
    assert sum(history[50] < history[1] for history in losses.values()) > 0.9 * len(losses)


def test_look_back_errors_follow_from_the_predictions(spark, small_dir):
    squares = defaultdict(list)
    for r in recurrent.train_forecasts(daily_sentiment_prices(spark, small_dir)).predictions.collect():
        squares[r.symbol, r.lookback].append((r.prediction - r.close) ** 2)
    found = {(r.symbol, r.lookback): (r.n_test, r.rmse) for r in recurrent.compare_lstm_lookbacks(spark, small_dir).collect()}
    assert found == {key: (len(s), pytest.approx(math.sqrt(sum(s) / len(s)))) for key, s in squares.items()}
    assert {lookback for _, lookback in found} == {"3m", "1y", "2y"}
