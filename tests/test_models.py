"""Model operators checked against brute force, planted signals and their stated laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtide.operators import linear as L
from moodtide.operators import lstm as N
from moodtide.operators import pages as G
from moodtide.operators import series as S
from moodtide.plans import models
from tests.conftest import data_root


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for sym, n in (("AAA", 40), ("BBB", 7)):
        x = rng.normal(size=(n, 3)) * [10, 1000, 1]
        y = 2 + x @ [0.5, -0.001, 3] + rng.normal(scale=0.1, size=n)
        rows += [(sym, *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "symbol string, open double, volume double, sentiment_score double, close double")
    fit = {r.symbol: r for r in L.solve(L.moments(df, ["symbol"], L.LINEAR_FEATURES, "close"),
                                        L.LINEAR_FEATURES, "close").collect()}
    for sym in ("AAA", "BBB"):
        sub = [r for r in rows if r[0] == sym]
        a = np.array([[1.0, *r[1:4]] for r in sub])
        b = np.array([r[4] for r in sub])
        coef = np.linalg.lstsq(a, b, rcond=None)[0]
        got = [fit[sym].intercept, fit[sym].coef_open, fit[sym].coef_volume, fit[sym].coef_sentiment_score]
        assert np.allclose(got, coef, rtol=1e-6, atol=1e-8)
        assert fit[sym].rank == 3


def test_constant_feature_gets_zero_coefficient(spark):
    rows = [("C", float(i), float(2 * i + 1), 0.0, float(3 * i)) for i in range(10)]
    df = spark.createDataFrame(rows, "symbol string, open double, volume double, sentiment_score double, close double")
    r = L.solve(L.moments(df, ["symbol"], L.LINEAR_FEATURES, "close"), L.LINEAR_FEATURES, "close").first()
    assert r.coef_sentiment_score == 0.0 and r.rank < 3


def test_random_split_is_stable_and_near_80_percent(spark, sf_dir):
    rows = models.random_split_rows(spark, sf_dir)
    again = models.random_split_rows(spark, sf_dir).repartition(7, "trade_date")
    assert rows.exceptAll(again).count() == 0
    n = rows.count()
    share = rows.where(F.col("split") == "train").count() / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)


@pytest.mark.parametrize("n,train", [(4, 4), (5, 4), (30, 24), (35, 28), (63, 51)])
def test_chrono_split_counts(spark, n, train):
    days = [(dt.date(2023, 1, 1) + dt.timedelta(days=i),) for i in range(n)]
    df = spark.createDataFrame([("X", d) for (d,) in days], "symbol string, trade_date date")
    out = S.chrono_split(df)
    assert out.where(F.col("split") == "train").count() == train
    assert out.where(F.col("split") == "test").count() == n - train


def test_shift_target_drops_last_rows(spark):
    df = spark.createDataFrame([("X", dt.date(2023, 1, i + 1), float(i + 1)) for i in range(7)],
                               "symbol string, trade_date date, close double")
    assert [r.target_close for r in S.shift_target(df).orderBy("trade_date").collect()] == [6.0, 7.0]


@pytest.mark.parametrize("counts,kept", [([499, 500, 500], 2), ([500, 500], 1), ([100, 100, 100], 3)])
def test_page_cap(spark, counts, kept):
    rows = [(i + 1, 1, i + 1, {"result_count": c}) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "page_id long, run_id long, page_no int, meta struct<result_count:int>")
    assert G.cap_per_run(df).count() == kept


def test_lstm_gradients_match_finite_differences():
    k = N.lstm_kernels()
    rng = np.random.default_rng(0)
    params = k["init_params"](rng)
    params = {n: v + rng.normal(scale=0.1, size=v.shape) for n, v in params.items()}
    x, y = rng.uniform(size=(6, 5)), rng.uniform(size=6)
    _, grads = k["loss_and_grads"](params, x, y)
    eps = 1e-6
    for name in N.PARAM_NAMES:
        flat = params[name].reshape(-1)
        for idx in range(0, flat.size, max(1, flat.size // 5)):
            old = flat[idx]
            flat[idx] = old + eps
            up, _ = k["loss_and_grads"](params, x, y)
            flat[idx] = old - eps
            down, _ = k["loss_and_grads"](params, x, y)
            flat[idx] = old
            assert grads[name].reshape(-1)[idx] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-7)


def test_lstm_learns_a_planted_signal():
    k = N.lstm_kernels()
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(80, 5))
    y = 0.3 + 0.4 * x[:, 0] - 0.2 * x[:, 2]
    _, losses = k["train"](x, y, epochs=60, seed=5)
    assert losses[-1] < losses[0] / 3 and min(losses) >= 0


def test_fixed_weight_expression_matches_numpy(spark):
    w = N.fixed_weights()
    k = N.lstm_kernels()
    params = {n: np.array(v, dtype=float) for n, v in w.items()}
    xs = [[0.1, 0.5, 0.9, 0.2, 0.0], [1.2, -0.3, 0.4, 0.8, 1.0]]
    df = spark.createDataFrame(xs, "a double, b double, c double, d double, e double")
    got = [r[0] for r in df.select(N.prediction_expression([F.col(c) for c in "abcde"], w)).collect()]
    expected, _ = k["forward"](params, np.array(xs))
    assert np.allclose(got, expected, atol=1e-12)


def test_scaled_error_examples(spark):
    from moodtide.plans.recurrent import scaled_error
    df = spark.createDataFrame([("X", 0.0, 0.0), ("X", 1.0, 1.0)], "symbol string, prediction_s double, close_s double")
    r = scaled_error(df).first()
    assert r.rmse == 0.0 and r.rmse_padded == pytest.approx(math.sqrt(5 / 12))


def test_unscale_example(spark):
    df = spark.createDataFrame([(0.5, 12.0, 30.0, 10.0, 20.0)], "p double, clo double, chi double, olo double, ohi double")
    r = df.select(S.unscale(F.col("p"), F.col("clo"), F.col("chi")).alias("c"),
                  S.unscale(F.col("p"), F.col("olo"), F.col("ohi")).alias("o")).first()
    assert (r.c, r.o) == (21.0, 15.0)


def test_training_is_independent_of_partitioning(spark):
    small = os.path.join(data_root(), "sf0.001")
    from moodtide.plans.prices import daily_sentiment_prices
    from moodtide.plans.recurrent import train_forecasts
    daily = daily_sentiment_prices(spark, small)
    lb = [("3m", 3)]
    a = train_forecasts(daily, lb, {"3m": 3}).predictions.select("symbol", "trade_date", "prediction")
    b = train_forecasts(daily.repartition(5), lb, {"3m": 3}).predictions.select("symbol", "trade_date", "prediction")
    assert a.count() > 0 and a.exceptAll(b).count() == 0
