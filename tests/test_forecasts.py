"""Forecasts: earlier fits never see later rows, errors equal direct fits, the recurrent network learns what needs memory."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtide.operators import sequence_lstm as N
from moodtide.plans import forecasts, sequences
from moodtide.plans.recurrent import LAST_QUARTER, lookback_series

DAILY = ("symbol string, trade_date date, open double, high double, low double, close double, volume long, "
         "sentiment_score double, n_posts long")


def made_up_bars(symbol: str, n: int, seed: int, constant: bool = False) -> list[tuple]:
    """Random bars of successive days; every 17th has no volume."""
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n):
        a, b, s = 100 + rng.normal() * 5, 100 + rng.normal() * 5, 0.0 if constant else float(rng.normal())
        rows.append((symbol, dt.date(2023, 1, 2) + dt.timedelta(days=k), a, max(a, b), min(a, b), b,
                     None if k % 17 == 16 else int(rng.integers(10**6, 10**7)), s, 1))
    return rows


def direct_fit(features: list[list[float]], label: list[float]) -> np.ndarray:
    return np.linalg.lstsq(np.column_stack([np.ones(len(label)), features]), np.array(label), rcond=None)[0]


def usable(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[6] is not None]


def test_walk_forward_equals_direct_fits(spark):
    rows = made_up_bars("AAA", 150, 1) + made_up_bars("CON", 90, 2, constant=True) + made_up_bars("ONE", 1, 3)
    found = {(r.symbol, r.trade_date): r for r in forecasts.walk_forward(spark.createDataFrame(rows, DAILY)).collect()}
    assert len(found) == len(usable(rows))
    series = usable(rows[:150])
    for k, row in enumerate(series):
        month = row[1].replace(day=1)
        known = [(a, b) for a, b in zip(series, series[1:]) if b[1] < month]
        r = found["AAA", row[1]]
        assert (r.next_close, r.n_train) == (series[k + 1][5] if k + 1 < len(series) else None, len(known))
        if len(known) < 4:
            assert r.prediction is None
        else:
            fit = direct_fit([[a[2], a[6], a[7]] for a, _ in known], [b[5] for _, b in known])
            assert r.prediction == pytest.approx(fit @ [1, row[2], row[6], row[7]], rel=1e-7)
    assert {r.prediction for k, r in found.items() if k[0] != "AAA"} == {None}


def test_later_rows_never_change_earlier_forecasts(spark):
    rows = made_up_bars("AAA", 150, 4)
    later = [r if r[1] < dt.date(2023, 4, 1) else (*r[:2], *(v * 3 for v in r[2:6]), *r[6:]) for r in rows]
    first, second = ({r.trade_date: r.prediction for r in forecasts.walk_forward(spark.createDataFrame(x, DAILY)).where("trade_date < '2023-04-01'").collect()}
                     for x in (rows, later))
    assert first == second and sum(p is not None for p in first.values()) > 50


def test_nested_models_equal_direct_fits(spark):
    rows = made_up_bars("AAA", 200, 5) + made_up_bars("CON", 200, 6, constant=True) + made_up_bars("ONE", 1, 7)
    split = lookback_series(spark.createDataFrame(rows, DAILY), LAST_QUARTER)
    found = {r.symbol: r for r in forecasts.price_errors(split).collect()}
    assert set(found) == {"AAA", "CON"}
    parts = {s: [r for r in split.where("symbol = 'AAA'").orderBy("trade_date").collect() if r.split == s] for s in ("train", "test")}
    assert (found["AAA"].n_train, found["AAA"].n_test) == tuple(map(len, parts.values()))
    close = np.array([r.close for r in parts["test"]])
    assert found["AAA"].rmse_open == pytest.approx(np.sqrt(np.mean((close - [r.open for r in parts["test"]]) ** 2)))
    for name, columns in (("rmse_prices", ["open", "volume"]), ("rmse_sentiment", ["open", "volume", "sentiment_score"])):
        x = {s: [[r[c] for c in columns] for r in part] for s, part in parts.items()}
        fit = direct_fit(x["train"], [r.close for r in parts["train"]])
        predicted = np.column_stack([np.ones(len(close)), x["test"]]) @ fit
        assert found["AAA"][name] == pytest.approx(np.sqrt(np.mean((close - predicted) ** 2)), rel=1e-6)
    assert found["CON"].rmse_prices is not None and found["CON"].rmse_sentiment is None


def scaled_rows(spark, sizes: dict[str, tuple[int, int]]):
    """Made-up scaled series with so many train and test rows; each value tells its row's number."""
    rows = [(s, dt.date(2023, 1, 1) + dt.timedelta(days=3 * k), "train" if k < a else "test", *(float(k + j / 10) for j in range(6)), float(k))
            for s, (a, b) in sizes.items() for k in range(a + b)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, split string, open_s double, high_s double, low_s double, "
                                       "volume_s double, sentiment_s double, close_s double, close double")


def test_examples_equal_plain_slices(spark):
    sizes = {"AAA": (40, 12), "BBB": (6, 5), "CCC": (5, 0)}
    found = {(r.symbol, r.steps, r.trade_date): r for r in sequences.examples_of(scaled_rows(spark, sizes)).collect()}
    expected = 0
    for symbol, (train, test) in sizes.items():
        for split, start, end in (("train", 0, train), ("test", train, train + test)):
            for steps in (1, 5, 20):
                for last in range(start + steps - 1, end - 5):
                    r = found[symbol, steps, dt.date(2023, 1, 1) + dt.timedelta(days=3 * last)]
                    assert r.seq == [[k + j / 10 for j in range(5)] for k in range(last - steps + 1, last + 1)]
                    assert (r.split, r.label, r.target_date) == (split, last + 5.5, dt.date(2023, 1, 1) + dt.timedelta(days=3 * last + 15))
                    expected += 1
    assert len(found) == expected


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    w = N.initial_weights(rng, 3, 4)
    x, y = rng.normal(size=(6, 7, 3)), rng.normal(size=6)
    grads = N.loss_and_gradients(w, x, y)[1]
    for name, value in w.items():
        for at in np.ndindex(value.shape):
            losses = []
            for step in (1e-5, -1e-5):
                moved = {**w, name: value.copy()}
                moved[name][at] += step
                losses.append(N.loss_and_gradients(moved, x, y)[0])
            assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-7)


def test_network_learns_what_needs_memory():
    """The label is the first of eight days; the days after it are noise."""
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(400, 8, 1))
    y = x[:, 0, 0]
    w, losses = N.fit(x[:300], y[:300], seed=1, epochs=120, rate=0.01)
    assert losses[-1] < losses[0] / 5
    assert np.mean((N.forward(w, x[300:])[0] - y[300:]) ** 2) < 0.1 * y.var()


def test_networks_trained_side_by_side_equal_those_trained_alone():
    rng = np.random.default_rng(3)
    series = [(rng.uniform(size=(n, 4, 2)), rng.uniform(size=n), n) for n in (15, 61, 40, 61, 1)]
    for (w, losses), one in zip(N.fit_side_by_side(series, epochs=3), series):
        alone, alone_losses = N.fit(*one, epochs=3)
        assert losses == alone_losses and len(losses) == 3
        assert all((w[name] == alone[name]).all() for name in w)


def test_forecast_depends_on_neither_order_nor_later_closes(spark):
    rows = made_up_bars("AAA", 180, 8) + made_up_bars("BBB", 60, 9) + made_up_bars("CCC", 12, 10)
    daily = spark.createDataFrame(rows, DAILY)
    changed = spark.createDataFrame([r if r[1] < dt.date(2023, 6, 1) or r[0] != "AAA" else (*r[:5], 500.0, *r[6:]) for r in rows], DAILY)
    plain, other, moved = (sequences.forecast_sequences(d) for d in (daily, daily.repartition(7, "volume"), changed))
    found = {(r.symbol, r.trade_date): r.prediction for r in plain.predictions.collect()}
    assert {s for s, _ in found} == {"AAA"}  # the others have no test example of 20 days
    assert found == {(r.symbol, r.trade_date): r.prediction for r in other.predictions.collect()}
    assert found == {(r.symbol, r.trade_date): r.prediction for r in moved.predictions.collect()}
    assert plain.networks.select(F.size("losses")).first()[0] == 30
    assert [r.symbol for r in plain.errors.collect()] == ["AAA"]
