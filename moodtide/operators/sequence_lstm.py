"""A recurrent network with memory: one LSTM layer reads several days in order, one linear output follows.

For the days x_1 ... x_T, from h_0 = c_0 = 0 (Hochreiter and Schmidhuber, 1997; Gers et al., 2000):

    i, f, o = sigmoid(x_t W + h_{t-1} U + b)   input, forget and output gate, each with its own weights
    g = tanh(x_t W + h_{t-1} U + b)            what the cell may take in
    c_t = f * c_{t-1} + i * g
    h_t = o * tanh(c_t)
    prediction = h_T . v + a

Gradients go back through all days, and Adam (Kingma and Ba, 2015) minimises the squared error.  The series are
trained side by side on the executors, one network each and several in one array operation; a series holds one
example a day at most.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNITS = 10
BATCH_SIZE = 20
EPOCHS = 30
LEARNING_RATE = 0.001
SEED = 7
NETWORKS = 16           # trained side by side, about

Weights = dict[str, np.ndarray]

TRAINED = [
    T.StructField("weights", T.MapType(T.StringType(), T.ArrayType(T.ArrayType(T.DoubleType())))),
    T.StructField("losses", T.ArrayType(T.DoubleType())),
    T.StructField("test", T.ArrayType(T.StructType([T.StructField("trade_date", T.DateType()), T.StructField("prediction_s", T.DoubleType())]))),
]


def sigmoid(a: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-a))


def initial_weights(rng: np.random.Generator, inputs: int, units: int = UNITS) -> Weights:
    """Uniform input and output weights, orthogonal recurrent ones; the forget gate begins open."""
    width, bias = np.sqrt(6.0 / (inputs + 4 * units)), np.zeros((1, 4 * units))
    bias[0, units:2 * units] = 1.0
    recurrent = np.linalg.qr(rng.normal(size=(4 * units, units)))[0].T
    out = np.sqrt(6.0 / (units + 1))
    return {"W": rng.uniform(-width, width, (inputs, 4 * units)), "U": recurrent, "b": bias,
            "v": rng.uniform(-out, out, (units, 1)), "a": np.zeros((1, 1))}


def forward(w: Weights, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Predictions for ``x`` (example, day, feature), and what each day leaves for the way back.

    Weights and ``x`` may have one more axis in front, for networks side by side.
    """
    units = w["v"].shape[-2]
    h = c = np.zeros((*x.shape[:-2], units), w["U"].dtype)
    days = []
    for entering in np.moveaxis(x, -2, 0) @ w["W"] + w["b"]:
        both = entering + h @ w["U"]
        gates, g = sigmoid(both[..., :3 * units]), np.tanh(both[..., 3 * units:])
        before, c = c, gates[..., units:2 * units] * c + gates[..., :units] * g
        days.append((h, before, gates, g, np.tanh(c)))
        h = gates[..., 2 * units:] * days[-1][-1]
    days.append(h)
    return (h @ w["v"] + w["a"])[..., 0], days


def loss_and_gradients(w: Weights, x: np.ndarray, y: np.ndarray, real: np.ndarray | float = 1.0) -> tuple[np.ndarray, Weights]:
    """Mean squared error and its gradients over the examples where ``real`` is 1; the others, with 0, only fill up."""
    units = w["v"].shape[-2]
    predicted, (*days, last) = forward(w, x)
    real = np.broadcast_to(real, y.shape)
    error, count = ((predicted - y) * real)[..., None], real.sum(axis=-1, dtype=y.dtype)[..., None, None]
    back = 2.0 * error / count
    dh, dc, changes = back @ w["v"].swapaxes(-1, -2), 0.0, []
    for h, before, gates, g, squashed in reversed(days):
        i, f, o = gates[..., :units], gates[..., units:2 * units], gates[..., 2 * units:]
        dc = dc + dh * o * (1 - squashed * squashed)
        change = np.empty((*h.shape[:-1], 4 * units), h.dtype)
        change[..., :units], change[..., units:2 * units], change[..., 2 * units:3 * units] = dc * g, dc * before, dh * squashed
        change[..., :3 * units] *= gates * (1 - gates)
        change[..., 3 * units:] = dc * i * (1 - g * g)
        changes.append(change)
        dh, dc = change @ w["U"].swapaxes(-1, -2), dc * f

    def all_days(values: np.ndarray) -> np.ndarray:
        return values.reshape(*values.shape[:-3], -1, values.shape[-1])

    changes = all_days(np.stack(changes[::-1], axis=-3))
    grads = {"W": all_days(x.swapaxes(-3, -2)).swapaxes(-1, -2) @ changes,
             "U": all_days(np.stack([day[0] for day in days], axis=-3)).swapaxes(-1, -2) @ changes,
             "b": changes.sum(axis=-2, keepdims=True), "v": last.swapaxes(-1, -2) @ back, "a": back.sum(axis=-2, keepdims=True)}
    return (error ** 2).sum(axis=(-2, -1)) / count[..., 0, 0], grads


def fit_side_by_side(series: Sequence[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = LEARNING_RATE,
                     batch_size: int = BATCH_SIZE) -> list[tuple[Weights, list[float]]]:
    """A network for each (x, y, seed): trained weights, and the mean squared error over its examples after each epoch.

    All networks take a step at once, in single precision.  Batches are filled up to the same size, so a network comes out the
    same whichever others it is trained with.
    """
    order = sorted(range(len(series)), key=lambda k: -len(series[k][1]))  # the shorter ones end an epoch first
    sizes = np.array([len(series[k][1]) for k in order])
    x = np.zeros((len(series), sizes[0], *series[0][0].shape[1:]), np.float32)
    y = np.zeros((len(series), sizes[0]), np.float32)
    for at, k in enumerate(order):
        x[at, :sizes[at]], y[at, :sizes[at]] = series[k][:2]
    chance = [np.random.default_rng(series[k][2]) for k in order]
    first = [initial_weights(rng, x.shape[-1]) for rng in chance]
    w = {name: np.stack([one[name] for one in first]).astype(np.float32) for name in first[0]}
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    steps, losses = np.zeros((len(series), 1, 1)), [[] for _ in series]
    picked = np.zeros((len(series), -(-sizes[0] // batch_size) * batch_size), np.int64)
    for _ in range(epochs):
        for at, rng in enumerate(chance):
            picked[at, :sizes[at]] = rng.permutation(sizes[at])
        for start in range(0, sizes[0], batch_size):
            n = int((sizes > start).sum())
            rows, real = picked[:n, start:start + batch_size], np.arange(start, start + batch_size) < sizes[:n, None]
            steps[:n] += 1
            own, each = {name: value[:n] for name, value in w.items()}, np.arange(n)[:, None]
            small, large = (np.float32(1 - keep ** steps[:n]) for keep in (0.9, 0.999))
            for name, grad in loss_and_gradients(own, x[each, rows], y[each, rows], real)[1].items():
                mean[name][:n] += 0.1 * (grad - mean[name][:n])
                square[name][:n] += 0.001 * (grad ** 2 - square[name][:n])
                own[name] -= rate * mean[name][:n] / small / (np.sqrt(square[name][:n] / large) + 1e-7)
        for at, size in enumerate(sizes):
            predicted = forward({name: value[at] for name, value in w.items()}, x[at, :size])[0]
            losses[at].append(float(((predicted - y[at, :size]) ** 2).mean()))
    found = {k: ({name: value[at] for name, value in w.items()}, losses[at]) for at, k in enumerate(order)}
    return [found[k] for k in range(len(series))]


def fit(x: np.ndarray, y: np.ndarray, seed: int, epochs: int = EPOCHS, rate: float = LEARNING_RATE,
        batch_size: int = BATCH_SIZE) -> tuple[Weights, list[float]]:
    """Trained weights, and the mean squared error over the examples after each epoch."""
    return fit_side_by_side([(x, y, seed)], epochs, rate, batch_size)[0]


def train_sequences(examples: DataFrame, keys: Sequence[str] = ("symbol",), epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """One network per group of ``examples`` that has both train and test ones: its weights, losses and test predictions.

    ``examples`` hold ``trade_date``, ``split``, ``seq`` (days of features) and ``label``.  A group's seed comes from its
    key and its rows are sorted first, so the result doesn't depend on how the input is divided.
    """
    keys = list(keys)
    fields = [field for field in examples.schema.fields if field.name in keys]
    columns = [field.name for field in [*fields, *TRAINED]]

    def train_group(rows: pd.DataFrame) -> pd.DataFrame:
        series, tests = [], []
        for _, own in rows.sort_values("trade_date").groupby(keys, dropna=False):
            train, test = own[own["split"] == "train"], own[own["split"] == "test"]
            if len(train) and len(test):
                x, x_test = (np.array([[list(day) for day in seq] for seq in part["seq"]], np.float32) for part in (train, test))
                key = [own[k].iloc[0] for k in keys]
                series.append((x, train["label"].to_numpy(float), zlib.crc32("|".join(map(str, [seed, *key])).encode())))
                tests.append((key, test["trade_date"], x_test))
        trained = []
        for (key, days, x_test), (w, losses) in zip(tests, fit_side_by_side(series, epochs) if series else []):
            predicted = [{"trade_date": day, "prediction_s": float(p)} for day, p in zip(days, forward(w, x_test)[0])]
            trained.append([*key, {name: value.tolist() for name, value in w.items()}, losses, predicted])
        return pd.DataFrame(trained, columns=columns)

    # A few series are little data but long work: deal them out to all cores.  Many are trained some at a time.
    tasks = 4 * examples.sparkSession.sparkContext.defaultParallelism
    groups = max(tasks, examples.select(*keys).distinct().count() // NETWORKS)
    group = F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("series_group")
    needed = examples.select(group, *keys, "trade_date", "split", "seq", "label").repartition(tasks, "series_group")
    return needed.groupBy("series_group").applyInPandas(train_group, T.StructType([*fields, *TRAINED]))
