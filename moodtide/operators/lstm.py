"""A small recurrent network per series: one LSTM layer over a single time step, one linear output.

With one time step and a zero initial state, the forget gate and the recurrent weights never
act, so the network is (for input x of 5 features and 10 units):

    c = sigmoid(x Wi + bi) * tanh(x Wc + bc)
    h = sigmoid(x Wo + bo) * tanh(c)
    prediction = h . v + b

Training runs per (symbol, look-back) series in ``applyInPandas``: a series is one row per trading
day, so a group is bounded by the calendar, and the work spreads over as many tasks as there are
series.  The optimiser is Adam (Kingma and Ba, 2015) on mean squared error with shuffled
mini-batches; the initial weights are Glorot-uniform; each group's seed is derived from the run
seed and the group's key, so results do not depend on partitioning.

Prediction with given weights is also available as a plain Spark expression
(:func:`prediction_expression`), used for formula-defined weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNITS = 10
N_INPUTS = 5
BATCH_SIZE = 20
LEARNING_RATE = 0.001
SEED = 7

PARAM_NAMES = ("W_i", "W_c", "W_o", "b_i", "b_c", "b_o", "v", "b")


def lstm_kernels():
    """Forward pass, gradients, training and prediction in NumPy.

    Built inside a function so that Spark ships them to Python workers by value.
    """
    import zlib

    import numpy as np

    def sigmoid(a):
        return 1.0 / (1.0 + np.exp(-a))

    def init_params(rng, n_inputs=N_INPUTS, units=UNITS):
        lim = np.sqrt(6.0 / (n_inputs + 4 * units))
        kernel = rng.uniform(-lim, lim, size=(n_inputs, 4 * units))
        dense_lim = np.sqrt(6.0 / (units + 1))
        return {
            "W_i": kernel[:, :units].copy(), "W_c": kernel[:, 2 * units:3 * units].copy(),
            "W_o": kernel[:, 3 * units:].copy(),
            "b_i": np.zeros(units), "b_c": np.zeros(units), "b_o": np.zeros(units),
            "v": rng.uniform(-dense_lim, dense_lim, size=units), "b": np.zeros(1),
        }

    def forward(params, x):
        gi = sigmoid(x @ params["W_i"] + params["b_i"])
        gc = np.tanh(x @ params["W_c"] + params["b_c"])
        go = sigmoid(x @ params["W_o"] + params["b_o"])
        c = gi * gc
        tc = np.tanh(c)
        h = go * tc
        y = h @ params["v"] + params["b"][0]
        return y, (gi, gc, go, tc, h)

    def loss_and_grads(params, x, y):
        pred, (gi, gc, go, tc, h) = forward(params, x)
        err = pred - y
        loss = float(np.mean(err * err))
        dy = 2.0 * err / len(y)
        grads = {"v": h.T @ dy, "b": np.array([dy.sum()])}
        dh = np.outer(dy, params["v"])
        da_o = dh * tc * go * (1.0 - go)
        dc = dh * go * (1.0 - tc * tc)
        da_i = dc * gc * gi * (1.0 - gi)
        da_c = dc * gi * (1.0 - gc * gc)
        for k, da in (("i", da_i), ("c", da_c), ("o", da_o)):
            grads[f"W_{k}"] = x.T @ da
            grads[f"b_{k}"] = da.sum(axis=0)
        return loss, grads

    def train(x, y, epochs, seed, batch_size=BATCH_SIZE, lr=LEARNING_RATE,
              beta1=0.9, beta2=0.999, eps=1e-7):
        rng = np.random.default_rng(seed)
        params = init_params(rng, x.shape[1])
        m = {k: np.zeros_like(v) for k, v in params.items()}
        s = {k: np.zeros_like(v) for k, v in params.items()}
        step = 0
        losses = []
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for start in range(0, len(y), batch_size):
                idx = order[start:start + batch_size]
                _, grads = loss_and_grads(params, x[idx], y[idx])
                step += 1
                for k in params:
                    m[k] = beta1 * m[k] + (1 - beta1) * grads[k]
                    s[k] = beta2 * s[k] + (1 - beta2) * grads[k] ** 2
                    m_hat = m[k] / (1 - beta1 ** step)
                    s_hat = s[k] / (1 - beta2 ** step)
                    params[k] = params[k] - lr * m_hat / (np.sqrt(s_hat) + eps)
            pred, _ = forward(params, x)
            losses.append(float(np.mean((pred - y) ** 2)))
        return params, losses

    def group_seed(seed, key):
        return zlib.crc32(f"{seed}|{'|'.join(str(k) for k in key)}".encode())

    return {"forward": forward, "loss_and_grads": loss_and_grads, "train": train,
            "init_params": init_params, "group_seed": group_seed}


def fixed_weights(units: int = UNITS, n_inputs: int = N_INPUTS) -> dict:
    """Weights set by formula, for checking prediction without training.

    W_k[j][u] = ((k + (j+1)(u+1)) mod 7 - 3) / 10 for gates k = 0 (input), 1 (cell), 2 (output);
    biases 0; output weights v_u = ((u mod 3) - 1) / 2; output bias 0.1.
    """
    def gate(k: int) -> list[list[float]]:
        return [[((k + (j + 1) * (u + 1)) % 7 - 3) / 10 for u in range(units)] for j in range(n_inputs)]

    return {"W_i": gate(0), "W_c": gate(1), "W_o": gate(2),
            "b_i": [0.0] * units, "b_c": [0.0] * units, "b_o": [0.0] * units,
            "v": [((u % 3) - 1) / 2 for u in range(units)], "b": [0.1]}


def _sigmoid(a: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-a))


def prediction_expression(inputs: Sequence[Column], weights: dict) -> Column:
    """The one-step network's output for literal ``weights`` as a Spark expression."""
    units = len(weights["v"])
    out = F.lit(float(weights["b"][0]))
    for u in range(units):
        def act(name: str, bias: str) -> Column:
            a = F.lit(float(weights[bias][u]))
            for j, x in enumerate(inputs):
                a = a + x * F.lit(float(weights[name][j][u]))
            return a
        c = _sigmoid(act("W_i", "b_i")) * F.tanh(act("W_c", "b_c"))
        h = _sigmoid(act("W_o", "b_o")) * F.tanh(c)
        out = out + h * F.lit(float(weights["v"][u]))
    return out


TRAINED = T.StructType([
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("params", T.ArrayType(T.StructType([
        T.StructField("param", T.StringType()), T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()), T.StructField("value", T.DoubleType())]))),
    T.StructField("losses", T.ArrayType(T.DoubleType())),
    T.StructField("test", T.ArrayType(T.StructType([
        T.StructField("trade_date", T.DateType()), T.StructField("prediction_s", T.DoubleType())]))),
])


def train_series(df: DataFrame, keys: Sequence[str], inputs: Sequence[str], label: str,
                 epochs: Column | int, seed: int = SEED) -> DataFrame:
    """Train one network per ``keys`` group on its 'train' rows; predict its 'test' rows.

    ``df`` holds scaled rows with ``trade_date``, ``split``, the ``inputs`` and the ``label``.
    Returns one row per group: ``keys``, n_train, n_test, params (long form), losses (per epoch,
    MSE over the training rows) and test predictions (scaled).
    """
    keys = list(keys)
    inputs = list(inputs)
    kernels = lstm_kernels()
    epoch_col = epochs if isinstance(epochs, Column) else F.lit(int(epochs))
    prepared = df.select(*keys, "trade_date", "split", *inputs, label, epoch_col.cast("int").alias("_epochs"))
    key_fields = [f for f in prepared.schema.fields if f.name in keys]
    out_schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in key_fields], *TRAINED.fields])

    def fit(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("trade_date")
        key = [pdf[k].iloc[0] for k in keys]
        train_rows = pdf[pdf["split"] == "train"]
        test_rows = pdf[pdf["split"] == "test"]
        x = train_rows[inputs].to_numpy(dtype=float)
        y = train_rows[label].to_numpy(dtype=float)
        epochs_n = int(pdf["_epochs"].iloc[0])
        params, losses = kernels["train"](x, y, epochs_n, kernels["group_seed"](seed, key))
        pred, _ = kernels["forward"](params, test_rows[inputs].to_numpy(dtype=float))
        flat = []
        for name, value in params.items():
            arr = np.atleast_2d(value) if value.ndim == 2 else value.reshape(1, -1)
            for r in range(arr.shape[0]):
                for c in range(arr.shape[1]):
                    flat.append({"param": name, "row": r, "col": c, "value": float(arr[r, c])})
        test = [{"trade_date": d, "prediction_s": float(p)} for d, p in zip(test_rows["trade_date"], pred)]
        row = {k: v for k, v in zip(keys, key)}
        row.update({"n_train": len(train_rows), "n_test": len(test_rows), "params": flat,
                    "losses": losses, "test": test})
        return pd.DataFrame([row])

    return prepared.groupBy(*keys).applyInPandas(fit, out_schema)
