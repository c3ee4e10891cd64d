"""Least squares per symbol from sufficient statistics.

Per symbol, Spark aggregates the row count, the means and the population covariances of the
features and the label -- partial aggregates combined map-side, so no symbol's rows ever gather in
one task.  The small normal equations (one row per symbol) are then solved in a vectorised pandas
UDF:

    C b = c_xy          (C: feature covariances, c_xy: feature-label covariances)
    intercept = mean(y) - b . mean(x)

Features are standardised before solving.  A constant feature gets coefficient 0 (its variance is
0, so it cannot explain anything), which is what a regression library does; ``rank`` reports how
many features were independent, so callers that need a unique minimiser can reject rank-deficient
fits.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINEAR_FEATURES = ("open", "volume", "sentiment_score")

SEED = 42
TRAIN_PROBABILITY = 0.8

_SOLUTION = T.StructType([
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefs", T.ArrayType(T.DoubleType())),
    T.StructField("rank", T.IntegerType()),
])


def random_split(df: DataFrame, keys: Sequence[str], seed: int = SEED, p_train: float = TRAIN_PROBABILITY) -> Column:
    """'train' with probability ``p_train``, from a hash of the seed and the row's keys only.

    The draw depends on nothing else, so it is the same however the data are partitioned,
    ordered or re-run.
    """
    bits = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    return F.when(u < p_train, F.lit("train")).otherwise(F.lit("test"))


def moments(df: DataFrame, by: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """Row count, means and covariances per group: the sufficient statistics of least squares."""
    cols = [*features, label]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"mean__{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"cov__{a}__{b}"))
    return df.groupBy(*by).agg(*aggs)


def normal_equation_solver():
    """The per-row solver, built here so that Spark ships it to Python workers by value."""
    import numpy as np
    import pandas as pd

    def _solve_rows(n: pd.Series, means: pd.DataFrame, covs: pd.DataFrame, p: int) -> pd.DataFrame:
        out_i, out_b, out_r = [], [], []
        for k in range(len(n)):
            cov = covs.iloc[k].to_numpy(dtype=float)
            mean = means.iloc[k].to_numpy(dtype=float)
            full = np.zeros((p + 1, p + 1))
            idx = 0
            for i in range(p + 1):
                for j in range(i, p + 1):
                    full[i, j] = full[j, i] = cov[idx]
                    idx += 1
            cxx, cxy = full[:p, :p], full[:p, p]
            sd = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
            live = sd > 1e-12 * np.maximum(1.0, np.abs(mean[:p]))
            coefs = np.zeros(p)
            rank = 0
            if live.any():
                s = sd[live]
                corr = cxx[np.ix_(live, live)] / np.outer(s, s)
                rank = int(np.linalg.matrix_rank(corr, tol=1e-10))
                beta = np.linalg.pinv(corr, rcond=1e-10) @ (cxy[live] / s)
                coefs[live] = beta / s
            out_i.append(float(mean[p] - coefs @ mean[:p]))
            out_b.append(coefs.tolist())
            out_r.append(rank)
        return pd.DataFrame({"intercept": out_i, "coefs": out_b, "rank": out_r})

    return _solve_rows


def solve(stats: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Add ``intercept``, ``coef_<feature>`` and ``rank`` to a table of :func:`moments`."""
    cols = [*features, label]
    mean_cols = [f"mean__{c}" for c in cols]
    cov_cols = [f"cov__{a}__{b}" for i, a in enumerate(cols) for b in cols[i:]]
    p = len(features)
    solve_rows = normal_equation_solver()

    @F.pandas_udf(_SOLUTION)
    def _solve(n: pd.Series, *rest: pd.Series) -> pd.DataFrame:
        means = pd.concat(rest[:len(mean_cols)], axis=1)
        covs = pd.concat(rest[len(mean_cols):], axis=1)
        return solve_rows(n, means, covs, p)

    solved = stats.withColumn("_sol", _solve(F.col("n"), *[F.col(c) for c in mean_cols + cov_cols]))
    return solved.select(
        "*", F.col("_sol.intercept").alias("intercept"),
        *[F.col("_sol.coefs")[i].alias(f"coef_{f}") for i, f in enumerate(features)],
        F.col("_sol.rank").alias("rank")).drop("_sol")


def fitted_value(features: Sequence[str]) -> Column:
    """``intercept + sum(coef * x)`` of a row that holds its group's coefficients."""
    value = F.col("intercept")
    for f in features:
        value = value + F.col(f"coef_{f}") * F.col(f).cast("double")
    return value


def predict(df: DataFrame, model: DataFrame, by: Sequence[str], features: Sequence[str],
            name: str = "prediction") -> DataFrame:
    """Join each row to its group's coefficients and add ``intercept + sum(coef * x)``."""
    coefs = model.select(*by, "intercept", *[f"coef_{f}" for f in features])
    return df.join(coefs, list(by), "inner").withColumn(name, fitted_value(features))


def rmse(df: DataFrame, by: Sequence[str], label: str = "close", prediction: str = "prediction") -> DataFrame:
    """Root mean squared error per group, in the label's units."""
    err = F.col(prediction) - F.col(label)
    return df.groupBy(*by).agg(F.sqrt(F.avg(err * err)).alias("rmse"))
