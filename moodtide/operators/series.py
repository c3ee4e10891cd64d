"""Per-symbol daily series: labels from later rows, splits, look-backs and 0-to-1 scaling.

Every window is partitioned by ``symbol`` and ordered by ``trade_date``.  A symbol's series has one
row per trading day, so a window partition is bounded by the calendar (about 252 rows a year), not
by the data volume; more data means more symbols, i.e. more partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def by_day(keys: Sequence[str] = ("symbol",)) -> Window:
    """Rows of one series (by default one symbol) in date order."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def whole_symbol(keys: Sequence[str] = ("symbol",)) -> Window:
    """All rows of one series (by default one symbol), unordered."""
    return Window.partitionBy(*keys)


SERIES_VALUES = ("open", "high", "low", "close", "volume")
SERIES_FEATURES = ("open", "high", "low", "close", "volume", "sentiment_score")

# Look-backs of the recurrent model: name and calendar months.
LOOKBACKS = (("3m", 3), ("1y", 12), ("2y", 24))

TRAIN_FRACTION = Decimal("0.8")


def series_rows(daily: DataFrame) -> DataFrame:
    """Rows of the daily table with no null among open, high, low, close and volume."""
    cond = F.lit(True)
    for c in SERIES_VALUES:
        cond = cond & F.col(c).isNotNull()
    return daily.where(cond)


def model_rows(daily: DataFrame) -> DataFrame:
    """Rows usable by the linear model: open, volume and close not null."""
    return daily.where(F.col("open").isNotNull() & F.col("volume").isNotNull() & F.col("close").isNotNull())


def lead_labels(bars: DataFrame, col: str = "close", steps: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """``{col}_next_k``: the value k rows later; rows without ``max(steps)`` later rows dropped."""
    out = bars
    for k in steps:
        out = out.withColumn(f"{col}_next_{k}", F.lead(col, k).over(by_day()))
    return (out.withColumn("_has_later", F.lead("trade_date", max(steps)).over(by_day()).isNotNull())
            .where("_has_later").drop("_has_later"))


def shift_target(bars: DataFrame, col: str = "close", steps: int = 5, name: str = "target_close") -> DataFrame:
    """Each row with the value ``steps`` rows later as ``name``; the last ``steps`` rows dropped.

    The filter is on the later row's existence, so a real null close survives as a null target.
    """
    return (bars.withColumn(name, F.lead(col, steps).over(by_day()))
            .withColumn("_has_later", F.lead("trade_date", steps).over(by_day()).isNotNull())
            .where("_has_later").drop("_has_later"))


def chrono_split(series: DataFrame, fraction: Decimal = TRAIN_FRACTION,
                 keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """``row_no`` in date order and ``split``: the first ceil(fraction * n) rows 'train', the rest 'test'.

    The product is taken in decimal arithmetic: in binary floating point 0.8 * 35 exceeds 28.
    """
    n = F.count(F.lit(1)).over(whole_symbol(keys)).cast("decimal(20,0)")
    n_train = F.ceil(n * F.lit(Decimal(fraction)))
    return (series.withColumn("row_no", F.row_number().over(by_day(keys)).cast("bigint"))
            .withColumn("n_train", n_train.cast("bigint"))
            .withColumn("split", F.when(F.col("row_no") <= F.col("n_train"), "train").otherwise("test")))


def number_test_rows(split: DataFrame) -> DataFrame:
    """``test_no``: 1-based place among the symbol's test rows in date order."""
    return (split.where(F.col("split") == "test")
            .withColumn("test_no", (F.col("row_no") - F.col("n_train")).cast("bigint")))


def minmax_stats(df: DataFrame, by: Sequence[str], features: Sequence[str] = SERIES_FEATURES) -> DataFrame:
    """Long table (``*by``, feature, min_value, max_value): the state of a 0-to-1 scaler."""
    aggs = []
    for f in features:
        aggs += [F.min(F.col(f).cast("double")).alias(f"min__{f}"), F.max(F.col(f).cast("double")).alias(f"max__{f}")]
    wide = df.groupBy(*by).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"min__{f}").alias("min_value"), F.col(f"max__{f}").alias("max_value"))
        for f in features]))
    return wide.select(*by, stacked.alias("_s")).select(*by, "_s.feature", "_s.min_value", "_s.max_value")


def scale(x: Column, lo: Column, hi: Column, zero_range: str = "one") -> Column:
    """(x - lo) / (hi - lo).  A zero range divides by 1 (``"one"``) or gives 0.5 (``"half"``)."""
    rng = hi - lo
    if zero_range == "half":
        return F.when(rng == 0, F.lit(0.5)).otherwise((x - lo) / rng)
    return (x - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def unscale(p: Column, lo: Column, hi: Column) -> Column:
    """Inverse of :func:`scale` with a zero range counted as 1."""
    rng = hi - lo
    return p * F.when(rng == 0, F.lit(1.0)).otherwise(rng) + lo


def scale_by_train(split: DataFrame, features: Sequence[str] = SERIES_FEATURES,
                   suffix: dict[str, str] | None = None, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Scale each feature with the min and max of the symbol's 'train' rows (zero range as 1).

    The train range is a windowed min/max over the symbol partition that the split already
    uses, so scaling adds no shuffle.
    """
    names = suffix or {}
    out = split
    for f in features:
        x = F.col(f).cast("double")
        train_x = F.when(F.col("split") == "train", x)
        lo, hi = F.min(train_x).over(whole_symbol(keys)), F.max(train_x).over(whole_symbol(keys))
        out = out.withColumn(names.get(f, f"{f}_s"), scale(x, lo, hi))
    return out


def lookback_rows(series: DataFrame, lookbacks: Sequence[tuple[str, int]] = LOOKBACKS) -> DataFrame:
    """Each series row once per look-back whose window holds it, with a ``lookback`` column.

    A window holds the rows on or after the symbol's last date minus the look-back's months
    (``add_months`` clamps to the month's end).  The look-back table is a three-row literal.
    """
    last = F.max("trade_date").over(whole_symbol())
    with_last = series.withColumn("_last", last)
    lb = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(months).alias("months"))
                             for name, months in lookbacks]))
    expanded = with_last.withColumn("_lb", lb)
    return (expanded.where(F.col("trade_date") >= F.add_months("_last", -F.col("_lb.months")))
            .withColumn("lookback", F.col("_lb.name")).drop("_lb", "_last"))
