"""Reference SQL (DuckDB dialect) stating what the series and linear-model jobs return."""

from __future__ import annotations

from moodtide.plans.prices_sql import CURRENT_BARS_CTE, DAILY_SENTIMENT_PRICES_CTE

LEAD_CLOSE_LABELS = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, trade_date, close, n1 AS close_next_1, n2 AS close_next_2, n3 AS close_next_3 FROM (
  SELECT *, lead(close, 1) OVER w AS n1, lead(close, 2) OVER w AS n2, lead(close, 3) OVER w AS n3,
         lead(trade_date, 3) OVER w AS d3
  FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)) WHERE d3 IS NOT NULL"""

SHIFT_CLOSE_TARGET = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, trade_date, open, high, low, volume, t AS target_close FROM (
  SELECT *, lead(close, 5) OVER w AS t, lead(trade_date, 5) OVER w AS d5
  FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)) WHERE d5 IS NOT NULL"""

SPLIT_CTE = f"""{DAILY_SENTIMENT_PRICES_CTE},
series AS (
  SELECT * FROM dsp
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN row_no <= n_train THEN 'train' ELSE 'test' END AS split FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)::BIGINT AS row_no,
           ceil(count(*) OVER (PARTITION BY symbol) * 0.8)::BIGINT AS n_train
    FROM series)
),
trainrange AS (
  SELECT symbol,
    min(open) AS lo_open, max(open) AS hi_open, min(high) AS lo_high, max(high) AS hi_high,
    min(low) AS lo_low, max(low) AS hi_low, min(close) AS lo_close, max(close) AS hi_close,
    min(volume)::DOUBLE AS lo_volume, max(volume)::DOUBLE AS hi_volume,
    min(sentiment_score) AS lo_sent, max(sentiment_score) AS hi_sent
  FROM split WHERE split = 'train' GROUP BY symbol
),
scaled AS (
  SELECT s.symbol, s.trade_date, s.split,
    (s.open - lo_open) / CASE WHEN hi_open = lo_open THEN 1 ELSE hi_open - lo_open END AS open_s,
    (s.high - lo_high) / CASE WHEN hi_high = lo_high THEN 1 ELSE hi_high - lo_high END AS high_s,
    (s.low - lo_low) / CASE WHEN hi_low = lo_low THEN 1 ELSE hi_low - lo_low END AS low_s,
    (s.volume - lo_volume) / CASE WHEN hi_volume = lo_volume THEN 1 ELSE hi_volume - lo_volume END AS volume_s,
    (s.sentiment_score - lo_sent) / CASE WHEN hi_sent = lo_sent THEN 1 ELSE hi_sent - lo_sent END AS sentiment_s,
    (s.close - lo_close) / CASE WHEN hi_close = lo_close THEN 1 ELSE hi_close - lo_close END AS close_s
  FROM split s JOIN trainrange t ON s.symbol = t.symbol
)"""

CHRONO_SPLIT = f"WITH {SPLIT_CTE}\nSELECT symbol, trade_date, row_no, split FROM split"

NUMBER_TEST_ROWS = f"WITH {SPLIT_CTE}\nSELECT symbol, trade_date, (row_no - n_train)::BIGINT AS test_no FROM split WHERE split = 'test'"

SPLIT_MINMAX_STATS = f"""WITH {SPLIT_CTE}
SELECT symbol, split, feature, min(v) AS min_value, max(v) AS max_value FROM (
  UNPIVOT (SELECT symbol, split, open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low,
                  close::DOUBLE AS close, volume::DOUBLE AS volume, sentiment_score::DOUBLE AS sentiment_score
           FROM split)
  ON open, high, low, close, volume, sentiment_score INTO NAME feature VALUE v)
GROUP BY symbol, split, feature"""

SCALE_SERIES_FEATURES = f"WITH {SPLIT_CTE}\nSELECT * FROM scaled"

FEATURE_SERIES_LONG = f"""WITH {SPLIT_CTE}
SELECT symbol, trade_date, feature, value FROM (
  UNPIVOT (SELECT symbol, trade_date, open_s AS open, high_s AS high, low_s AS low, volume_s AS volume,
                  sentiment_s AS sentiment FROM scaled WHERE split = 'train')
  ON open, high, low, volume, sentiment INTO NAME feature VALUE value)"""

LOOKBACK_WINDOWS = f"""WITH {SPLIT_CTE},
lb AS (SELECT * FROM (VALUES ('3m', 3), ('1y', 12), ('2y', 24)) AS t(lookback, months)),
last AS (SELECT symbol, max(trade_date) AS last_date FROM series GROUP BY symbol)
SELECT s.symbol, lb.lookback, count(*)::BIGINT AS n_rows, min(s.trade_date) AS first_date, max(s.trade_date) AS last_date
FROM series s JOIN last l ON s.symbol = l.symbol CROSS JOIN lb
WHERE s.trade_date >= CAST(l.last_date - to_months(lb.months) AS DATE)
GROUP BY s.symbol, lb.lookback"""

ASSEMBLE_FEATURE_VECTORS = f"""WITH {DAILY_SENTIMENT_PRICES_CTE}
SELECT symbol, trade_date,
       CASE WHEN open IS NOT NULL AND volume IS NOT NULL THEN [open, volume::DOUBLE, sentiment_score] END AS features,
       close AS label, open IS NOT NULL AND volume IS NOT NULL AS valid
FROM dsp"""

MODEL_ROWS_CTE = f"""{DAILY_SENTIMENT_PRICES_CTE},
model AS (SELECT * FROM dsp WHERE open IS NOT NULL AND volume IS NOT NULL AND close IS NOT NULL)"""

MINMAX_SCALED_FEATURES = f"""WITH {MODEL_ROWS_CTE},
r AS (SELECT symbol, min(open) AS a0, max(open) AS b0, min(volume)::DOUBLE AS a1, max(volume)::DOUBLE AS b1,
             min(sentiment_score) AS a2, max(sentiment_score) AS b2 FROM model GROUP BY symbol)
SELECT m.symbol, m.trade_date,
  [CASE WHEN b0 = a0 THEN 0.5 ELSE (open - a0) / (b0 - a0) END,
   CASE WHEN b1 = a1 THEN 0.5 ELSE (volume - a1) / (b1 - a1) END,
   CASE WHEN b2 = a2 THEN 0.5 ELSE (sentiment_score - a2) / (b2 - a2) END] AS scaled,
  m.close AS label
FROM model m JOIN r ON m.symbol = r.symbol"""

def least_squares_cte(rows: str, label: str, keys: str = "symbol") -> str:
    """CTEs m (moments) and b (unique fits) of ``label`` on the three features, by Cramer's rule on their correlations."""
    return f"""m AS (
  SELECT {keys}, count(*) AS n,
    avg(open) AS m1, avg(volume::DOUBLE) AS m2, avg(sentiment_score) AS m3, avg({label}) AS my,
    covar_pop(open, open) AS c11, covar_pop(open, volume::DOUBLE) AS c12, covar_pop(open, sentiment_score) AS c13,
    covar_pop(volume::DOUBLE, volume::DOUBLE) AS c22, covar_pop(volume::DOUBLE, sentiment_score) AS c23,
    covar_pop(sentiment_score, sentiment_score) AS c33,
    covar_pop(open, {label}) AS c1y, covar_pop(volume::DOUBLE, {label}) AS c2y, covar_pop(sentiment_score, {label}) AS c3y
  FROM {rows} GROUP BY {keys}
),
r AS (
  SELECT *, sqrt(c11) AS s1, sqrt(c22) AS s2, sqrt(c33) AS s3 FROM m
),
k AS (
  SELECT *,
    CASE WHEN s1 > 0 AND s2 > 0 AND s3 > 0 THEN c12 / (s1 * s2) END AS r12,
    CASE WHEN s1 > 0 AND s2 > 0 AND s3 > 0 THEN c13 / (s1 * s3) END AS r13,
    CASE WHEN s1 > 0 AND s2 > 0 AND s3 > 0 THEN c23 / (s2 * s3) END AS r23,
    c1y / nullif(s1, 0) AS g1, c2y / nullif(s2, 0) AS g2, c3y / nullif(s3, 0) AS g3
  FROM r
),
d AS (
  SELECT *, 1 + 2 * r12 * r13 * r23 - r12 * r12 - r13 * r13 - r23 * r23 AS det FROM k
),
b AS (
  SELECT {keys}, n, my, m1, m2, m3, s1, s2, s3, det,
    (g1 * (1 - r23 * r23) - r12 * (g2 - r23 * g3) + r13 * (g2 * r23 - g3)) / det AS z1,
    ((g2 - r23 * g3) - g1 * (r12 - r13 * r23) + r13 * (r12 * g3 - r13 * g2)) / det AS z2,
    ((g3 - r23 * g2) - r12 * (r12 * g3 - r13 * g2) + g1 * (r12 * r23 - r13)) / det AS z3
  FROM d WHERE det > 1e-10 AND n >= 4
)"""


LINEAR_COEFFICIENTS = f"""WITH {MODEL_ROWS_CTE},
{least_squares_cte("model", "close")}
SELECT m.symbol, m.n::BIGINT AS n_rows,
       b.my - (b.z1 / b.s1) * b.m1 - (b.z2 / b.s2) * b.m2 - (b.z3 / b.s3) * b.m3 AS intercept,
       b.z1 / b.s1 AS coef_open, b.z2 / b.s2 AS coef_volume, b.z3 / b.s3 AS coef_sentiment
FROM m LEFT JOIN b ON m.symbol = b.symbol"""


# The model knows no day from 2023 on; the delivered scores of those days are put into it.
STREAM_CLOSE_ESTIMATES = f"""WITH coefficients AS (
  WITH {MODEL_ROWS_CTE},
  earlier AS (SELECT * FROM model WHERE trade_date < DATE '2023-01-01'),
  {least_squares_cte("earlier", "close")}
  SELECT symbol, my - z1 / s1 * m1 - z2 / s2 * m2 - z3 / s3 * m3 AS intercept, z1 / s1 AS a, z2 / s2 AS b, z3 / s3 AS c FROM b),
{CURRENT_BARS_CTE},
days AS (
  SELECT symbol, CAST(timezone('UTC', created_time) AS DATE) AS trade_date, sum(score::DOUBLE) AS sentiment_score, count(*)::BIGINT AS n_scores
  FROM score_feed WHERE score IS NOT NULL AND created_time >= TIMESTAMPTZ '2023-01-01 00:00:00+00' GROUP BY ALL)
SELECT symbol, trade_date, sentiment_score, n_scores, intercept + a * open + b * volume + c * sentiment_score AS estimate
FROM days JOIN cur USING (symbol, trade_date) JOIN coefficients USING (symbol)
WHERE open IS NOT NULL AND volume IS NOT NULL AND intercept IS NOT NULL"""

# For every month, one fit on all pairs of a row and the next one that were known before the month began.
WALK_FORWARD_CLOSE_FORECAST = f"""WITH {MODEL_ROWS_CTE},
labelled AS (
  SELECT *, date_trunc('month', trade_date) AS month, lead(close) OVER w AS next_close, lead(trade_date) OVER w AS next_date
  FROM model WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
months AS (SELECT DISTINCT symbol, month AS fit_month FROM labelled),
training AS (SELECT l.*, fit_month FROM labelled l JOIN months t ON l.symbol = t.symbol AND l.next_date < t.fit_month),
{least_squares_cte("training", "next_close", "symbol, fit_month")}
SELECT l.symbol, l.trade_date, l.next_close, coalesce(m.n, 0)::BIGINT AS n_train,
       my + z1 / s1 * (open - m1) + z2 / s2 * (volume - m2) + z3 / s3 * (sentiment_score - m3) AS prediction
FROM labelled l LEFT JOIN (SELECT symbol, fit_month, n FROM m) m ON l.symbol = m.symbol AND l.month = m.fit_month
LEFT JOIN b ON l.symbol = b.symbol AND l.month = b.fit_month"""

BACKTEST_FORECASTS = f"""WITH forecasts AS ({WALK_FORWARD_CLOSE_FORECAST}),
{CURRENT_BARS_CTE}
SELECT symbol, count(*)::BIGINT AS n_days, count(*) FILTER (prediction > close)::BIGINT AS n_held,
       coalesce(product(next_close / close) FILTER (prediction > close), 1.0) AS growth_held, product(next_close / close) AS growth_all
FROM forecasts JOIN cur USING (symbol, trade_date)
WHERE prediction IS NOT NULL AND close > 0 AND next_close > 0 AND NOT isnan(close) AND NOT isnan(next_close)
GROUP BY symbol"""

SENTIMENT_EFFECT_BY_HORIZON = f"""WITH {DAILY_SENTIMENT_PRICES_CTE},
priced AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS k FROM dsp WHERE close > 0 AND NOT isnan(close)),
horizons AS (SELECT unnest([1, 2, 3, 5])::INTEGER AS horizon),
moves AS (
  SELECT horizon, a.symbol, a.sentiment_score AS s, b.close / a.close - 1 AS m
  FROM horizons CROSS JOIN priced a JOIN priced b ON a.symbol = b.symbol AND b.k = a.k + horizon),
centred AS (
  SELECT horizon, symbol, s - avg(s) OVER w AS s, m - avg(m) OVER w AS m FROM moves WINDOW w AS (PARTITION BY horizon, symbol))
SELECT horizon, count(DISTINCT symbol)::BIGINT AS n_symbols, count(symbol)::BIGINT AS n_rows,
       sum(s * m) / nullif(sum(s * s), 0) AS effect, sum(s * m) / nullif(sqrt(sum(s * s) * sum(m * m)), 0) AS correlation
FROM horizons LEFT JOIN centred USING (horizon) GROUP BY horizon"""
