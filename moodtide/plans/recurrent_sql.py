"""Reference SQL (DuckDB dialect) for the deterministic recurrent-network outputs."""

from __future__ import annotations

from moodtide.operators.lstm import fixed_weights
from moodtide.plans.models_sql import SPLIT_CTE

_INPUTS = ("open_s", "high_s", "low_s", "volume_s", "sentiment_s")


def _prediction_sql(weights: dict) -> str:
    """The one-step network's output as a SQL expression over the scaled inputs."""
    def act(name: str, bias: str, u: int) -> str:
        terms = [f"{weights[bias][u]!r}"] + [f"{x} * {weights[name][j][u]!r}" for j, x in enumerate(_INPUTS)]
        return "(" + " + ".join(terms) + ")"

    def sig(a: str) -> str:
        return f"(1.0 / (1.0 + exp(-{a})))"

    parts = [repr(float(weights["b"][0]))]
    for u in range(len(weights["v"])):
        c = f"({sig(act('W_i', 'b_i', u))} * tanh({act('W_c', 'b_c', u)}))"
        h = f"({sig(act('W_o', 'b_o', u))} * tanh({c}))"
        parts.append(f"{h} * {weights['v'][u]!r}")
    return " + ".join(parts)


FIXED_PRED_CTE = f"""{SPLIT_CTE},
fixed AS (SELECT symbol, trade_date, close_s, {_prediction_sql(fixed_weights())} AS prediction_s
          FROM scaled WHERE split = 'test'),
ranges AS (
  SELECT symbol,
    min(CASE WHEN split = 'train' THEN close END) AS clo, max(CASE WHEN split = 'train' THEN close END) AS chi,
    min(CASE WHEN split = 'test' THEN open END) AS olo, max(CASE WHEN split = 'test' THEN open END) AS ohi
  FROM split GROUP BY symbol
),
unscaled AS (
  SELECT f.symbol, f.trade_date,
    f.prediction_s * CASE WHEN chi = clo THEN 1 ELSE chi - clo END + clo AS price_close,
    f.prediction_s * CASE WHEN ohi = olo THEN 1 ELSE ohi - olo END + olo AS price_open
  FROM fixed f JOIN ranges r ON f.symbol = r.symbol
)"""

LSTM_SEQUENCES = f"""WITH {SPLIT_CTE}
SELECT symbol, trade_date, split, [[open_s, high_s, low_s, volume_s, sentiment_s]] AS seq, close_s AS label FROM scaled"""

LSTM_FIXED_WEIGHT_PREDICTIONS = f"WITH {FIXED_PRED_CTE}\nSELECT symbol, trade_date, prediction_s FROM fixed"

UNSCALE_PREDICTIONS = f"WITH {FIXED_PRED_CTE}\nSELECT symbol, trade_date, price_close, price_open FROM unscaled"

SCALED_RMSE = f"""WITH {FIXED_PRED_CTE}
SELECT symbol, count(*)::BIGINT AS n_test, sqrt(avg((prediction_s - close_s) ** 2)) AS rmse,
       sqrt(avg(((prediction_s - close_s) ** 2 + 5 * close_s ** 2) / 6)) AS rmse_padded
FROM fixed GROUP BY symbol"""

ATTACH_PREDICTIONS = f"""WITH {FIXED_PRED_CTE}
SELECT s.symbol, s.trade_date, s.split, s.close, u.price_close AS prediction
FROM split s LEFT JOIN unscaled u ON s.symbol = u.symbol AND s.trade_date = u.trade_date"""

SEQUENCE_EXAMPLES = f"""WITH {SPLIT_CTE},
recent AS (
  SELECT symbol, trade_date, split, lead(trade_date, 5) OVER p AS target_date, lead(close_s, 5) OVER p AS label,
         list([{', '.join(_INPUTS)}]) OVER (PARTITION BY symbol, split ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS days
  FROM scaled WINDOW p AS (PARTITION BY symbol, split ORDER BY trade_date))
SELECT symbol, steps::INTEGER AS steps, trade_date, split, days[-steps:] AS seq, target_date, label
FROM recent CROSS JOIN (VALUES (1), (5), (20)) AS t(steps)
WHERE target_date IS NOT NULL AND len(days) >= steps"""
