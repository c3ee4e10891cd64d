"""Reference SQL (DuckDB dialect) stating what the price jobs return."""

from __future__ import annotations

from moodtide.plans.posts_sql import (LEXICON_CTE, PARSED_LINES_CTE, SCORE_FROM_CTX, SCORE_SELECT,
                                      WORD_LISTS_CTE, clean_chain)

CURRENT_BARS_CTE = """
cur AS (
  SELECT symbol, trade_date, open, high, low, close, volume, loaded_at, source FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
      ORDER BY loaded_at DESC, source DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS _rn
    FROM price_history) WHERE _rn = 1
)"""

PRICE_HISTORY_UPSERT = f"WITH {CURRENT_BARS_CTE}\nSELECT * FROM cur"

VALIDATE_PRICE_BARS = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, trade_date, reason FROM (
  SELECT symbol, trade_date, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0 THEN 'not_positive'
    WHEN high < low THEN 'high_below_low'
    WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range'
  END AS reason FROM cur) WHERE reason IS NOT NULL"""

OPEN_CLOSE_RMSE = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, count(*)::BIGINT AS n, sqrt(avg((open - close) * (open - close))) AS rmse
FROM cur WHERE open IS NOT NULL AND close IS NOT NULL
GROUP BY GROUPING SETS ((symbol), ())"""

DAILY_SENTIMENT_PRICES_CTE = f"""{PARSED_LINES_CTE},
{WORD_LISTS_CTE},
matching AS (
  SELECT v.* FROM valid v JOIN tickers t ON v.symbol = t.symbol
  WHERE v.lang = 'en'
    AND regexp_matches(v.tweet, '(?i)(^|[^\\p{{L}}\\p{{Nd}}_])' || t.keyword || '($|[^\\p{{L}}\\p{{Nd}}_])')
),
{clean_chain("matching")},
{LEXICON_CTE},
src AS (SELECT * FROM clean),
ctx AS ({SCORE_SELECT}),
scored AS ({SCORE_FROM_CTX}),
daily AS (
  SELECT symbol, CAST(timezone('UTC', created_at) AS DATE) AS trade_date, sum(polarity) AS s, count(*) AS n
  FROM scored GROUP BY ALL
),
{CURRENT_BARS_CTE},
dsp AS (
  SELECT c.symbol, c.trade_date, c.open, c.high, c.low, c.close, c.volume,
         coalesce(d.s, 0.0) AS sentiment_score, coalesce(d.n, 0)::BIGINT AS n_posts
  FROM cur c LEFT JOIN daily d ON c.symbol = d.symbol AND c.trade_date = d.trade_date
)"""

DAILY_SENTIMENT_PRICES = f"WITH {DAILY_SENTIMENT_PRICES_CTE}\nSELECT * FROM dsp"

# What the rows written from December 2023 on change in the daily table made from the earlier ones.
REFRESH_DAILY_SENTIMENT_PRICES = f"""WITH stored AS (
  WITH raw_posts AS (SELECT * FROM raw_posts WHERE ingested_at < TIMESTAMP '2023-12-01'),
       price_history AS (SELECT * FROM price_history WHERE loaded_at < TIMESTAMP '2023-12-01'),
  {DAILY_SENTIMENT_PRICES_CTE}
  SELECT *, TRUE AS stored FROM dsp),
{DAILY_SENTIMENT_PRICES_CTE}
SELECT a.symbol, a.trade_date, CASE WHEN b.stored IS NULL THEN 'new' ELSE 'changed' END AS change,
       a.open, a.high, a.low, a.close, a.volume, a.sentiment_score, a.n_posts
FROM dsp a LEFT JOIN stored b ON a.symbol = b.symbol AND a.trade_date = b.trade_date
WHERE b.stored IS NULL OR (a.open, a.high, a.low, a.close, a.volume, a.n_posts)
      IS DISTINCT FROM (b.open, b.high, b.low, b.close, b.volume, b.n_posts)
   OR abs(a.sentiment_score - b.sentiment_score) > 1e-9"""

WORD_PRICE_MOVES = f"""WITH {DAILY_SENTIMENT_PRICES_CTE},
closes AS (
  SELECT symbol, trade_date, close, lead(close) OVER w AS next_close
  FROM cur WHERE close > 0 AND NOT isnan(close) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
moved AS (
  SELECT list_distinct(p.tokens) AS tokens, c.close, c.next_close
  FROM clean p ASOF JOIN closes c ON p.symbol = c.symbol AND CAST(timezone('UTC', p.created_at) AS DATE) >= c.trade_date
  WHERE c.next_close IS NOT NULL)
SELECT token, count(*)::BIGINT AS n_posts, count_if(next_close > close)::BIGINT AS n_rises, avg(next_close / close - 1) AS mean_move
FROM (SELECT unnest(tokens) AS token, close, next_close FROM moved) GROUP BY token"""
