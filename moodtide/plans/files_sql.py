"""Reference SQL (DuckDB dialect) for the round trips: what is read back equals what was written."""

from __future__ import annotations

from moodtide.plans.prices_sql import DAILY_SENTIMENT_PRICES_CTE

SEARCH_PAGES_JSON_ROUND_TRIP = "SELECT * FROM search_pages"

RAW_POSTS_CSV_ROUND_TRIP = "SELECT * FROM raw_posts"

PRICE_CSV_ROUND_TRIP = f"""WITH {DAILY_SENTIMENT_PRICES_CTE}
SELECT symbol, trade_date, open, high, low, close, volume, sentiment_score FROM dsp"""
