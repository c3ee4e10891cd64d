"""Every job with a SQL statement of its result agrees with DuckDB running that statement."""

from __future__ import annotations

import os

import pytest

from moodtide.plans import (daily_table, feed, feed_sql, files, files_sql, forecasts, market_words, models, models_sql, pages, pages_sql, posts,
                            posts_sql, prices, prices_sql, recurrent, recurrent_sql, sequences)
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

PAIRS = {
    "rescore_feed_tokens": (feed.rescore_feed_tokens, feed_sql.RESCORE_FEED_TOKENS),
    "sum_score_by_time": (feed.sum_score_by_time, feed_sql.SUM_SCORE_BY_TIME),
    "sorted_time_sums": (feed.sorted_time_sums, feed_sql.SORTED_TIME_SUMS),
    "feed_daily_scores": (feed.feed_daily_scores, feed_sql.FEED_DAILY_SCORES),
    "score_delivery_report": (feed.score_delivery_report, feed_sql.SCORE_DELIVERY_REPORT),
    "word_price_moves": (market_words.word_price_moves, prices_sql.WORD_PRICE_MOVES),
    "validate_raw_posts": (posts.validate_raw_posts, posts_sql.VALIDATE_RAW_POSTS),
    "parse_post_times": (posts.parse_post_times, posts_sql.PARSE_POST_TIMES),
    "strip_post_noise": (posts.strip_post_noise, posts_sql.STRIP_POST_NOISE),
    "strip_links_char_trim": (posts.strip_links_char_trim, posts_sql.STRIP_LINKS_CHAR_TRIM),
    "normalize_post_text": (posts.normalize_post_text, posts_sql.NORMALIZE_POST_TEXT),
    "tokenize_posts": (posts.tokenize_posts, posts_sql.TOKENIZE_POSTS),
    "remove_stop_words": (posts.remove_stop_words, posts_sql.REMOVE_STOP_WORDS),
    "lemmatize_tokens": (posts.lemmatize_tokens, posts_sql.LEMMATIZE_TOKENS),
    "clean_raw_posts": (posts.clean_raw_posts, posts_sql.CLEAN_RAW_POSTS),
    "clean_token_text": (posts.clean_token_text, posts_sql.CLEAN_TOKEN_TEXT),
    "score_clean_posts": (posts.score_clean_posts, posts_sql.SCORE_CLEAN_POSTS),
    "daily_post_sentiment": (posts.daily_post_sentiment, posts_sql.DAILY_POST_SENTIMENT),
    "daily_mean_sentiment": (posts.daily_mean_sentiment, posts_sql.DAILY_MEAN_SENTIMENT),
    "first_scored_posts": (posts.first_scored_posts, posts_sql.FIRST_SCORED_POSTS),
    "first_post_per_text": (posts.first_post_per_text, posts_sql.FIRST_POST_PER_TEXT),
    "search_posts_keyword": (posts.search_posts_keyword, posts_sql.SEARCH_POSTS_KEYWORD),
    "posts_in_time_range": (posts.posts_in_time_range, posts_sql.POSTS_IN_TIME_RANGE),
    "assign_periods": (posts.assign_periods, posts_sql.ASSIGN_PERIODS),
    "null_column_report": (posts.null_column_report, posts_sql.NULL_COLUMN_REPORT),
    "upsert_posts_by_id": (posts.upsert_posts_by_id, posts_sql.UPSERT_POSTS_BY_ID),
    "flatten_page_posts": (pages.flatten_page_posts, pages_sql.FLATTEN_PAGE_POSTS),
    "usable_pages": (pages.usable_pages, pages_sql.USABLE_PAGES),
    "cap_pages_per_run": (pages.cap_pages_per_run, pages_sql.CAP_PAGES_PER_RUN),
    "running_post_total": (pages.running_post_total, pages_sql.RUNNING_POST_TOTAL),
    "collect_search_results": (pages.collect_search_results, pages_sql.COLLECT_SEARCH_RESULTS),
    "ingest_counts": (pages.ingest_counts, pages_sql.INGEST_COUNTS),
    "price_history_upsert": (prices.price_history_upsert, prices_sql.PRICE_HISTORY_UPSERT),
    "validate_price_bars": (prices.validate_price_bars, prices_sql.VALIDATE_PRICE_BARS),
    "open_close_rmse": (prices.open_close_rmse, prices_sql.OPEN_CLOSE_RMSE),
    "refresh_daily_sentiment_prices": (daily_table.refresh_daily_sentiment_prices, prices_sql.REFRESH_DAILY_SENTIMENT_PRICES),
    "daily_sentiment_prices": (prices.daily_sentiment_prices, prices_sql.DAILY_SENTIMENT_PRICES),
    "lead_close_labels": (models.lead_close_labels, models_sql.LEAD_CLOSE_LABELS),
    "shift_close_target": (models.shift_close_target, models_sql.SHIFT_CLOSE_TARGET),
    "chrono_split": (models.chrono_split, models_sql.CHRONO_SPLIT),
    "number_test_rows": (models.number_test_rows, models_sql.NUMBER_TEST_ROWS),
    "split_minmax_stats": (models.split_minmax_stats, models_sql.SPLIT_MINMAX_STATS),
    "scale_series_features": (models.scale_series_features, models_sql.SCALE_SERIES_FEATURES),
    "feature_series_long": (models.feature_series_long, models_sql.FEATURE_SERIES_LONG),
    "lookback_windows": (models.lookback_windows, models_sql.LOOKBACK_WINDOWS),
    "assemble_feature_vectors": (models.assemble_feature_vectors, models_sql.ASSEMBLE_FEATURE_VECTORS),
    "minmax_scaled_features": (models.minmax_scaled_features, models_sql.MINMAX_SCALED_FEATURES),
    "linear_coefficients": (models.linear_coefficients, models_sql.LINEAR_COEFFICIENTS),
    "walk_forward_close_forecast": (forecasts.walk_forward_close_forecast, models_sql.WALK_FORWARD_CLOSE_FORECAST),
    "backtest_forecasts": (forecasts.backtest_forecasts, models_sql.BACKTEST_FORECASTS),
    "sentiment_effect_by_horizon": (forecasts.sentiment_effect_by_horizon, models_sql.SENTIMENT_EFFECT_BY_HORIZON),
    "sequence_examples": (sequences.sequence_examples, recurrent_sql.SEQUENCE_EXAMPLES),
    "lstm_sequences": (recurrent.lstm_sequences, recurrent_sql.LSTM_SEQUENCES),
    "lstm_fixed_weight_predictions": (recurrent.lstm_fixed_weight_predictions, recurrent_sql.LSTM_FIXED_WEIGHT_PREDICTIONS),
    "unscale_predictions": (recurrent.unscale_predictions, recurrent_sql.UNSCALE_PREDICTIONS),
    "scaled_rmse": (recurrent.scaled_rmse, recurrent_sql.SCALED_RMSE),
    "attach_predictions": (recurrent.attach_predictions, recurrent_sql.ATTACH_PREDICTIONS),
    "search_pages_json_round_trip": (files.search_pages_json_round_trip, files_sql.SEARCH_PAGES_JSON_ROUND_TRIP),
    "raw_posts_csv_round_trip": (files.raw_posts_csv_round_trip, files_sql.RAW_POSTS_CSV_ROUND_TRIP),
    "price_csv_round_trip": (files.price_csv_round_trip, files_sql.PRICE_CSV_ROUND_TRIP),
}

SCALES = ("sf0.001", "odd")

_DUCKS: dict = {}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    con = _DUCKS.setdefault(scale, duck_for(tables_dir))
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, tables_dir), con, sql)
