"""Shared fixtures: one local Spark session, the table folders, DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from moodtide.session import build_session

TABLE_NAMES = (
    "raw_posts", "search_pages", "score_feed", "score_files", "price_history", "tickers", "search_periods",
    "stop_words", "verb_lemmas", "sentiment_lexicon",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="moodtide-test-ckpt-")
    session = build_session("local[8]", shuffle_partitions=8, extra=extra)
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
