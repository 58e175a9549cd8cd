"""Shared fixtures: one local Spark session, the test data folder, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import Counter
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "user_changes",
    "locations",
    "weather_hourly",
    "forecast_responses",
    "headline_responses",
    "news_vectors",
    "search_requests",
    "recommendation_log",
)


@pytest.fixture(scope="session")
def spark():
    from suiro.session import build_session

    return build_session("local[4]", 4, app="suiro-tests")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def duckdb_views(root: str):
    """A DuckDB connection with every landed table of ``root`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duckdb_views(sf001)


def normalize(value, digits: int = 9):
    """Comparable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return normalize(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    return value


def as_bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_rows, digits: int = 9):
    got = as_bag(spark_df.collect(), digits)
    want = as_bag(duck_rows, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
