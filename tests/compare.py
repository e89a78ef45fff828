"""Comparison helpers: rows as multisets, tolerant of float noise and type spelling."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["menu", "members", "purchases", "customer_orders", "runner_orders", "runners", "runner_ratings",
          "pizza_names", "pizza_recipes", "pizza_toppings", "plans", "subscriptions"]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def rows_of_duckdb(sql: str, data_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing {missing}\nextra {extra}"
