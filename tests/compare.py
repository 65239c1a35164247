"""Multiset comparison of a Spark result with DuckDB rows, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

FEEDS = ("lane_counts", "count_stations", "weather_days", "weather_payloads", "collisions")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str, dt.date)):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits: int = 6):
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs duckdb {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}"
        )
