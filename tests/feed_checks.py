"""Helpers of the tests: the data folders, a DuckDB runner, and comparison of rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

FEEDS = ("raw_orders", "raw_order_items", "raw_customers", "raw_geolocation", "raw_products",
         "raw_sellers", "raw_payments", "raw_reviews", "raw_translation")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in FEEDS:
        con.execute(f"CREATE VIEW {f} AS SELECT * FROM read_parquet('{folder}/{f}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("s", v)


def canon(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_rows, duck_rows, ordered: bool = False):
    a = [tuple(norm(v) for v in r) for r in spark_rows]
    b = [tuple(norm(v) for v in r) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
