"""Helpers that compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("customer_snapshots", "order_headers", "order_lines", "products", "categories", "numbered_order_lines", "product_files")


def duck(root: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9):
    return [tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, label: str = ""):
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {len(spark_rows)} spark rows vs {len(duck_rows)} oracle rows; "
            f"spark only {only_a}; oracle only {only_b}"
        )
