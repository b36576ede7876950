"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "shop_orders", "shop_customers", "order_lines", "shop_products", "order_payments",
    "order_reviews", "shop_sellers", "zip_geo", "category_names", "merged_entries",
    "entry_submissions",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table present under ``root`` (a Parquet file or
    a folder of Parquet files named ``{table}.parquet``)."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise_rows(rows, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    rows = df.collect()
    return [tuple(r[c] if not hasattr(r[c], "asDict") else r[c] for c in df.columns) for r in rows]


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    got = normalise_rows(spark_rows(df), digits)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = normalise_rows(res.fetchall(), digits)
    assert list(df.columns) == cols, (list(df.columns), cols)
    if got != want:
        gs, ws = set(got), set(want)
        only_spark = [r for r in got if r not in ws][:5]
        only_duck = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(want)} duckdb rows\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
        )
