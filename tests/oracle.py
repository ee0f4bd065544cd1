"""Compare a Spark result with reference SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = [
    "dim_suppliers", "dim_products", "dim_warehouses", "ref_disruption_events",
    "fact_shipments", "fact_inventory", "shipment_updates",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df, digits: int):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v, digits) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, digits: int = 6):
    """Same column names, same multiset of rows (floats rounded to ``digits``)."""
    cols, expected = rows_of_duck(con, sql, digits)
    assert list(df.columns) == cols, f"columns differ:\n spark {df.columns}\n sql   {cols}"
    got = rows_of_spark(df, digits)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert g == e, f"first differing row:\n spark {g}\n sql   {e}"
