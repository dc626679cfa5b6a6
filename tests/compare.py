"""Helpers to compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["products", "brands", "product_types", "price_targets", "order_events", "price_changes",
          "competitor_quotes", "nav_categories", "site_events"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    return value


def _rows(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_normal(rec[c]) for c in columns))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(frame, columns):
    return sorted(_rows([r.asDict() for r in frame.select(*columns).collect()], columns), key=_sort_key)


def sql_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    records = [dict(zip(names, row)) for row in cur.fetchall()]
    return sorted(_rows(records, columns), key=_sort_key)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def diff(left, right, limit: int = 5) -> list[str]:
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems


def compare(frame, con, sql, columns=None) -> list[str]:
    columns = columns or frame.columns
    return diff(spark_rows(frame, columns), sql_rows(con, sql, columns))
