"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

FINANCE_TABLES = ["users", "expenses", "income", "sources", "goals", "stock_purchases", "companies",
                  "price_bars", "category_labels", "expense_entries", "form_posts"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FINANCE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    if isinstance(v, (int, bool, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, sql: str, root: str, rel: float = 1e-6):
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    con = duck(root)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    ref = cur.fetchall()
    assert [c.lower() for c in ref_cols] == [c.lower() for c in cols], (ref_cols, cols)
    want = rows_of([dict(zip(cols, rec)) for rec in ref], cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, cols):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b, (c, g, w)
