"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "order_lines_raw", "shop_users", "shop_orders", "shop_order_items", "stock_units",
    "shop_products", "rfm_customers", "rfm_purchases", "segment_codes",
]


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    return v


def canon_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in r) for r in rows)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def diff(spark_df, con, sql: str, digits: int = 6, show: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    got_cols = spark_df.columns
    got = canon_rows(spark_df.collect(), digits)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = canon_rows(res.fetchall(), digits)
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return f"columns differ: {got_cols} vs {want_cols}"
    if got == want:
        return None
    extra = list((got - want).items())[:show]
    missing = list((want - got).items())[:show]
    return (
        f"rows {sum(got.values())} vs {sum(want.values())}; "
        f"only in spark {extra}; only in sql {missing}"
    )
