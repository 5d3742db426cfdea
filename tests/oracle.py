"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = (
    "order_feed",
    "landing_files",
    "file_ledger",
    "payment_type_dim",
    "item_category_dim",
    "item_catalog",
    "courier_shifts",
    "store_hours",
)


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal,)):
        return str(v.normalize()) if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return str(v)
    return v


def normalise(rows, cols, drop=()):
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return sorted(
        (tuple(_norm(r[i]) for i in keep) for r in rows),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def compare(spark_df, source_dir: str, sql: str, drop=("created_at",)):
    """Return (ok, message): equal rows, order-insensitive, after normalising types."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    d_drop = [c for c in drop if c in d_cols]
    s_drop = [c for c in drop if c in s_cols]
    if [c for c in s_cols if c not in s_drop] != [c for c in d_cols if c not in d_drop]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalise(s_rows, s_cols, s_drop), normalise(d_rows, d_cols, d_drop)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_s, only_d = sorted(sa - sb, key=str)[:5], sorted(sb - sa, key=str)[:5]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}"
