"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["invoice_docs", "doc_pages", "model_replies", "reviewed_invoices", "extractions", "exchange_rates",
          "questions", "answer_replies", "chunk_vectors"]


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def canon(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.sql(sql).fetchall()


def floats_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(floats_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows_):
    """None when equal as multisets (floats within tolerance), else a short description."""
    a, b = canon(spark_rows), canon(duck_rows_)
    if len(a) != len(b):
        sa, sb = set(map(repr, a)), set(map(repr, b))
        only_a = [x for x in a if repr(x) not in sb][:3]
        only_b = [x for x in b if repr(x) not in sa][:3]
        return f"rows {len(a)} vs {len(b)}; spark only {only_a}; duckdb only {only_b}"
    for x, y in zip(a, b):
        if not floats_close(x, y):
            return f"first difference: spark {x} duckdb {y}"
    return None
