"""Comparison of result rows from Spark and from DuckDB as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("daily_prices", "price_csv", "price_feed", "dq_report_history", "quality_limits", "portfolio_members", "documents", "embeddings")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return names, rows


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "")
        return (2, f"{v:.9g}")
    if isinstance(v, (int, Decimal)):
        return (2, f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (float, int, Decimal)) and isinstance(b, (float, int, Decimal)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff_rows(left_names, left_rows, right_names, right_rows, rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when both sides hold the same rows in any order; otherwise a description."""
    if [n.lower() for n in left_names] != [n.lower() for n in right_names]:
        return f"columns differ: {left_names} vs {right_names}"
    if len(left_rows) != len(right_rows):
        return f"row counts differ: {len(left_rows)} vs {len(right_rows)}"
    ls = sorted((tuple(r) for r in left_rows), key=lambda r: tuple(_key(v) for v in r))
    rs = sorted((tuple(r) for r in right_rows), key=lambda r: tuple(_key(v) for v in r))
    bad = [(a, b) for a, b in zip(ls, rs) if not all(_same(x, y, rel, abs_) for x, y in zip(a, b))]
    if bad:
        return f"{len(bad)} rows differ, first: {bad[0][0]} vs {bad[0][1]}"
    return None


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
