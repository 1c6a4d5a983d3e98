"""Comparison helpers: DuckDB over the landed tables, and order-insensitive row equality."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

LANDED_TABLES = ["leagues", "league_pages", "squad_pages", "squad_rows", "roster_records"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> None:
    left = [tuple(_norm(x) for x in r) for r in spark_rows]
    right = [tuple(_norm(x) for x in r) for r in duck_rows]
    if ordered:
        assert left == right
        return
    lc, rc = Counter(left), Counter(right)
    only_left = list((lc - rc).elements())[:5]
    only_right = list((rc - lc).elements())[:5]
    assert lc == rc, f"{len(left)} vs {len(right)} rows; only spark: {only_left}; only duckdb: {only_right}"
