"""Compare a job's result with a DuckDB statement over the same tables.

Both results are turned into plain Python values (structs as tuples, maps as
sorted item tuples, timestamps as naive UTC), sorted with floats rounded, and
compared row by row with a relative and absolute float tolerance. Row order
never matters; multiplicities do.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted(zip(v["key"], v["value"])))
        return ("__map__", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return float(v)
    return v


def _struct_dicts(v):
    """DuckDB gives structs as dicts; turn them into tuples (field order)."""
    if isinstance(v, dict) and not (set(v.keys()) == {"key", "value"} and isinstance(v.get("key"), list)):
        return tuple(_struct_dicts(x) for x in v.values())
    if isinstance(v, list):
        return [_struct_dicts(x) for x in v]
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return (1, round(v, 6))
        if v is None:
            return (0, 0)
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, v)
    return tuple(k(v) for v in row)


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    is_map = [str(d[1]).upper().startswith("MAP") for d in cur.description]
    rows = [tuple(_norm(v) if m else _norm(_struct_dicts(v)) for v, m in zip(r, is_map))
            for r in cur.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(df: DataFrame, sql: str, data_dir: str, tables: list[str],
            rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when equal, else a short description of the first difference."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, data_dir, tables)
    if scols != dcols:
        return f"columns differ: {scols} vs {dcols}"
    if len(srows) != len(drows):
        return f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        if not _close(a, b, rel, abs_):
            return f"row {i} differs: spark {str(a)[:300]} vs duckdb {str(b)[:300]}"
    return None
