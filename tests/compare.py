"""Comparing query results as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    )


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duckdb_rows(sql: str, tables_dir: str, tables=("site_models",)) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when equal as multisets (floats within `rel`), else a description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} != {len(right)}"
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-9):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
