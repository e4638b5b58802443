"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = [
    "places", "weather_rows", "weather_responses", "listing_pages",
    "sheet_cells", "price_rows", "load_state",
    "weather_deliveries", "feed_pages", "workbook_versions",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def normalize_rows(rows) -> list:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=_order)


def _order(row: tuple) -> tuple:
    """Sort key in which floats come last and rounded, so that a tiny difference hardly ever moves a row."""
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    return exact, tuple(round(x, 3) for x in row if isinstance(x, float))


def same_value(a, b) -> bool:
    """Equal values; floats may differ by what the order of a sum changes."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same_value, a, b))
    return a == b


def spark_rows(df) -> list:
    return normalize_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalize_rows(con.execute(sql).fetchall())


def assert_same(df, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and ``sql`` return the same multiset of rows and column names."""
    con = duck(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = normalize_rows(rel.fetchall())
    assert list(df.columns) == names, (df.columns, names)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert same_value(a, b), (a, b)
