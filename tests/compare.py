"""Comparison helpers: run SQL on DuckDB over a data folder and compare rows."""

from __future__ import annotations

import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            t = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # Structs and maps alike compare as sorted (key, value) pairs.
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in tuple(r)) for r in df.collect()), key=repr)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, data_dir: str, sql: str, columns: list[str] | None = None):
    got = rows_of(df)
    want = sql_rows(data_dir, sql)
    if columns is not None:
        assert df.columns == columns
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
