"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("match_records", "competitions", "landing_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else _Approx(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


class _Approx(float):
    """A float that sorts normally and compares equal within a relative tolerance."""


def _exact_part(row):
    return tuple(None if isinstance(v, _Approx) else v for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, _Approx) and isinstance(b, _Approx):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v)), v) for v in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, rel: float = 1e-7) -> None:
    """Rows equal as multisets; floats within ``rel`` (relative or absolute)."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} actual, {len(e)} expected"
    groups_a, groups_e = {}, {}
    for r in a:
        groups_a.setdefault(_exact_part(r), []).append(r)
    for r in e:
        groups_e.setdefault(_exact_part(r), []).append(r)
    missing = [k for k in groups_e if len(groups_e[k]) != len(groups_a.get(k, []))]
    assert not missing, f"rows differ, e.g. expected {missing[:3]}; actual has {[k for k in groups_a if k not in groups_e][:3]}"
    for k, rows_e in groups_e.items():
        rows_a = sorted(groups_a[k], key=_key)
        rows_e = sorted(rows_e, key=_key)
        for x, y in zip(rows_a, rows_e):
            assert _close(x, y, rel), f"values differ: {x} != {y}"


def before_and_between_shuffles(df) -> list[str]:
    """The physical plan of ``df``, cut at its shuffles: the last part reads the input."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
