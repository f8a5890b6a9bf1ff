"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parents[1] / "tidemark" / "plans"

TABLES = ("flow_registry", "load_runs", "source_files", "landed_rows", "bronze_feed", "silver_current", "audit_history")


def sql_text(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


class _Float(float):
    """A float that compares equal within a relative tolerance (sums differ in order)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __lt__(self, other):
        return float(self) < float(other)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return _Float(v)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    return str(v)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _key(row):
    return tuple((0, "") if v is None else (1, float(v)) if isinstance(v, _Float) else (2, repr(v)) for v in row)


def _sorted(c: Counter) -> list:
    return sorted(c.elements(), key=_key)


def assert_same(df, base_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset; returns row count."""
    spark_cols = df.columns
    cols, expected = duckdb_rows(base_dir, sql)
    if columns is not None:
        assert spark_cols == columns, (spark_cols, columns)
    assert [c.lower() for c in spark_cols] == [c.lower() for c in cols], (spark_cols, cols)
    got = normalized([tuple(r) for r in df.collect()])
    want = normalized(expected)
    if got != want and _sorted(got) == _sorted(want):
        return sum(got.values())
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}\nmissing={missing}\nextra={extra}")
    return sum(got.values())
