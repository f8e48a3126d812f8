"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<root>/<name>.parquet`` as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _coarse(value, digits: int):
    """Sort key: floats rounded coarsely so near-equal values sort together."""
    if isinstance(value, float):
        return round(value, digits)
    if isinstance(value, tuple):
        return tuple(_coarse(v, digits) for v in value)
    return value


def _close(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0 ** -(digits + 3), abs_tol=10.0 ** -digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: repr(_coarse(r, max(1, digits - 3))))


def assert_same_rows(spark_df, root: str, sql: str, digits: int = 6) -> None:
    """Assert the DataFrame and the DuckDB query return the same multiset of rows.

    Floats match within ``10**-digits`` (absolute) or a relative tolerance.
    """
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalized(got, digits), normalized(expected, digits)
    for x, y in zip(a, b):
        assert _close(x, y, digits), (x, y)
