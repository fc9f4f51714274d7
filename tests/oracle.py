"""Compare a Spark job's result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "telemetry", "wire_events", "labelled_readings", "feature_history",
    "entity_requests", "manual_readings", "score_log",
]


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns, self.rows = columns, rows

    def __len__(self) -> int:
        return len(self.rows)


def duck(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return Result(list(rel.columns), rel.fetchall())


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= atol + rtol * abs(float(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, float(v), "")
        return (2, 0.0, str(v))

    return tuple(one(v) for v in row)


def spark_rows(df) -> Result:
    return Result(list(df.columns), [tuple(r) for r in df.collect()])


def compare(spark_df, expected: Result, keys: list[str] | None = None, rtol=1e-9, atol=1e-9, max_bad=0):
    got = spark_rows(spark_df)
    cols = got.columns
    assert sorted(cols) == sorted(expected.columns), (cols, expected.columns)
    idx = [expected.columns.index(c) for c in cols]
    e_rows = [tuple(_norm(r[i]) for i in idx) for r in expected.rows]
    g_rows = [tuple(_norm(v) for v in r) for r in got.rows]
    order = [cols.index(k) for k in (keys or cols)]
    g = sorted(g_rows, key=lambda r: _key([r[i] for i in order]))
    e = sorted(e_rows, key=lambda r: _key([r[i] for i in order]))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if not _close(a, b, rtol, atol)]
    assert len(bad) <= max_bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
