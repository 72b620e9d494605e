"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tradebook.schema import SIDE_DDL, TABLE_NAMES


def duck_rows(root: str, sql: str, tables=(*TABLE_NAMES, *SIDE_DDL)):
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, key: list[str] | None = None):
    """The Spark DataFrame holds the same rows (as a multiset) as the SQL over ``root``."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_raw = duck_rows(root, sql)
    assert [c.lower() for c in d_cols] == [c.lower() for c in s_cols], (d_cols, s_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} Spark rows, {len(d_rows)} SQL rows"
    if key:
        idx = [s_cols.index(k) for k in key]
        order = lambda r: _sort_key([r[i] for i in idx]) + _sort_key(r)
    else:
        order = _sort_key
    s_rows.sort(key=order)
    d_rows.sort(key=order)
    bad = []
    for s, d in zip(s_rows, d_rows):
        if not all(_close(a, b) for a, b in zip(s, d)):
            bad.append((s, d))
    assert not bad, f"{len(bad)} differing rows, first: spark={bad[0][0]} sql={bad[0][1]}"
