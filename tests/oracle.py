"""Helpers that run reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["camera_clips", "shift_records", "hr_roster", "facility_sites", "camera_assignments", "shift_attendance"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v if math.isfinite(v) else str(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio"):
        return float(v)
    return v


def _exact_part(row):
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str):
    """Spark result equals the SQL result as a multiset of rows (floats to 1e-9), same column names."""
    d_cols, d_rows = duck_rows(data_dir, sql)
    s_cols = spark_df.columns
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_rows = [tuple(norm_value(v) for v in r) for r in spark_df.collect()]
    q_rows = [tuple(norm_value(v) for v in r) for r in d_rows]
    assert len(s_rows) == len(q_rows), f"{len(s_rows)} spark rows vs {len(q_rows)} sql rows"
    exact_s = Counter(_exact_part(r) for r in s_rows)
    exact_q = Counter(_exact_part(r) for r in q_rows)
    if exact_s != exact_q:
        raise AssertionError(
            f"only in spark: {list((exact_s - exact_q).elements())[:5]}; "
            f"only in sql: {list((exact_q - exact_s).elements())[:5]}"
        )
    groups_s, groups_q = {}, {}
    for r in s_rows:
        groups_s.setdefault(_exact_part(r), []).append(r)
    for r in q_rows:
        groups_q.setdefault(_exact_part(r), []).append(r)
    for key, rs in groups_s.items():
        qs = sorted(groups_q[key], key=_sort_key)
        for a, b in zip(sorted(rs, key=_sort_key), qs):
            assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
    return len(s_rows)


def norm_rows(rows) -> Counter:
    """Rows as a multiset, floats rounded to 9 significant digits."""

    def norm(v):
        v = norm_value(v)
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return Counter(tuple(norm(v) for v in r) for r in rows)
