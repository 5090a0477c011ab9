"""Run a query's DuckDB SQL over the same Parquet tables and compare results.

The SQL files read views named like the tables. Rows are matched on the
query's key; doubles must agree within a small tolerance, everything else
exactly (NULL equals NULL).
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "athletes",
    "activities",
    "activity_exports",
    "checkin_store",
    "checkin_submissions",
    "reset_requests",
    "status_meta",
    "session_ratings",
]


def run_sql(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _as_rows(df: pd.DataFrame, keys: list[str]) -> dict:
    out = {}
    cols = list(df.columns)
    for rec in df.itertuples(index=False, name=None):
        row = {c: _norm(v) for c, v in zip(cols, rec)}
        k = tuple(str(row[c]) for c in keys)
        assert k not in out, f"duplicate key {k}"
        out[k] = row
    return out


def diff(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9,
         limit: int = 10) -> list[str]:
    """Human-readable differences between two results (empty when they agree)."""
    problems = []
    a_cols, e_cols = list(actual.columns), list(expected.columns)
    if a_cols != e_cols:
        problems.append(f"columns differ: {a_cols} vs {e_cols}")
        return problems
    a, e = _as_rows(actual, keys), _as_rows(expected, keys)
    missing = sorted(set(e) - set(a))
    extra = sorted(set(a) - set(e))
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} keys extra, e.g. {extra[:3]}")
    for k in sorted(set(a) & set(e)):
        for c in a_cols:
            x, y = a[k][c], e[k][c]
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
            else:
                ok = x == y
            if not ok:
                problems.append(f"key {k} column {c}: {x!r} != {y!r}")
                if len(problems) >= limit:
                    return problems
    return problems
