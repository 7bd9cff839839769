"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd

#: Below half of the last decimal of a ratio, so a share that is off by 0.0001 fails.
TOLERANCE = 0.00004


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.datetime) and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
        return v.date()
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol
    return a == b


def compare(spark_df, expected: pd.DataFrame, key: list[str] | None, tol: float = TOLERANCE, ordered=False):
    """Assert equal rows (by key, or in order); numbers within ``tol``. Returns the row count."""
    cols = list(spark_df.columns)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected[cols].itertuples(index=False)]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
        skey = lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx))
        got.sort(key=skey)
        exp.sort(key=skey)
    bad = []
    for g, e in zip(got, exp):
        for c, x, y in zip(cols, g, e):
            if not _same(x, y, tol):
                bad.append((c, g, e))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
