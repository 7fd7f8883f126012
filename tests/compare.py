"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["deliveries", "registry", "model_replies", "agent_actions", "match_files"]


def duck(base_dir: str, sql: str, run_ts: str | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    if run_ts is not None:
        con.execute(f"SET VARIABLE run_ts = '{run_ts}'")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-6, tie_tol: float = 0.11) -> None:
    """Same columns and the same multiset of rows.  Rows may differ by at
    most ``tie_tol`` in a number when the two engines break a rounding tie
    differently (means of two-decimal rates land on exact ties often, and
    each engine sums doubles in its own order); at most 2 rows or 5% of the
    rows may do so."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(close(a, b, tol) for a, b in zip(x, y))]
    ties = [(x, y) for x, y in bad if all(close(a, b, tie_tol) for a, b in zip(x, y))]
    hard = [p for p in bad if p not in ties]
    assert not hard, f"{len(hard)} differing rows, first: {hard[0]}"
    assert len(ties) <= max(2, len(g) // 20), f"{len(ties)} rows off by a rounding step, first: {ties[0]}"
