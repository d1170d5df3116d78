"""Helpers shared by the tests: DuckDB views over the input tables and a
tolerant frame comparison."""

from __future__ import annotations

import math

import duckdb
import pandas as pd


def duckdb_over(folder: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if not isinstance(v, str) else v
    if isinstance(v, bool):
        return v
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9, ignore=()) -> None:
    """Assert equal multisets of rows: same columns in order, texts and ints
    exact, floats within ``tol``."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    floats = [c for c in got.columns if got[c].dtype.kind == "f" or want[c].dtype.kind == "f"]
    exact = [c for c in got.columns if c not in floats and c not in ignore]

    def rows(df):
        out = []
        for rec in df.itertuples(index=False):
            d = dict(zip(df.columns, rec))
            key = tuple("" if _norm(d[c]) is None else str(_norm(d[c])) for c in exact)
            fl = tuple(_norm(d[c]) for c in floats)
            out.append((key, fl))
        return sorted(out, key=lambda r: (r[0], tuple(-1e300 if x is None else round(x, 6) for x in r[1])))

    for (gk, gf), (wk, wf) in zip(rows(got), rows(want)):
        assert gk == wk, (gk, wk)
        for a, b, c in zip(gf, wf, floats):
            if a is None or b is None:
                assert a is None and b is None, (c, gk, a, b)
            else:
                assert abs(a - b) <= tol * max(1.0, abs(b)), (c, gk, a, b)
