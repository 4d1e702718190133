"""Running SQL over the input tables and comparing results."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "points",
    "point_lines",
    "point_corrections",
    "vectors",
    "datasets",
    "detector_params",
    "events",
    "embeddings",
]


def duck(base: str, sql: str) -> pd.DataFrame:
    """Runs an SQL statement over views named after the tables in ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: tuple(float(e) if isinstance(e, (float, np.floating)) else e for e in v)
                if isinstance(v, (list, np.ndarray))
                else v
            )
    return df.sort_values(list(df.columns), kind="mergesort", na_position="last").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same columns, same rows in any order, floats equal within ``rtol``."""
    expected = expected.copy()
    expected.columns = list(actual.columns)
    a, b = _canon(actual), _canon(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=1e-12, equal_nan=True)
            assert ok.all(), f"column {c}: {xv[~ok][:3]} vs {yv[~ok][:3]}"
        else:
            assert x.astype(str).tolist() == y.astype(str).tolist(), f"column {c} differs"
