"""The test-data folder, a DuckDB connection with the fleet tables as views, and comparison of results."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

FLEET_TABLES = ["fleet_depots", "fleet_vehicles", "fleet_customers", "fleet_orders", "fleet_order_changes",
                "fleet_telemetry", "fleet_traffic_zones", "fleet_dispatch_stops", "fleet_ping_stops"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FLEET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v):
    """Nested values (lists, structs) as one comparable text."""
    if v is None or v is pd.NA or v is pd.NaT:
        return "null"
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_canon(x)}" for k, x in v.items()) + "}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_canon(x) for x in v) + "]"
    if isinstance(v, float):
        return "null" if np.isnan(v) else f"{v:.9g}"
    return str(v)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and df[c].map(lambda v: isinstance(v, (list, dict, np.ndarray)) or hasattr(v, "asDict")).any():
            df[c] = df[c].map(_canon)
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if df[c].dtype.kind == "M":
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9) -> None:
    """Row sets equal after sorting by ``key``; floats compared with a relative tolerance."""
    a, b = _norm(actual), _norm(expected)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    a = a.sort_values(key, kind="stable").reset_index(drop=True)
    b = b.sort_values(key, kind="stable").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            assert np.allclose(x.astype(float), y.astype(float), rtol=rtol, atol=1e-9, equal_nan=True), c
        elif x.dtype.kind == "M" or y.dtype.kind == "M":
            assert ((x == y) | (x.isna() & y.isna())).all(), c
        else:
            xs, ys = x.map(_canon).values, y.map(_canon).values
            bad = xs != ys
            assert not bad.any(), (c, x[bad].head(3).tolist(), y[bad].head(3).tolist())
