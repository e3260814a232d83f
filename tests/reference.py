"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") \
                and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("boolean")
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64")
    return out


def assert_same(spark_df, sql: str, folder: str, key: list[str] | None = None, rtol: float = 1e-7):
    """Spark rows equal DuckDB rows (as multisets; floats to relative ``rtol``)."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck(folder).sql(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    order = key or list(got.columns)
    got = got.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    want = want.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    assert len(got) == len(want), (len(got), len(want))
    for c in got.columns:
        a, b = got[c], want[c]
        if str(a.dtype) in ("Int64", "float64") and str(b.dtype) in ("Int64", "float64") and \
                "float64" in (str(a.dtype), str(b.dtype)):
            a, b = a.astype("float64"), b.astype("float64")
        if a.dtype == "float64" and b.dtype == "float64":
            bad = ~np.isclose(a.to_numpy(), b.to_numpy(), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            bad = ~((a == b) | (a.isna() & b.isna())).to_numpy()
        if bad.any():
            i = int(np.argmax(bad))
            raise AssertionError(f"column {c}: {int(bad.sum())} rows differ, first at {i}: "
                                 f"spark={a.iloc[i]!r} duckdb={b.iloc[i]!r}\n{got.iloc[i].to_dict()}")
