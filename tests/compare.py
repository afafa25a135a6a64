"""Comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("fuel_readings", "fuel_types", "respondents", "fetch_runs", "api_pages")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None).astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
    return out


def assert_same(spark_df: pd.DataFrame, ref: pd.DataFrame, places: int = 6) -> None:
    assert list(spark_df.columns) == list(ref.columns), (list(spark_df.columns), list(ref.columns))
    assert len(spark_df) == len(ref), (len(spark_df), len(ref))
    a, b = _norm(spark_df), _norm(ref)
    keys = []
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]):
            a[f"_k_{c}"] = a[c].round(places - 2)
            b[f"_k_{c}"] = b[c].round(places - 2)
            keys.append(f"_k_{c}")
        else:
            keys.append(c)
    a = a.sort_values(keys, na_position="last", kind="stable").reset_index(drop=True)
    b = b.sort_values(keys, na_position="last", kind="stable").reset_index(drop=True)
    for c in spark_df.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x):
            xv, yv = x.to_numpy(dtype=float), y.to_numpy(dtype=float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=1e-9, atol=10 ** -places)
            bad = ~(both_nan | close)
            assert not bad.any(), f"{c}: {a.loc[bad].head(3).to_dict('records')} vs {b.loc[bad].head(3).to_dict('records')}"
        else:
            xs, ys = x.astype(object).where(x.notna(), None), y.astype(object).where(y.notna(), None)
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"{c}: row {bad[0]}: {xs.iloc[bad[0]]!r} vs {ys.iloc[bad[0]]!r}"
