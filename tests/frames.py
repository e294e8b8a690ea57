"""Comparison of a Spark result with a DuckDB result, for the SQL cross-checks."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("venues", "markets", "ticks", "klines", "model_scores", "balances", "run_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "tzinfo"):
            s = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype("float64")
        out[c] = s
    return out


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-8) -> list[str]:
    """Differences between two results with the same columns, ignoring row order."""
    problems = []
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return [f"columns missing on the SQL side: {missing}"]
    a, b = _normal(spark_pdf[cols]), _normal(duck_pdf[cols])
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
        return problems
    numeric = [c for c in cols if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in cols if c not in numeric]
    if keys:
        a = a.sort_values(keys, kind="stable", na_position="first").reset_index(drop=True)
        b = b.sort_values(keys, kind="stable", na_position="first").reset_index(drop=True)
    else:
        a = a.sort_values(cols, kind="stable").reset_index(drop=True)
        b = b.sort_values(cols, kind="stable").reset_index(drop=True)
    for c in keys:
        x, y = a[c].astype(object), b[c].astype(object)
        bad = ~((x == y) | (x.isna() & y.isna()))
        if bad.any():
            i = int(np.argmax(bad.to_numpy()))
            problems.append(f"{c}: {int(bad.sum())} rows differ, first at {i}: {x.iloc[i]!r} vs {y.iloc[i]!r}")
    for c in numeric:
        x = pd.to_numeric(a[c], errors="coerce").to_numpy("float64")
        y = pd.to_numeric(b[c], errors="coerce").to_numpy("float64")
        same = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True) | (np.isinf(x) & np.isinf(y) & (x == y))
        if not same.all():
            i = int(np.argmax(~same))
            problems.append(f"{c}: {int((~same).sum())} rows differ, first at {i}: {x[i]!r} vs {y[i]!r}")
    return problems
