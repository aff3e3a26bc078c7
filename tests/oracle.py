"""Comparison of Spark query results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    """Nulls, NaN and NaT become None; dates and timestamps become naive UTC
    datetimes; numpy scalars become Python ones."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, np.datetime64, datetime.date)):
        if pd.isna(v):
            return None
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def normalised_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}")
                                             for x in r))


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when both frames hold the same multiset of rows (floats compared with
    tolerance), else a short description of the first difference."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in ref_df.columns]
    if missing:
        return f"reference lacks columns {missing}"
    if len(spark_df) != len(ref_df):
        return f"row counts differ: {len(spark_df)} vs {len(ref_df)}"
    a, b = normalised_rows(spark_df, cols), normalised_rows(ref_df, cols)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            return f"row {i} differs: {ra} vs {rb}"
    return None
