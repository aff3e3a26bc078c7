"""Small column-shaping operators shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: Mapping[str, str], drop: Iterable[str] = ()) -> DataFrame:
    """Keep the mapped columns that exist, renamed, and drop helper columns if
    present; absent columns are skipped instead of failing."""
    present = [c for c in mapping if c in df.columns]
    out = df.select(*[F.col(f"`{c}`").alias(mapping[c]) for c in present])
    return out.drop(*[c for c in drop if c in out.columns])


def region_filter(df: DataFrame, column: str, regions: Iterable[str], keep_unknown: bool = False,
                  unknown: str = "Unknown") -> DataFrame:
    """Rows whose region is listed (and, optionally, the 'Unknown' ones)."""
    wanted = list(regions) + ([unknown] if keep_unknown else [])
    return df.where(F.col(column).isin(wanted))


def stamp_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns (country, state, run date, ...); the run date is an
    argument, never the clock."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})
