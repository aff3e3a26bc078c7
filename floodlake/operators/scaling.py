"""Min-max scaling, risk labels and an exact-size seeded split."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodlake.operators.ordering import number_rows


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Min and max of each column in one pass; a single small row reaches the driver."""
    row = df.agg(*[F.min(c).alias(f"min_{c}") for c in columns],
                 *[F.max(c).alias(f"max_{c}") for c in columns]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}


def scaled(c: str, lo, hi) -> Column:
    """(x − lo)/(hi − lo); a constant (or empty) column gives 0 for non-null values."""
    x = F.col(c)
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def minmax_scale(df: DataFrame, columns: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    """Scale ``columns`` to [0, 1] using ranges fitted on ``fit`` (default: ``df``)."""
    ranges = column_ranges(fit if fit is not None else df, columns)
    return df.withColumns({c: scaled(c, *ranges[c]) for c in columns})


def risk_label(severity: Column | str, no_flood: str = "No Flood") -> Column:
    """0 when the severity is exactly 'No Flood' (or null), else 1."""
    s = F.col(severity) if isinstance(severity, str) else severity
    return F.when(s.isNull() | (s == F.lit(no_flood)), F.lit(0)).otherwise(F.lit(1)).cast("int")


def seeded_split(df: DataFrame, test_share: float, seed: int, value_columns: Sequence[str] | None = None,
                 name: str = "split") -> DataFrame:
    """Mark exactly ceil(test_share · n) rows 'test' and the rest 'train'.

    Rows are ordered by a seeded 64-bit hash of their values, then by the values
    themselves, so membership depends only on the seed and the data and not on
    partitioning or row order. The ranking is distributed (range partitions plus
    offsets), never a single-task sort.
    """
    cols = list(value_columns or df.columns)
    n = df.count()
    n_test = math.ceil(round(test_share * n, 9))
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    ranked = number_rows(hashed, ["_h", *cols], name="_rank")
    return ranked.withColumn(name, F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_h", "_rank")
