"""Pivots whose columns come from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_wide(df: DataFrame, index: str, columns: str, values: str, fill=0, strict: bool = False,
               unique_by: str | None = None) -> DataFrame:
    """One row per ``index`` value and one column per distinct ``columns`` value.

    Values are summed per (index, column) first, so the pivot itself only sees
    one row per cell. The column names are the only data collected to the
    driver; they are sorted so the layout is stable. With ``strict``, a repeated
    (index, column) pair fails the job instead of being summed; ``unique_by``
    names the column whose (index, value) pairs must be unique instead, when
    several of its values share one output column.
    """
    key = unique_by or columns
    if strict and unique_by:
        df = df.groupBy(index, key, columns).agg(F.sum(values).alias(values), F.count(F.lit(1)).alias("_n0")) \
            .withColumn(values, F.when(F.col("_n0") > 1, F.raise_error(F.concat(
                F.lit("repeated pivot key: "), F.col(index).cast("string"), F.lit(" / "),
                F.col(key).cast("string")))).otherwise(F.col(values)))
        strict = False
    cells = df.groupBy(index, columns).agg(F.sum(values).alias(values), F.count(F.lit(1)).alias("_n"))
    if strict:
        cells = cells.withColumn(values, F.when(F.col("_n") > 1, F.raise_error(F.concat(
            F.lit("repeated pivot key: "), F.col(index).cast("string"), F.lit(" / "),
            F.col(columns).cast("string")))).otherwise(F.col(values)))
    cells = cells.checkpoint(eager=True)  # read for the column names and again for the pivot
    names = sorted(r[0] for r in cells.select(columns).where(F.col(columns).isNotNull()).distinct().collect())
    wide = cells.where(F.col(columns).isNotNull()).groupBy(index).pivot(columns, names).agg(F.first(values))
    if fill is not None and names:
        wide = wide.na.fill(fill, names)
    return wide
