"""Distributed numbering of rows, without a single-partition window.

``row_number()`` over a window with no partition (or a hot partition key) sorts
everything in one task. Here the rows are range-partitioned on the full sort
order, so a hot group is spread over many partitions; each partition numbers
its rows locally and a tiny table of per-partition counts supplies offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = (),
                name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each ``group`` (whole table if none).

    Ties in ``order`` get consecutive numbers in an unspecified order.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(g) for g in group]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, *order_cols).sortWithinPartitions(*keys, *order_cols)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Checkpoint the tagging so a retried task cannot renumber rows differently.
    tagged = tagged.checkpoint(eager=True)
    blocks = tagged.groupBy(*group, "_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = tagged.join(offsets.select(*group, "_pid", "_first", "_offset"), [*group, "_pid"], "inner")
    return out.withColumn(name, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1) \
        .drop("_pid", "_mid", "_first", "_offset")
