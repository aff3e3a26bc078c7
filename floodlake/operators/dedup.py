"""De-duplication and priority merges as partial aggregations.

Keeping "the first row per key" is written as ``min(struct(order..., row...))``
per key. Unlike ``row_number()`` over a window, this aggregates inside every
task before the shuffle, so a key holding a third of all rows sends one partial
row per task, not all its rows to one task. Null keys form one group, as in
``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending).

    Rows tied on ``order`` and equal in every column are interchangeable; among
    tied rows that differ, the smallest by the remaining columns is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    first = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return first.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def priority_union(frames: Sequence[DataFrame], keys: Sequence[str], tie_break: Sequence[str],
                   source_names: Sequence[str] | None = None) -> DataFrame:
    """Stack frames by name and keep one row per key, earlier frames winning.

    Within a frame the row smallest by ``tie_break`` wins. The winning frame's
    position is in ``_priority`` and, when given, its name in ``source``.
    """
    tagged = []
    for i, frame in enumerate(frames):
        f = frame.withColumn("_priority", F.lit(i))
        if source_names is not None:
            f = f.withColumn("source", F.lit(source_names[i]))
        tagged.append(f)
    stacked = tagged[0]
    for f in tagged[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return keep_first(stacked, keys, ["_priority", *tie_break])
