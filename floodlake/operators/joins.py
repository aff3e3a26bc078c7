"""Join forms that hold up under skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_skew_safe(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """A left outer equi-join written as inner join plus unmatched left rows.

    A left outer join can neither broadcast its left side nor split a skewed
    right-side key. The inner join can do both (adaptive execution broadcasts
    whichever side is small, or splits a hot key), and the unmatched rows come
    from an anti join against the right side's distinct keys, which are
    aggregated before the shuffle. Right columns are null for unmatched rows.
    """
    cond = reduce(lambda a, b: a & b, [left[lk] == right[rk] for lk, rk in on])
    inner = left.join(right, cond, "inner")
    keys = right.select(*[F.col(rk).alias(f"_k{i}") for i, (_, rk) in enumerate(on)]).distinct()
    anti_cond = reduce(lambda a, b: a & b, [left[lk] == keys[f"_k{i}"] for i, (lk, _) in enumerate(on)])
    unmatched = left.join(keys, anti_cond, "left_anti")
    for f in right.schema.fields:
        if f.name not in unmatched.columns:
            unmatched = unmatched.withColumn(f.name, F.lit(None).cast(f.dataType))
    return inner.unionByName(unmatched.select(*inner.columns))
