"""Nearest-value lookups (as-of joins in both directions) without cross joins.

For every probe value, find the largest reference value at or below it and the
smallest at or above it, within the same group. Values are put into buckets of
a fixed width: a probe first looks in its own bucket with an equi-join; when
its bucket holds no reference value on one side, the answer is the extreme of
the nearest non-empty bucket on that side, taken from a small per-bucket
summary carried forward and backward with windows over buckets. Probe and
reference values are de-duplicated first, so repeated keys cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_neighbours(probes: DataFrame, refs: DataFrame, group: Sequence[str], probe: str, ref: str,
                       width: float) -> DataFrame:
    """For each distinct (group, probe value): ``below`` and ``above`` reference values.

    ``probes`` holds ``group`` and ``probe``; ``refs`` holds ``group`` and ``ref``.
    Null probe or reference values are ignored. Returns group, probe, below, above.
    """
    group = list(group)
    p = probes.select(*group, F.col(probe).alias("_v")).where(F.col("_v").isNotNull()).distinct() \
        .withColumn("_b", F.floor(F.col("_v") / F.lit(width)))
    r = refs.select(*group, F.col(ref).alias("_r")).where(F.col("_r").isNotNull()).distinct() \
        .withColumn("_b", F.floor(F.col("_r") / F.lit(width)))
    # Same-bucket candidates.
    local = p.join(r, [*group, "_b"], "left").groupBy(*group, "_v", "_b").agg(
        F.max(F.when(F.col("_r") <= F.col("_v"), F.col("_r"))).alias("_lo"),
        F.min(F.when(F.col("_r") >= F.col("_v"), F.col("_r"))).alias("_hi"))
    # Per-bucket extremes, carried to the buckets that follow and precede them.
    buckets = r.groupBy(*group, "_b").agg(F.max("_r").alias("_bmax"), F.min("_r").alias("_bmin"))
    probe_buckets = p.select(*group, "_b").distinct().withColumn("_probe", F.lit(True))
    allb = buckets.unionByName(probe_buckets, allowMissingColumns=True)
    w_before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    w_after = Window.partitionBy(*group).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    carried = allb.groupBy(*group, "_b").agg(F.max("_bmax").alias("_bmax"), F.min("_bmin").alias("_bmin"),
                                            F.max("_probe").alias("_probe")) \
        .withColumn("_prev", F.max("_bmax").over(w_before)) \
        .withColumn("_next", F.min("_bmin").over(w_after)) \
        .where(F.col("_probe")).select(*group, "_b", "_prev", "_next")
    out = local.join(carried, [*group, "_b"], "left")
    return out.select(*group, F.col("_v").alias(probe), F.coalesce("_lo", "_prev").alias("below"),
                      F.coalesce("_hi", "_next").alias("above"))


def pick_nearest(below: str, above: str, value: str, prefer: str = "lower") -> F.Column:
    """The closer of ``below`` and ``above``; ties go to ``prefer`` ('lower' or 'higher')."""
    d_lo = F.col(value) - F.col(below)
    d_hi = F.col(above) - F.col(value)
    tie_lo = d_lo <= d_hi if prefer == "lower" else d_lo < d_hi
    return F.when(F.col(below).isNull(), F.col(above)).when(F.col(above).isNull(), F.col(below)) \
        .when(tie_lo, F.col(below)).otherwise(F.col(above))
