"""Column summaries: describe-style statistics with exact quartiles, and approximate quartiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
#: Approximate quartiles miss their rank by at most one part in so many.
ACCURACY = 10_000
#: Exact quartiles are looked for within this share of the rows around the approximate ones.
MARGIN = 4 / ACCURACY
#: Columns with at most so many values are counted whole.
SHORT = 100_000


def _stack(row_exprs: list[str], columns: str) -> str:
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) as ({columns})"


def _bounds(values: DataFrame, columns: Sequence[str]) -> dict[str, list[tuple[float, float]] | None]:
    """For each column a range of values around each quartile; None for columns short enough to count whole."""
    ends = [q + side * MARGIN for q in QUARTILES for side in (-1, 1)]
    # NaN sorts last, as infinity does here
    found = values.agg(*[F.count(c).alias(f"{c}__n") for c in columns],
                       *[F.percentile_approx(F.nanvl(c, F.lit(math.inf)), ends, ACCURACY).alias(f"{c}__ends")
                         for c in columns]).first()
    last = lambda end: math.nan if end == math.inf else end
    return {c: [(low, last(high)) for low, high in zip(found[f"{c}__ends"][::2], found[f"{c}__ends"][1::2])]
            if found[f"{c}__n"] > SHORT else None for c in columns}


def _near_quartiles(values: DataFrame, bounds: dict[str, list[tuple[float, float]] | None]) -> DataFrame:
    """The number of values and the two around each quartile: measure, n, low_0, low_1, low_2, high_0, high_1, high_2.

    Values within the bounds are counted one by one, those of each zone between them together, as null.
    """
    cells = []
    for name, ranges in bounds.items():
        value, zone, kept = F.col(name), F.lit(2 * len(ranges or ())), F.lit(None).cast("double")
        for i, (low, high) in reversed(list(enumerate(ranges or ()))):
            below, inside = value < F.lit(low), value <= F.lit(high)
            zone = F.when(below, 2 * i).when(inside, 2 * i + 1).otherwise(zone)
            kept = F.when(below, F.lit(None)).when(inside, value).otherwise(kept)
        cells.append(F.struct(F.lit(name).alias("measure"), value.isNotNull().cast("long").alias("present"),
                              zone.alias("zone"), (kept if ranges else value).alias("value")))
    counted = values.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*") \
        .groupBy("measure", "zone", "value").agg(F.sum("present").alias("rows"))
    measure = Window.partitionBy("measure")
    ranked = counted.withColumn("n", F.sum("rows").over(measure)).where("rows > 0 OR n = 0") \
        .withColumn("upto", F.sum("rows").over(measure.orderBy("zone", "value")))
    at = lambda place: F.min(F.when(F.col("upto") > place, F.struct("zone", "value")))["value"]
    places = [(F.col("n") - 1) * q for q in QUARTILES]
    return ranked.groupBy("measure").agg(F.max("n").alias("n"), *[at(F.floor(p)).alias(f"low_{i}") for i, p in enumerate(places)],
                                         *[at(F.ceil(p)).alias(f"high_{i}") for i, p in enumerate(places)])


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles of each column, interpolated between the two nearest ranks; null for a column without values.

    Approximate quartiles bound where the exact ones lie. Then only the few values within those bounds are told
    apart, and all others are counted where they are read, so no column is sorted or moved.
    Columns: measure, p25, p50, p75.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    bounds = _bounds(values, columns)
    near = _near_quartiles(values, bounds).checkpoint(eager=True)
    # a quartile outside its bounds has no value: count such a column whole
    missed = [r.measure for r in near.collect() if bounds[r.measure] and None in r]
    if missed:
        whole = _near_quartiles(values.select(*missed), dict.fromkeys(missed))
        near = near.where(~F.col("measure").isin(missed)).unionByName(whole)
    picks = []
    for i, q in enumerate(QUARTILES):
        place, low, high = (F.col("n") - 1) * q, F.col(f"low_{i}"), F.col(f"high_{i}")
        part = place - F.floor(place)
        picks.append(F.when(part > 0, low * (1 - part) + high * part).otherwise(low).alias(f"p{round(100 * q)}"))
    return near.select("measure", *picks)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std (n − 1), min, p25/p50/p75 (linear interpolation), max of each column."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    rows = [f"'{c}', `{c}__count`, `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__max`" for c in columns]
    out = df.agg(*aggs).selectExpr(_stack(rows, "measure, count, mean, std, min, max"))
    return out.join(exact_quartiles(df, columns), "measure") \
        .select("measure", F.col("count").cast("bigint"),
                *[F.col(c).cast("double") for c in ("mean", "std", "min", "p25", "p50", "p75", "max")])


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact n, min, max and approximate quartiles (rank error ≤ n/accuracy)."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.percentile_approx(c, list(QUARTILES), accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    rows = [f"'{c}', `{c}__n`, `{c}__min`, `{c}__q`[0], `{c}__q`[1], `{c}__q`[2], `{c}__max`" for c in columns]
    out = wide.selectExpr(_stack(rows, "measure, n, min, p25, p50, p75, max"))
    return out.select("measure", F.col("n").cast("bigint"),
                      *[F.col(c).cast("double") for c in ("min", "p25", "p50", "p75", "max")])
