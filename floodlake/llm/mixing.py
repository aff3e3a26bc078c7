"""Mix sources to target weights by entropy balancing.

Among all document rates that give every source its target number of words, the one closest to taking each
document once (in relative entropy, by word) has the form exp(sum of duals of the document's categories).
The duals solve a convex problem. Its Newton steps need only sums per category, which Spark computes;
documents of one category share a diagonal entry of the curvature, so each step is exact for its family.
Rates are then rounded to whole copies so that the words taken stay close to the targets.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlake.llm import frames

MOST_COPIES = 3
#: Documents that are rounded together.
ROUNDED_ROWS = 5000
#: Largest relative error of a target at which the Newton steps end, and the steps allowed.
TOLERANCE, MOST_STEPS = 1e-6, 60


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: DataFrame, total: Column, most: float = MOST_COPIES) -> DataFrame:
    """Share a total by weight, no category above `most` times its size; what is cut goes to the others by weight.

    `sizes` has category, size and weight (above 0), one row per category. Categories are capped in order
    of size over weight; of the levels that running sums over that order give, the highest that leaves its
    own category uncapped is the right one. Adds `target`.
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), F.col("category").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = ((total.over(whole) - most * F.coalesce(F.sum("size").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    leveled = sizes.withColumn("_level", level)
    fits = F.col("_level") * F.col("weight") <= most * F.col("size")
    return (leveled.withColumn("_final", F.max(F.when(fits, F.col("_level"))).over(whole))
            .withColumn("target", F.least(most * F.col("size"), F.coalesce(F.col("weight") * F.col("_final"),
                                                                          most * F.col("size"))).cast("double"))
            .drop("_level", "_final"))


def balanced_rates(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Rates that meet the targets of every family of categories.

    `cells` has one row per combination of categories, with its number of words in `size`. `targets` maps
    the name of each category column to a table (category, target). Adds `rate`. Targets of different
    families must be possible together, else the steps end with an error.
    """
    current = cells.withColumn("_dual", F.lit(0.0))
    rate = F.exp("_dual")
    for _ in range(MOST_STEPS):
        worst = 0.0
        for family, wanted in targets.items():
            sums = current.groupBy(F.col(family).alias("_c")).agg(F.sum(F.col("size") * rate).alias("_now"))
            wanted = wanted.select(F.col("category").alias("_t"), F.col("target").alias("_target"))
            # gradient over curvature; a step up in the dual is at most 2, a step down at most 1
            steps = sums.join(wanted, F.col("_c").eqNullSafe(F.col("_t"))).select(
                "_c", F.when(F.col("_now") > 0, F.col("_target") / F.col("_now") - 1).otherwise(0.0).alias("_step"))
            current = frames.saved(current.join(steps, F.col(family).eqNullSafe(F.col("_c")))
                                   .withColumn("_dual", F.col("_dual") + F.least("_step", F.lit(2.0)))
                                   .drop("_c"), "duals")
            worst = max(worst, current.agg(F.max(F.when(F.col("size") > 0, F.abs("_step")))).first()[0] or 0.0)
            current = current.drop("_step")
        if worst <= TOLERANCE:
            return current.withColumn("rate", rate).drop("_dual")
    raise ValueError("the targets can't be met together")


def _rounded(rows: pa.Table) -> pa.Table:
    """Whole copies whose words come close to the sum of rate * size; larger documents are settled first."""
    rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
    rate = rows.column("rate").to_numpy().clip(0, MOST_COPIES)
    copies = np.floor(rate + 1e-9).astype(np.int64)
    missing, extra = 0.0, np.zeros(len(rate), dtype=np.int64)
    for at, (part, size) in enumerate(zip((rate - copies).clip(min=0).tolist(), rows.column("size").to_pylist())):
        missing += part * size
        if part > 1e-9 and missing >= size / 2:
            extra[at] = 1
            missing -= size
    return rows.select(["doc_id", "source", "size"]).append_column("copies", pa.array(copies + extra))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """How many copies of each document a mix takes so that every source gets its share of all words.

    Sources in code-point order, null last, have the given weights in turn. No source gets more than three
    times its own words; the excess goes to the others by weight. Null and empty texts have size 0 and are
    taken as their source's rate says. Each input row gives one row; other columns are ignored. Runs agree.
    Columns: doc_id, source, size, source_size, target (of the source), copies (0 to 3), taken (copies * size).
    """
    sized = frames.saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                          word_count(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy(F.col("source").alias("category")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    turn = F.row_number().over(Window.orderBy(F.col("category").asc_nulls_last())) - 1
    weight = reduce(lambda rest, i: F.when(turn % len(weights) == i, F.lit(weights[i])).otherwise(rest),
                    range(len(weights)), F.lit(weights[0]))
    targets = frames.saved(capped_targets(sources.withColumn("weight", weight), F.sum("size")), "targets")
    rates = balanced_rates(targets.select(F.col("category").alias("source"), "size"), {"source": targets})
    plan = (targets.join(rates.select("source", "rate"), F.col("category").eqNullSafe(F.col("source")))
            .select("category", F.col("size").alias("source_size"), "target", "rate",
                    F.ceil(F.col("rows") / ROUNDED_ROWS).alias("groups")))
    plan = frames.saved(plan, "rates")
    rated = sized.join(plan.select("category", "rate", "groups"), F.col("category").eqNullSafe(F.col("source")))
    copies = (rated.groupBy("source", F.pmod(F.xxhash64("doc_id"), F.col("groups")).alias("part"))
              .applyInArrow(_rounded, "doc_id long, source string, size long, copies long"))
    return (copies.join(plan.select("category", "source_size", "target"), F.col("category").eqNullSafe(F.col("source")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of all stored documents in a mix with source weights 1, 2, 3 in turn."""
    return mix_sources(frames.read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
