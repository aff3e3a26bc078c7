"""DataFrame helpers shared by the operators: saved intermediates, folds, labelled samples and components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.session import fresh_dir

#: Largest id list that is sent to every executor; longer ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Bytes of text in one Arrow batch.
BATCH_BYTES = 4 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """doc_id (long) and text, which Spark from now on hands to Python in batches of a few megabytes.

    By default a batch has 10,000 rows however long they are, and several copies of it exist at once.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result below the shared folder once and read it from there.

    Later steps then neither recompute it nor depend on executors that held it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """Cross-validation fold of a document: crc32 of its id as text, modulo `folds`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def keyed(df: DataFrame, ids: DataFrame, rows: int, how: str = "inner") -> DataFrame:
    """Join on doc_id with a list of `rows` ids; the list goes to every executor only while it is short."""
    return df.join(F.broadcast(ids) if rows <= BROADCAST_ROWS else ids, "doc_id", how)


def hashed_share(key: Column, wanted: int, present: int) -> Column:
    """True for about `wanted` of `present` rows, always the same ones."""
    steps = 1 << 30
    return F.pmod(F.xxhash64(key), F.lit(steps)) < math.ceil(steps * min(1.0, wanted / max(1, present)))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts with a 0/1 label: every labelled row, or a fixed random share of about `max_rows` of them.

    Labels are (doc_id, `label`). Documents with contradicting labels are left out, repeated equal ones
    count once. Columns: doc_id, text, label (int).
    """
    clean = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_other"))
             .where("label = _other").drop("_other"))
    chosen = clean.where(hashed_share(F.col("doc_id"), max_rows, clean.count()))
    return keyed(texts(documents), chosen, max_rows)


def summed_vectors(partials: DataFrame, dtype: str = "int64", last: int = 16) -> np.ndarray | None:
    """Add up vectors that tasks return as rows of one binary column `v`.

    `last` tasks add first, then one task adds their sums, row by row, so that one vector reaches the driver.
    """
    def add(batches):
        total = None
        for batch in batches:
            for cell in batch.column(0):
                vector = np.frombuffer(cell.as_buffer(), dtype=dtype)
                total = vector.copy() if total is None else total + vector
        if total is not None:
            yield pa.record_batch({"v": pa.array([total.tobytes()], pa.binary())})

    sums = partials.repartition(last).mapInArrow(add, "v binary")
    total = sums.repartition(1).mapInArrow(add, "v binary").first()
    return np.frombuffer(bytes(total.v), dtype=dtype) if total else None


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One step of star contraction: point neighbours at the smallest node around each node."""
    if larger:
        around = edges.union(edges.select("b", "a"))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(smallest, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
    return (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("a", F.col("m").alias("b"))).where("a != b").distinct())


def _is_settled(edges: DataFrame) -> bool:
    """True when every node points at one smaller node that points nowhere itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("out").alias("n"), F.min("out").alias("least")) \
        .where("n > 1 OR (n = 1 AND least = 0)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    `edges` holds two long columns. Alternates large-star and small-star contraction, which needs a
    number of rounds that grows with the logarithm of the graph, and never gathers a component in one
    task. Columns: id, component.
    """
    # a round reads its edges several times, so they are written first
    edges = saved(edges.toDF("a", "b").where("a != b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _is_settled(edges):
        edges = saved(_stars(_stars(edges, larger=True), larger=False), "components")
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())
