"""From raw documents to training tokens: filter, de-duplicate, mix and encode.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the columns of
the documents they were given. `run` writes each result as Parquet below the shared folder and reads it
again for the next stage, so a lost executor costs tasks, not stages.

Stages decide by doc_id and leave every other column as it is, whatever its name. Rows without a doc_id
can't be named in a decision and pass; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import bpe, frames, mixing, neardup, quality, toxicity

#: Percent of shared five-word shingles from which two documents count as copies.
COPY_PERCENT = 80


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Drop the documents whose ids are in `rejected`."""
    ids = frames.saved(rejected.where(F.col("doc_id").isNotNull()).select("doc_id").distinct(), name)
    return frames.keyed(docs, ids, ids.count(), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the stored labels of four folds of five.

    Null and empty texts count as rejected.
    """
    labels = frames.read(spark, data_dir, "labels")
    scored = quality.score_quality(docs, labels, frames.fold(F.col("doc_id"), 5) != 0)
    return _without(docs, scored.where("predicted = 0"), "poor-documents")


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with enough significant toxic passages; learns from the stored labels of two folds of three.

    Null and empty texts have no passages and stay.
    """
    labels = frames.read(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, labels, frames.fold(F.col("doc_id"), 3) != 1)
    return _without(docs, scored.where("predicted = 1"), "toxic-documents")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows that repeat an id with the same text count once. Different texts that share an id are judged each by
    itself. Texts without words are copies of nothing.
    """
    found = neardup.near_duplicates(docs, COPY_PERCENT).where("doc_id IS NOT NULL")
    found = frames.saved(found.select("doc_id", F.col("text_hash").alias("_text_hash"), "kept"), "judged")
    copies = found.where("NOT kept").drop("kept").distinct()
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    few = copies.count() <= frames.BROADCAST_ROWS
    kept = hashed.join(F.broadcast(copies) if few else copies, ["doc_id", "_text_hash"], "left_anti")
    if not found.where("kept").groupBy("doc_id", "_text_hash").count().where("count > 1").isEmpty():
        kept = (kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "_text_hash"])
                .unionByName(kept.where("doc_id IS NULL")))
    return kept.drop("_text_hash").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares; a document has up to three rows.

    Null and empty texts have no words, so they are repeated or left out as their source's rate says.
    """
    copies = (mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_mix_copies"))
              .where("doc_id IS NOT NULL"))
    copies = frames.saved(copies, "copies")
    repeated = frames.keyed(docs, copies, copies.count(), "left").where(F.coalesce("_mix_copies", F.lit(1)) > 0)
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("_mix_copies", F.lit(1).cast("long"))))
    return repeated.withColumn("_mix_copies", times).select(*[F.col(f"`{c}`") for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text with the byte-level vocabulary in TOKENIZER_DIR, decode it, and return digests of both.

    Null and empty texts have no ids and the digests of nothing.
    """
    return bpe.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = frames.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = frames.saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
