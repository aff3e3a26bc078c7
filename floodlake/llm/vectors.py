"""Queries against all vectors, dealt out as blocks of queries times blocks of candidates."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodlake.llm import frames

CANDIDATE_ROWS, QUERY_ROWS = 4096, 1024

#: (queries, candidates) -> for each query the positions of its best candidates and their scores
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows (vec_id, vector of doubles) without null ids, null or empty vectors, or null, NaN or infinite parts."""
    vector = F.col("embedding").cast("array<double>")
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~broken))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in order of id; of rows that share an id, the smallest vector stays."""
    ids = table.column("vec_id").to_numpy()
    rows = np.asarray(table.column("vector").combine_chunks().flatten()).reshape(len(ids), -1)
    order = np.lexsort((*rows.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    ids, rows = ids[order], rows[order]
    first = np.r_[True, ids[1:] != ids[:-1]]
    return ids[first], rows[first]


def search(vectors: DataFrame, is_query: Column, k: int, best: BlockSearch, score_type: str) -> DataFrame:
    """The k best other vectors of each query, ties to the smaller id.

    `vectors` comes from `usable_vectors`; only vectors of equal length are compared. Every task gets one
    block of queries and one of candidates, both of bounded size, and returns its k best per query.
    Columns: query_id, rank (from 1), vec_id, score.
    """
    vectors = frames.saved(vectors, "vectors")
    rows, queries = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    candidate_blocks, query_blocks = math.ceil(rows / CANDIDATE_ROWS) or 1, math.ceil(queries / QUERY_ROWS) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    candidates = vectors.select("vec_id", "vector", length, block(candidate_blocks).alias("c"),
                                every(query_blocks).alias("q"))
    asked = vectors.where(is_query).select("vec_id", "vector", length, every(candidate_blocks).alias("c"),
                                           block(query_blocks).alias("q"))

    def search_block(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            query_ids, query_rows = _matrix(left)
            ids, candidate_rows = _matrix(right)
            for query_id, (at, score) in zip(query_ids, best(query_ids, query_rows, ids, candidate_rows)):
                found.append((np.full(len(at), query_id), ids[at], score))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.int64() if score_type == "long" else pa.float64())})

    keys = ["length", "c", "q"]
    near = (asked.groupBy(*keys).cogroup(candidates.groupBy(*keys))
            .applyInArrow(search_block, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def first_k(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, ties to the smaller id."""
    if len(score) > k:
        kept = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    else:
        kept = np.arange(len(score))
    return kept[np.lexsort((ids[kept], -score[kept]))][:k]
