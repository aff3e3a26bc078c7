"""Exact top-k inner products by reading sorted lists without random access.

Each block of candidates keeps one list per dimension, sorted by value. For a query the lists are read
in step from the end that adds most. What was read gives every candidate a lower and an upper bound:
unread parts add at most the last value read from their list and at least the list's last value. Reading
stops when few enough candidates can still reach the k-th best lower bound; those get their final scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames, vectors

SCALE = 1024
#: Shares of the lists after which the bounds are compared.
DEPTHS = (1 / 4, 1 / 2, 3 / 4, 9 / 10, 1.0)
#: Candidates, as a multiple of k, that may be left when reading stops.
LEFT_OVER = 8


class SortedLists:
    """One list per dimension over a block of integer vectors, readable from either end."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        order = np.argsort(rows.T, axis=1, kind="stable")
        values = np.take_along_axis(rows.T, order, axis=1).astype(float)
        self.order = np.stack([order, order[:, ::-1]])
        self.values = np.stack([values, values[:, ::-1]])

    def candidates(self, query: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Positions that may be among the k best, everything else provably is not; and how far each list was read."""
        count, end, lists = len(self.rows), (query >= 0).astype(int), np.arange(len(query))
        if count <= LEFT_OVER * k:
            return np.arange(count), 0
        least = self.values[end, lists, -1] * query
        known, floor, read = np.zeros(count), np.full(count, least.sum()), 0
        for depth in DEPTHS:
            until = max(read + 1, int(count * depth))
            at = self.order[end, lists, read:until].ravel()
            known += np.bincount(at, (self.values[end, lists, read:until] * query[:, None]).ravel(), count)
            if until >= count:  # all is read, and what is known are the final scores
                return np.flatnonzero(known >= np.partition(known, count - k)[count - k]), count
            floor -= np.bincount(at, np.repeat(least, until - read), count)
            last = self.values[end, lists, until - 1] * query
            seen = self.order[end, lists, :until].ravel() if read else at
            ceiling = last.sum() - np.bincount(seen, np.repeat(last, until), count)
            bar = np.partition(known + floor, count - k)[count - k]
            possible = np.flatnonzero(known + ceiling >= bar)
            if len(possible) <= LEFT_OVER * k:
                return possible, until
            read = until
        return np.arange(count), read


def _best(k: int):
    def best(query_ids, queries, ids, rows):
        lists = SortedLists(np.floor(SCALE * rows).astype(np.int64))
        found = []
        for query_id, query in zip(query_ids, np.floor(SCALE * queries).astype(np.int64)):
            possible, _ = lists.candidates(query, k + 1)  # the query itself may be one
            possible = possible[ids[possible] != query_id]
            score = lists.rows[possible] @ query
            chosen = vectors.first_k(score, ids[possible], k)
            found.append((possible[chosen], score[chosen]))
        return found
    return best


def top_k_products(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k largest inner products of each query vector with all others, on parts turned into floor(1024 * x).

    `embeddings` has vec_id and embedding; `is_query` is a condition on vec_id. Vectors that are null or
    empty, or hold null or non-finite parts, take no part, nor do rows without an id; vectors of different
    lengths are not compared; a repeated vec_id counts once. Ties go to the smaller vec_id. With fewer than
    k others all are returned. Columns: query_id, rank (from 1), vec_id, score (long).
    """
    return vectors.search(vectors.usable_vectors(embeddings), is_query, k, _best(k), "long")


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest inner products of every hundredth stored vector."""
    return top_k_products(frames.read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
