"""Approximate nearest neighbours by cosine with a forest of sorted hash strings.

Every tree gives a vector a string of sign bits from random directions and keeps the strings sorted, so
the vectors that share a prefix lie side by side. A query descends to its longest matching prefix in each
tree, then climbs in all trees at once, one bit shorter each time, and scores the vectors it meets.

How far to climb depends on the neighbours found so far: two vectors at an angle a agree in a bit with
probability 1 - a / pi, which gives the chance that a vector as close as the k-th best is still unseen.
Climbing stops when that falls below `miss`. Near copies are found after a few steps; where nothing is
close, the search widens by itself until most vectors are scored, so no fixed limit drops candidates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames, vectors

TREES, BITS = 32, 24
MISS = 0.1


class PrefixForest:
    """Sorted arrays of hash strings over a block of unit vectors."""

    def __init__(self, units: np.ndarray, seed: int = 5):
        self.units = units
        self.directions = np.random.default_rng(seed).standard_normal((units.shape[1], TREES * BITS))
        codes = self.codes(units)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, units: np.ndarray) -> np.ndarray:
        """One integer of BITS bits per tree and vector."""
        bits = (units @ self.directions > 0).reshape(len(units), TREES, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1))).T

    def ranges(self, units: np.ndarray) -> np.ndarray:
        """First and last position of every prefix length (0 to BITS), tree and query."""
        codes, found = self.codes(units), np.empty((BITS + 1, 2, TREES, len(units)), dtype=np.int64)
        for length in range(BITS + 1):
            low = codes >> (BITS - length) << (BITS - length)
            for tree in range(TREES):
                found[length, 0, tree] = np.searchsorted(self.sorted[tree], low[tree])
                found[length, 1, tree] = np.searchsorted(self.sorted[tree], low[tree] + (1 << (BITS - length)))
        return found

    def nearest(self, unit: np.ndarray, ranges: np.ndarray, own: int, k: int, miss: float) -> np.ndarray:
        """Positions scored for one query before the climb stopped; `own` is its own position or -1."""
        met, cosines = np.zeros(len(self.units), dtype=bool), np.full(len(self.units), -2.0)
        counts = (ranges[:, 1] - ranges[:, 0]).sum(axis=1)
        scored = 0
        for length in range(BITS, -1, -1):
            if length and counts[length] <= max(k, 2 * scored):
                continue  # hardly anything new on this level
            scored = counts[length]
            before = met.copy()
            met[np.concatenate([self.order[t, a:z] for t, (a, z) in enumerate(ranges[length].T.tolist())])] = True
            new = np.flatnonzero(met & ~before)
            cosines[new] = self.units[new] @ unit
            if own >= 0:
                cosines[own] = -2.0
            if np.count_nonzero(met) > k:
                bar = np.partition(cosines, len(cosines) - k)[len(cosines) - k]
                agree = 1 - np.arccos(np.clip(bar, -1, 1)) / np.pi
                if bar > -2 and (1 - agree ** length) ** TREES <= miss:
                    break
        if own >= 0:
            met[own] = False
        return np.flatnonzero(met)


def _best(k: int, miss: float):
    def best(query_ids, queries, ids, rows):
        forest = PrefixForest(rows / np.linalg.norm(rows, axis=1)[:, None])
        units = queries / np.linalg.norm(queries, axis=1)[:, None]
        ranges, found = forest.ranges(units), []
        places = np.searchsorted(ids, query_ids).clip(max=len(ids) - 1)
        for number, query_id in enumerate(query_ids):
            own = int(places[number]) if ids[places[number]] == query_id else -1
            at = forest.nearest(units[number], ranges[..., number], own, k, miss)
            # final scores on the original vectors, row by row, so that they don't depend on the blocks
            near = at[vectors.first_k(forest.units[at] @ units[number], ids[at], 4 * k)]
            query = queries[number]
            score = (rows[near] * query).sum(axis=1) / (np.sqrt((rows[near] ** 2).sum(axis=1)) * np.sqrt((query ** 2).sum()))
            chosen = vectors.first_k(score, ids[near], k)
            found.append((near[chosen], score[chosen]))
        return found
    return best


def nearest_by_cosine(embeddings: DataFrame, is_query: Column, k: int = 5, miss: float = MISS) -> DataFrame:
    """About the k nearest other vectors of each query by cosine; `miss` bounds the chance to miss one.

    `embeddings` has vec_id and embedding; `is_query` is a condition on vec_id. Vectors that are null,
    empty or zero, or hold null or non-finite parts, take no part, nor do rows without an id; vectors of
    different lengths are not compared; a repeated vec_id counts once. Ties go to the smaller vec_id.
    Columns: query_id, rank (from 1, nearest first), vec_id, score (the exact cosine).
    """
    usable = vectors.usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    return vectors.search(usable, is_query, k, _best(k, miss), "double")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth stored vector."""
    return nearest_by_cosine(frames.read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
