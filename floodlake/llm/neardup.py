"""Near-duplicate documents: b-bit min-hash signatures joined within a Hamming distance, links confirmed on full sets.

1. A document becomes the set of its five-word shingles, and the set a signature of 24 sixteen-bit
   min-hashes for the join plus 96 one-byte ones for a finer estimate. Equal sets are merged at once.
2. The signature is cut into six chunks of four min-hashes. Two signatures that differ in at most 11
   places have a chunk with at most one difference (pigeonhole), so each chunk is indexed four times,
   leaving out one place each time, and every such pair meets in a bucket.
3. Buckets only connect members whose fine signatures are close; that gives candidate clusters.
4. Inside a cluster the full sets decide. A search from document to document compares each one with
   those not yet reached, so a group of near copies costs rows in proportion to its size, not its pairs.

Clusters and buckets over a size are dealt out as pairs of blocks, so that no task holds all of one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames, textbuf

SHINGLE_WORDS = 5
CHUNKS, CHUNK_PLACES = 6, 4
INDEXED = CHUNKS * CHUNK_PLACES
FINE = 96
#: Fine min-hashes that must agree: 4.2 standard deviations below the mean at the least similarity.
FINE_DEVIATIONS = 4.2
#: Members of a bucket, and shingles of a cluster, that one block may hold.
BUCKET_BLOCK = 4096
CLUSTER_BLOCK = 2_000_000

_draws = np.random.default_rng(77)
_MULTIPLIERS = _draws.integers(1, 1 << 63, FINE, dtype=np.uint64) | np.uint64(1)
_WORD_PLACES = _draws.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text's begin.

    A text with fewer than five words has its whole word sequence as its one shingle.
    """
    words, bounds = textbuf.word_hashes(data, offsets, textbuf.byte_class("spaced"), textbuf.lower_table())
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for place, factor in enumerate(_WORD_PLACES):
        rolled += words[place:place + len(rolled)] * factor
    rolled = textbuf.mix(rolled)
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= SHINGLE_WORDS:
            own = np.sort(rolled[first:last - SHINGLE_WORDS + 1])
            sets.append(own[np.r_[True, own[1:] != own[:-1]]])
        elif last > first:
            short = (words[first:last] * _WORD_PLACES[:last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
            sets.append(textbuf.mix(np.array([short])))
        else:
            sets.append(rolled[:0])
    starts = np.cumsum([0, *map(len, sets)])
    return (np.concatenate(sets) if sets else rolled[:0]), starts


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in textbuf.text_slices(batches):
        hashes, starts = shingle_sets(data, offsets)
        sizes = np.diff(starts)
        full = np.flatnonzero(sizes)
        places = np.zeros((len(full), FINE), dtype=np.uint64)
        prints = np.zeros((len(sizes), 2), dtype=np.int64)
        if len(full):
            at = starts[full]
            for k, factor in enumerate(_MULTIPLIERS):
                places[:, k] = np.minimum.reduceat(hashes * factor, at)
            prints[full, 0] = np.add.reduceat(hashes, at).view(np.int64)
            prints[full, 1] = np.add.reduceat(textbuf.mix(hashes), at).view(np.int64)
        coarse = (places[:, :INDEXED] >> np.uint64(48)).astype("<u2").view(np.uint8)
        both = np.hstack([coarse, (places >> np.uint64(40)).astype(np.uint8)])
        signatures: list[bytes | None] = [None] * len(sizes)
        for row, signature in zip(full.tolist(), both):
            signatures[row] = signature.tobytes()
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"), "text_hash": rows.column("text_hash"), "n_shingles": pa.array(sizes, pa.int64()),
            "print_a": pa.array(prints[:, 0]), "print_b": pa.array(prints[:, 1]),
            "signature": pa.array(signatures, pa.binary())})


def _bucket_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunk keys of every signature, each with one place left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        raw = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
        places = raw.reshape(batch.num_rows, -1)[:, :2 * INDEXED].copy().view("<u2").astype(np.uint64)
        ids = batch.column("id").to_numpy()
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_PLACES):
                key = np.full(len(ids), chunk * CHUNK_PLACES + left_out, dtype=np.uint64)
                for place in range(CHUNK_PLACES):
                    if place != left_out:
                        key = (key << np.uint64(16)) | places[:, chunk * CHUNK_PLACES + place]
                yield pa.record_batch({"key": pa.array(key.view(np.int64)), "id": pa.array(ids)})


def _runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by `keys`; a group may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        if held and any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns)):
            yield pa.Table.from_batches(held)
            held = []
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _group_edges(table: pa.Table, keys: list[str]) -> np.ndarray:
    columns = [table.column(k).to_numpy() for k in keys]
    return np.flatnonzero(np.r_[True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns]), True])


def _fine_threshold(similarity: float) -> int:
    agree = similarity + (1 - similarity) / 256
    return int(FINE * agree - FINE_DEVIATIONS * (FINE * agree * (1 - agree)) ** 0.5)


def _close_members(similarity: float):
    """Links each bucket member to one that reached it over close signatures."""
    least = _fine_threshold(similarity)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, ["key", "part"]):
            edges, ids = _group_edges(table, ["key", "part"]), table.column("id").to_numpy()
            fine = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8)
            fine = fine.reshape(len(ids), -1)[:, 2 * INDEXED:]
            sizes = np.diff(edges)
            pairs = edges[:-1][sizes == 2]
            near = pairs[(fine[pairs] == fine[pairs + 1]).sum(axis=1) >= least]
            found = [(ids[near], ids[near + 1])]
            for first, last in zip(edges[:-1][sizes > 2].tolist(), edges[1:][sizes > 2].tolist()):
                left = np.arange(first, last)
                while len(left):
                    queue, left = [left[0]], left[1:]
                    while queue and len(left):
                        now = queue.pop()
                        close = (fine[left] == fine[now]).sum(axis=1) >= least
                        reached, left = left[close], left[~close]
                        found.append((ids[reached], np.full(len(reached), ids[now])))
                        queue.extend(reached.tolist())
            yield pa.record_batch({"a": pa.array(np.concatenate([x[0] for x in found])),
                                   "b": pa.array(np.concatenate([x[1] for x in found]))})
    return link


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in textbuf.text_slices(batches):
        hashes, starts = shingle_sets(data, offsets)
        raw = hashes.tobytes()
        sets = [raw[8 * a:8 * z] for a, z in zip(starts[:-1].tolist(), starts[1:].tolist())]
        yield pa.record_batch({**{c: rows.column(c) for c in ("id", "cluster", "blocks")},
                               "shingles": pa.array(sets, pa.binary())})


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every two sets connected by steps of Jaccard similarity >= percent / 100.

    Returns (reached, from) positions, one for each set that another one reached.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(codes.max()) + 1, dtype=np.int32)
    waiting, links = np.ones(len(sets), dtype=bool), []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queue = [seed]
        while queue:
            now = queue.pop()
            # only sets of a like size can reach the threshold, and they lie together
            first = int(np.searchsorted(100 * sizes, percent * sizes[now]))
            last = int(np.searchsorted(percent * sizes, 100 * sizes[now], side="right"))
            if not waiting[first:last].any():
                continue
            own = codes[starts[now]:starts[now + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[codes[starts[first]:starts[last]]], starts[first:last] - starts[first])
            marked[own] = 0
            union = sizes[first:last] + sizes[now] - shared
            reached = first + np.flatnonzero(waiting[first:last] & (100 * shared >= percent * union))
            waiting[reached] = False
            links += [(order[r], order[now]) for r in reached.tolist()]
            queue.extend(reached.tolist())
    return links


def _confirmed(percent: int):
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, ["cluster", "part"]):
            edges, ids = _group_edges(table, ["cluster", "part"]), table.column("id").to_numpy()
            column = table.column("shingles")
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
                sets = [np.frombuffer(x, np.uint64) for x in column[first:last].to_pylist()]
                if links := linked_sets(sets, percent):
                    at = np.array(links) + first
                    yield pa.record_batch({"a": pa.array(ids[at[:, 0]]), "b": pa.array(ids[at[:, 1]])})
    return confirm


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each key out to one task for every two of its blocks, sorted for `_runs`."""
    dealt = (rows.withColumn("_own", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("part", F.least("_own", "_other") * F.col("blocks") + F.greatest("_own", "_other"))
             .drop("_own", "_other", "blocks"))
    return dealt.repartition(key, "part").sortWithinPartitions(key, "part", "id")


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least percent / 100.

    Words are runs of non-white-space, ASCII letters lower-cased. Texts that are null, empty or without
    words are linked with nothing; texts of fewer than five words match only the same words. A row with
    a null doc_id comes back with its size, linked with nothing and kept. Rows that share a doc_id are
    compared each by its own text. An empty table gives an empty result; other columns are ignored.
    Links are found with a probability above 0.9999 for each pair, and each is confirmed on full sets.

    Columns: doc_id, n_shingles, component_id (smallest doc_id of the group), kept (doc_id = component_id),
    text_hash (xxhash64 of the text, tells rows that share a doc_id apart).
    """
    texts = frames.texts(documents).withColumn("text_hash", F.xxhash64("text"))
    signed = frames.saved(texts.mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, print_a long, print_b long, signature binary"),
        "signatures")
    prints = ["n_shingles", "print_a", "print_b"]
    # each distinct set gets a number of its own, and is fetched again by one document that has it
    sets = frames.saved(signed.where("signature is not null and doc_id is not null").groupBy(*prints)
                        .agg(F.min(F.struct("doc_id", "text_hash", "signature")).alias("s"))
                        .select(*prints, F.monotonically_increasing_id().alias("id"), "s.doc_id", "s.text_hash",
                                "s.signature"), "distinct-sets")

    keys = sets.select("id", "signature").mapInArrow(_bucket_keys, "key long, id long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = (keys.join(shared, "key").join(sets.select("id", "signature"), "id")
               .select("key", "id", "signature", F.ceil(F.col("n") / BUCKET_BLOCK).alias("blocks")))
    close = _in_blocks(members, "key").mapInArrow(_close_members(percent / 100), "a long, b long")
    clusters = frames.connected_components(close).join(sets.select("id", "n_shingles", "doc_id", "text_hash"), "id")
    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CLUSTER_BLOCK).alias("blocks"))
    clustered = frames.saved(clusters.join(blocks, "component")
                             .select("doc_id", F.col("text_hash").alias("_hash"), "id",
                                     F.col("component").alias("cluster"), "blocks"), "clusters")

    candidates = (frames.keyed(texts, clustered, clustered.count()).where("text_hash = _hash")
                  .dropDuplicates(["id"]))
    full = candidates.mapInArrow(_full_sets, "id long, cluster long, blocks long, shingles binary")
    links = _in_blocks(full, "cluster").mapInArrow(_confirmed(percent), "a long, b long")
    grouped = sets.join(frames.connected_components(links), "id", "left").select(
        *prints, "doc_id", F.coalesce("component", "id").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "component").select(*prints, "component_id")
    return (signed.drop("signature").join(named, prints, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"), "text_hash")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
            .select("doc_id", "n_shingles", "component_id", "kept", "text_hash"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents at a similarity of 0.85."""
    return near_duplicates(frames.read(spark, data_dir, "documents"))
