"""Near-duplicate documents by SimHash fingerprints, compared many at a time on bit planes.

Fingerprints within two bits of each other agree on two of four 16-bit quarters, so each one is put into a
bucket for every pair of quarters. A task lays the fingerprints of all its buckets side by side as 64 planes of
bits and compares every member with the one k places further on, for k = 1, 2, ...: one machine word holds one
bit of 64 comparisons, two carry-save counters count differing bits up to two, and words in which all
comparisons have passed two are given up.

Buckets of more than `BUCKET_ROWS` members take another exact way: two fingerprints within two bits are both
within one bit of some third value, so members are grouped by the values one bit around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames

SEED = 42
BITS, QUARTER = 64, 16
#: Fingerprints that one bucket compares; larger buckets are grouped by neighbouring values.
BUCKET_ROWS = 2048
#: Shingle hashes whose bits are counted at once, and members whose planes are held at once.
COUNTED_ROWS, PLANE_ROWS = 1 << 16, 1 << 18
#: Planes between two looks at which comparisons are still open.
PLANES_A_LOOK = 8

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: bytes) -> Iterator[int]:
    """XXH64 of every run of three words, joined by spaces; of the whole sequence if there are fewer words."""
    words = (found[0] for found in _WORD.finditer(text.lower()))  # on bytes this lowers ASCII letters only
    run = list(islice(words, 3))
    if run:
        yield xxhash.xxh64_intdigest(b" ".join(run), SEED)
    if len(run) == 3:
        _, first, second = run
        for third in words:
            yield xxhash.xxh64_intdigest(b"%b %b %b" % (first, second, third), SEED)
            first, second = second, third


def fingerprint(text: bytes) -> int:
    """64 bits, each 1 if more than half of the shingle hashes have it; 0 for a text without words."""
    hashes, counts, total = shingle_hashes(text), np.zeros(BITS, dtype=np.int64), 0
    while True:
        part = np.fromiter(islice(hashes, COUNTED_ROWS), dtype=np.uint64).astype(">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(part)
        if len(part) < COUNTED_ROWS:
            return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py() or b"") for text in batch.column("text").cast(pa.binary())]
        yield pa.record_batch({"doc_id": batch.column("doc_id"),
                               "print": pa.array(np.array(prints, dtype=np.uint64).view(np.int64))})


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 to a word, with a word of zeros at the end."""
    padded = np.zeros((len(prints) // 64 + 2) * 64, dtype="<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def pairs_within_two(planes: np.ndarray, step: int, wanted: np.ndarray) -> np.ndarray:
    """Places i, among those marked in `wanted`, whose fingerprint has at most two bits unlike that at i + step."""
    marks = np.zeros((planes.shape[1] - 1) * 64, dtype=np.uint8)
    marks[wanted] = 1
    open_ = np.packbits(marks, bitorder="little").view("<u8")
    words = np.flatnonzero(open_)
    passed = ~open_[words]  # comparisons that nobody asked for count as over the radius
    one, two = np.zeros_like(passed), np.zeros_like(passed)
    further, shift = np.uint64(step % 64), np.uint64(-step % 64)
    for first in range(0, BITS, PLANES_A_LOOK):
        ahead = np.minimum(words + step // 64, planes.shape[1] - 2)
        for plane in planes[first:first + PLANES_A_LOOK]:
            other = plane[ahead] >> further
            if shift:
                other |= plane[ahead + 1] << shift
            unlike = plane[words] ^ other
            carry = one & unlike
            one ^= unlike
            two |= carry
            passed |= one & two  # three differing bits
        left = passed != _ALL
        if not left.all():
            words, passed, one, two = words[left], passed[left], one[left], two[left]
            if not len(words):
                break
    found = np.unpackbits((~passed).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(found)
    return words[row] * 64 + bit


def _spanning_links(count: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked place with the smallest place that its links lead to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, before[left], low)
        np.minimum.at(root, before[right], low)
        root = root[root]
        if (root == before).all():
            linked = np.flatnonzero(root != np.arange(count))
            return linked, root[linked]


def _compared(prints: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets that follow each other; `starts` has their first places and the end."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")  # large buckets first, so that later steps need the front only
    place = np.repeat(starts[:-1][order] - (np.cumsum(sizes[order]) - sizes[order]), sizes[order]) + np.arange(len(prints))
    prints, sizes = prints[place], sizes[order]
    behind = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(prints))  # members from here to the bucket's end
    left, right, planes = [], [], bit_planes(prints)
    for step in range(1, int(sizes.max(initial=0))):
        used = int(sizes[sizes > step].sum())
        near = pairs_within_two(planes[:, :used // 64 + 2], step, np.flatnonzero(behind[:used] > step))
        left.append(near)
        right.append(near + step)
    a, b = _spanning_links(len(prints), *(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right)))
    return prints[a], prints[b]


def _bucket_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each bucket, an array of long per row."""
    held: list[np.ndarray] = []

    def flush():
        sizes = [len(x) for x in held]
        a, b = _compared(np.concatenate(held).view(np.uint64), np.cumsum([0, *sizes]))
        return pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    for batch in batches:
        prints = batch.column("members")
        flat, ends = prints.flatten().to_numpy(), np.cumsum([0, *prints.value_lengths().to_pylist()]).tolist()
        for first, last in zip(ends[:-1], ends[1:]):
            held.append(flat[first:last])
        if sum(map(len, held)) >= PLANE_ROWS:
            yield flush()
            held = []
    if held:
        yield flush()


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column `print`, long) within two bits of each other."""
    quarters = [F.shiftrightunsigned("print", QUARTER * q).bitwiseAND((1 << QUARTER) - 1) for q in range(4)]
    keys = [F.lit(i << 2 * QUARTER) + quarters[a] * (1 << QUARTER) + quarters[b]
            for i, (a, b) in enumerate(combinations(range(4), 2))]
    indexed = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    sizes = frames.saved(indexed.groupBy("key").count().where("count > 1"), "bucket-sizes")
    shared = indexed.join(sizes.where(F.col("count") <= BUCKET_ROWS), "key")
    links = (shared.groupBy("key").agg(F.collect_list("print").alias("members")).select("members")
             .mapInArrow(_bucket_links, "a long, b long"))
    large = sizes.where(F.col("count") > BUCKET_ROWS)
    if large.isEmpty():
        return links
    crowded = indexed.join(large, "key").select("print").distinct()
    around = F.array(F.col("print"), *[F.col("print").bitwiseXOR(F.lit(1 << b if b < 63 else -1 << 63)) for b in range(BITS)])
    near = crowded.select("print", F.explode(around).alias("value"))
    first = near.groupBy("value").agg(F.min("print").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return links.union(near.join(first, "value").where("print != b").select("print", "b"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint of every text, and groups of documents linked by fingerprints within two bits.

    Words are runs of non-white-space, ASCII letters lower-cased; a fingerprint sums up runs of three words,
    repeats included. Null, empty and blank texts have the fingerprint zero and are linked like any other.
    Rows with a null doc_id have their group's component_id too (null if nobody in it has an id); repeated
    rows stay. Other columns are ignored, an empty table gives an empty result. No link is missed.

    Columns: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id of the group).
    """
    signed = frames.saved(frames.texts(documents).mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    prints = frames.saved(signed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = frames.connected_components(close_fingerprints(prints.select("print")))
    grouped = prints.join(linked, prints.print == linked.id, "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = frames.saved(grouped.join(smallest, "component").select("print", "component_id"), "fingerprint-groups")
    return signed.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and groups of all stored documents."""
    return similar_documents(frames.read(spark, data_dir, "documents"))
