"""Draw documents that resemble a target collection, by importance resampling on hashed n-grams.

A regular expression scans each text once with overlapping matches: every word starts a match, whose groups end
after one, two and three words. The CRC-32 of these runs picks a bucket. How much more frequent a bucket is in the
target than in all documents gives its gain, a document weighs the sum of its gains, and Gumbel noise turns the
highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames
from floodlake.operators.ordering import number_rows

BUCKETS = 10_000
#: Documents with fewer words are never drawn; of the others, this many percent are.
LEAST_WORDS, DRAWN_PERCENT = 20, 5
SEED = 42

#: Bytes that separate words become spaces, A-Z become a-z; 0-9 and all bytes from 0x80 up stay.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper()
                    else 0x20 for b in range(256))
_SPACES = regex.compile(rb" +")
#: One, two and three words from each word on, between spaces or the ends of the text.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]+)( [^ ]+)?( [^ ]+)?(?![^ ])")


def ngram_hashes(text: bytes) -> Iterator[int]:
    """CRC-32 of every run of one to three words, joined by one space."""
    spaced = _SPACES.sub(b" ", text.translate(_WORD_BYTES))
    for found in _RUNS.finditer(spaced, overlapped=True):
        one, two, three = found.groups()
        run = crc32(one)
        yield run
        if two:
            run = crc32(two, run)  # goes on from the first word
            yield run
            if three:
                yield crc32(three, run)


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(np.fromiter(ngram_hashes(text.as_py() or b""), np.uint32) % BUCKETS).astype("<u2").tobytes()
                 for text in batch.column("text").cast(pa.binary())]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "buckets": pa.array(found, pa.binary())})


def _bucket_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for cell in batch.column("buckets"):
            total += np.bincount(np.frombuffer(cell.as_buffer(), "<u2"), minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.record_batch({"bucket": pa.array(seen, pa.int32()), "n": pa.array(total[seen])})


def _totals(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows; a row per bucket reaches the driver."""
    counts = features.select("buckets").mapInArrow(_bucket_counts, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in counts.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in all documents, plus one each."""
    s_all, t_all = float(everywhere.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(everywhere.astype(float).tolist(), target.astype(float).tolist())], dtype=np.int64)


def _words(n_features):
    """Words of a text with so many runs: n words have 3n - 3 runs from two words on."""
    return F.when(n_features < 2, n_features).otherwise((n_features / 3).cast("long") + 1)


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Weigh all documents by their likeness to the texts of `target`, and draw `percent` of those with 20 words or more.

    Words are runs of 0-9, A-Z (lower-cased), a-z and non-ASCII characters. Null and empty texts have no
    features and weigh 0. A row without a doc_id has no score and is never drawn or counted; rows that repeat a
    doc_id share its noise and are drawn by themselves. Other columns are ignored, an empty table gives an
    empty result, and without target texts all documents are weighed against equal shares. Runs agree.

    Columns (all long): doc_id, n_features, weight, score, rank (1, 2, ... from the highest score, ties to the
    smaller doc_id; null if not drawn).
    """
    bucketed = lambda rows: rows.mapInArrow(_buckets, "doc_id long, buckets binary")
    features = frames.saved(bucketed(frames.texts(documents)), "ngram-buckets")
    aimed = bucketed(frames.texts(target.select(F.lit(None).alias("doc_id"), "text")))
    gains = bucket_gains(_totals(features), _totals(aimed))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(cell.as_buffer(), "<u2") for cell in batch.column("buckets")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "n_features": pa.array([len(x) for x in found], pa.int64()),
                                   "weight": pa.array([int(gains[x].sum()) for x in found], pa.int64())})

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))
    scored = frames.saved(features.mapInArrow(weigh, "doc_id long, n_features long, weight long")
                          .withColumn("score", F.col("weight") + noise), "scores")
    eligible = F.col("doc_id").isNotNull() & (_words(F.col("n_features")) >= LEAST_WORDS)
    most = scored.where(eligible).count() * percent // 100
    ranked = number_rows(scored.where(eligible), [F.desc("score"), "doc_id"], name="rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
            .unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents weighed by their likeness to the stored benchmark texts."""
    return resample(frames.read(spark, data_dir, "documents"), frames.read(spark, data_dir, "benchmark"))
