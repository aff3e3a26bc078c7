"""Quality classifier: supervised subword embeddings, averaged per text, with a softmax on top.

Words, pairs of neighbouring words and character n-grams inside words are hashed to rows of one matrix. A
text is the mean of its rows, and a linear layer turns the mean into class probabilities. Both are trained
with stochastic gradient descent: tasks train on their own share of the sample, and the results are
averaged after every pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames, textbuf

BUCKETS, WIDTH = 1 << 17, 8
GRAMS = (3, 4)
#: Labelled texts that the model is trained on, at most; tasks that train side by side; passes.
TRAINING_TEXTS, SHARDS, PASSES = 12_000, 6, 3
RATE = 0.6
#: The score from which a text counts as good.
THRESHOLD = 0.3

_SPACED = textbuf.byte_class("spaced")
_VALUES = np.random.default_rng(11).integers(1, 1 << 31, 256, dtype=np.uint32)


class QualityModel(NamedTuple):
    rows: np.ndarray
    layer: np.ndarray

    def bucket_outputs(self) -> np.ndarray:
        """What each bucket adds to the difference of the two class outputs, before the mean is taken."""
        return self.rows @ (self.layer[1] - self.layer[0])


def _inside_texts(count: int, offsets: np.ndarray, size: int, flags: np.ndarray | None = None) -> np.ndarray:
    """Those of the first `count` places (where `flags` is set) from which `size` items lie within one text."""
    whole = np.ones(count, dtype=bool) if flags is None else flags.copy()
    for back in range(1, size):
        across = offsets[1:-1] - back
        whole[across[(across >= 0) & (across < count)]] = False
    return np.flatnonzero(whole)


def feature_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Buckets of each kind of feature over a UTF-8 buffer, and where each text's begin.

    Kinds: words; neighbouring words (with one bucket for any word that repeats the one before); character
    n-grams that do not cross white space but may begin or end with it. None reaches into the next text.
    """
    words, bounds = textbuf.word_hashes(data, offsets, _SPACED)
    mask = np.uint64(BUCKETS - 1)
    pairs = textbuf.mix(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[:-1] == words[1:]] = 0
    at = _inside_texts(len(pairs), bounds, 2)
    found, starts = [(words & mask).astype(np.int64), (pairs[at] & mask).astype(np.int64)], [bounds]
    starts.append(np.searchsorted(at, bounds))
    spaced, rolled = _SPACED[data], _VALUES[data]
    inner = np.ones(len(data), dtype=bool)
    total = rolled.copy()
    for gram in range(2, max(GRAMS) + 1):
        reach = max(0, len(data) - gram + 1)
        total = (total[:reach] * np.uint32(0x01000193)) ^ rolled[gram - 1:]
        inner = inner[:reach] & (spaced[gram - 2:gram - 2 + reach] if gram > 2 else True)
        if gram in GRAMS:
            at = _inside_texts(reach, offsets, gram, inner)
            mixed = (total[at] ^ np.uint32(gram)) * np.uint32(0x9E3779B1)
            found.append((mixed >> np.uint32(15)).astype(np.int64) & (BUCKETS - 1))
            starts.append(np.searchsorted(at, offsets))
    return found, starts


def _train_share(model: QualityModel, texts: Iterable[tuple[np.ndarray, int]], rate: float) -> QualityModel:
    rows, layer = model.rows.copy(), model.layer.copy()
    for buckets, label in texts:
        at, times = np.unique(buckets, return_counts=True)
        share = (times / len(buckets)).astype(np.float32)
        mean = share @ rows[at]
        outputs = layer @ mean
        error = 1 / (1 + np.exp(outputs[::-1] - outputs))
        error[label] -= 1
        down = error @ layer
        layer -= rate * np.outer(error, mean)
        # shares are small where texts are long; the square root keeps rare features learning
        rows[at] -= rate * np.outer(np.sqrt(share), down)
    return QualityModel(rows, layer)


def _average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model from those of all shares, weighted by their texts and added in a fixed order."""
    shares = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["share"])
    seen = sum(row["texts"] for row in shares)
    if seen:
        mean = {part: sum(row["texts"] * np.frombuffer(row[part], np.float32) for row in shares) / seen
                for part in ("rows", "layer")}
        del shares
        yield pa.record_batch({part: pa.array([values.astype(np.float32).tobytes()], pa.binary())
                               for part, values in mean.items()})
    textbuf.release_memory()


def train(texts: DataFrame, passes: int = PASSES, shards: int = SHARDS) -> QualityModel | None:
    """Learn from (text, label) rows of a bounded sample; None if there are none."""
    schema = "rows binary, layer binary, texts long, share int"
    draws = np.random.default_rng(1)
    model = QualityModel(draws.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32),
                         draws.uniform(-1, 1, (2, WIDTH)).astype(np.float32))
    dealt = frames.saved(texts.select("text", "label"), "quality-sample").coalesce(shards)
    for number in range(passes):
        rate = RATE * (1 - number / passes)

        def one_pass(batches, model=model, rate=rate):
            seen = 0

            def examples():
                nonlocal seen
                for rows, data, offsets in textbuf.text_slices(batches):
                    found, starts = feature_buckets(data, offsets)
                    for text, label in enumerate(rows.column("label").to_pylist()):
                        own = np.concatenate([f[s[text]:s[text + 1]] for f, s in zip(found, starts)])
                        if len(own):
                            seen += 1
                            yield own, label

            trained = _train_share(model, examples(), rate)
            yield pa.record_batch({"rows": pa.array([trained.rows.tobytes()], pa.binary()),
                                   "layer": pa.array([trained.layer.tobytes()], pa.binary()), "texts": pa.array([seen]),
                                   "share": pa.array([TaskContext.get().partitionId()], pa.int32())})
            del trained
            textbuf.release_memory()

        # averaged in a task, so that one model reaches the driver and not one for each share
        shares = dealt.mapInArrow(one_pass, schema).repartition(1)
        mean = shares.mapInArrow(_average, "rows binary, layer binary").first()
        if mean is None:
            return None
        model = QualityModel(np.frombuffer(bytes(mean.rows), np.float32).reshape(model.rows.shape),
                             np.frombuffer(bytes(mean.layer), np.float32).reshape(model.layer.shape))
    return model


def score_quality(documents: DataFrame, labels: DataFrame, is_training: Column,
                  threshold: float = THRESHOLD, max_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Probability that each whole text is of good quality, learned from labels (doc_id, quality 0 or 1).

    Only labels whose doc_id meets `is_training` are learned from, at most about `max_texts`. Null, empty
    and blank texts have no features and score 0; without any labelled text all others score 0.5. Each input row
    gives one row; other columns are ignored. Columns: doc_id, score, predicted (1 from `threshold` up).
    """
    model = train(frames.labelled_texts(documents, labels.where(is_training), "quality", max_texts))
    textbuf.release_memory()  # training also took memory of the process that plans the job
    outputs = None if model is None else model.bucket_outputs().astype(np.float64)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in textbuf.text_slices(batches):
            found, starts = feature_buckets(data, offsets)
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, start in zip(found, starts):
                count += np.diff(start)
                if outputs is not None:
                    sums = np.concatenate([[0.0], np.cumsum(outputs[buckets])])
                    total += sums[start[1:]] - sums[start[:-1]]
            score = np.where(count > 0, 1 / (1 + np.exp(-total / np.maximum(count, 1))), 0.0)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": pa.array(score)})

    return (frames.texts(documents)
            .mapInArrow(predict, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every stored document, learned on four folds of five; the fifth is held out."""
    held_out = frames.fold(F.col("doc_id"), 5) == 0
    found = score_quality(frames.read(spark, data_dir, "documents"), frames.read(spark, data_dir, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
