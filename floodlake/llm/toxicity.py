"""Toxic passages as maximum-scoring segments of a text.

Each word scores its log-odds between toxic and other texts, with a Dirichlet prior in proportion to its
overall frequency and less some standard errors, so that rare words need evidence. A linear scan finds all
maximal segments of positive score. Scores of segments in clean text follow an extreme-value law; its fit
says how unlikely a segment is in a text of given length, and the evidence of the significant ones becomes
one calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames, textbuf

BUCKETS = 1 << 20
#: Labelled texts that are learned from, at most.
TRAINING_TEXTS = 20_000
#: Weight of the prior against all counts; standard errors taken off the log-odds; what each word costs, so
#: that neutral text scores below zero.
PRIOR_SHARE, DOUBT, COST = 0.3, 2.5, 0.5
#: The score from which a text counts as toxic.
THRESHOLD = 0.7

_WORDS, _LOWER = textbuf.byte_class("alnum"), textbuf.lower_table()


class ToxicityModel(NamedTuple):
    seen: np.ndarray  # buckets of the words that were learned from
    scores: np.ndarray  # their scores, and last the one of all other buckets
    decay: float  # lambda and the logarithm of K of the extreme-value law
    log_k: float
    slope: float
    offset: float

    def bucket_scores(self) -> np.ndarray:
        table = np.full(BUCKETS, self.scores[-1])
        table[self.seen] = self.scores[:-1]
        return table

    def evidence(self, segments: list[tuple[int, int, float]], words: int) -> float:
        """Sum over significant segments of minus the logarithm of their expected number in clean text."""
        expected = self.log_k + np.log(max(1, words))
        return sum(max(0.0, self.decay * score - expected) for _, _, score in segments)

    def probability(self, evidence: float | np.ndarray) -> float | np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(evidence) + self.offset)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last + 1, score) of a sequence, in order, in linear time.

    Only the positive places are visited; running sums stand for what lies between.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    # each has, last, the place of the nearest earlier segment that starts from a smaller sum
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        first, last, low, high = at, at + 1, sums[at], sums[at + 1]
        while True:
            before = len(found) - 1
            while before >= 0 and found[before][2] >= low:
                before = found[before][4]
            if before < 0 or found[before][3] >= high:
                break
            first, low = found[before][0], found[before][2]
            del found[before:]
        found.append((first, last, low, high, before))
    return [(first, last, float(high - low)) for first, last, low, high, _ in found]


def _word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = textbuf.word_hashes(data, offsets, _WORDS, _LOWER)
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), bounds


def _label_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of clean and of toxic texts with each word that occurs; a word that a text repeats counts once."""
    total = np.zeros(2 * BUCKETS, dtype=np.int32)
    for rows, data, offsets in textbuf.text_slices(batches):
        words, bounds = _word_buckets(data, offsets)
        texts, words = np.divmod(np.unique(textbuf.per_text(bounds) * BUCKETS + words), BUCKETS)
        total += np.bincount(words + BUCKETS * rows.column("label").to_numpy()[texts],
                             minlength=2 * BUCKETS).astype(np.int32)
    clean, toxic = total[:BUCKETS], total[BUCKETS:]
    seen = np.flatnonzero(clean + toxic)
    yield pa.record_batch({"bucket": pa.array(seen), "clean": pa.array(clean[seen]), "toxic": pa.array(toxic[seen])})


def word_log_odds(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Score of each seen bucket from its counts in clean and in toxic texts, and last the score of an unseen one."""
    clean, toxic = np.append(clean, 0), np.append(toxic, 0)
    both = (clean + toxic).astype(np.float64)
    prior, all_prior = PRIOR_SHARE * (both + 1e-3), PRIOR_SHARE * (both.sum() + 1e-3 * BUCKETS)
    odds = [np.log((y + prior) / (y.sum() + all_prior - y - prior)) for y in (toxic, clean)]
    errors = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return (np.clip(odds[0] - odds[1] - DOUBT * errors, -2.0, 12.0) - COST).astype(np.float32)


def extreme_value_decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive root of E[exp(lambda * score)] = 1 over the words of clean text."""
    if not ((scores > 0) & (weights > 0)).any():
        return 1.0
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        if np.log(weights @ np.exp(np.minimum(middle * scores, 600.0))) > 0:
            high = middle
        else:
            low = middle
    return max(high, 1e-3)


def fit_logistic(x: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic regression, by Newton's method."""
    design, fitted = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    penalty = np.diag([1e-2, 1e-2])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-design @ fitted))
        slope = design.T @ (chance - labels) + penalty @ fitted
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + penalty
        step = np.linalg.solve(curve, slope)
        fitted = fitted - step / max(1.0, float(np.abs(step).max()))
    return max(0.0, float(fitted[0])), float(fitted[1])


def _segments(model: ToxicityModel):
    """Finds the segments of every text in a batch: (rows, word counts, segments)."""
    def find(batches: Iterable[pa.RecordBatch]):
        scores = model.bucket_scores()
        for rows, data, offsets in textbuf.text_slices(batches):
            words, bounds = _word_buckets(data, offsets)
            marks = scores[words]
            yield rows, np.diff(bounds), [maximal_segments(marks[a:z]) for a, z in zip(bounds[:-1], bounds[1:])]
    return find


def train(texts: DataFrame) -> ToxicityModel | None:
    """Learn from (text, label) rows of a bounded sample; None unless both labels occur."""
    texts = frames.saved(texts.select("text", "label"), "toxicity-sample")
    counts = (texts.repartition(8).mapInArrow(_label_counts, "bucket long, clean int, toxic int")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    buckets, clean, toxic = (counts.column(c).to_numpy() for c in ("bucket", "clean", "toxic"))
    if not clean.any() or not toxic.any():
        return None
    order = np.argsort(buckets)
    buckets, clean, toxic = buckets[order], clean[order], toxic[order]
    scores = word_log_odds(clean, toxic)
    decay = extreme_value_decay(scores[:-1], clean / clean.sum())
    model = ToxicityModel(buckets, scores, decay, 0.0, 1.0, 0.0)
    find = _segments(model)

    def summaries(batches):
        for rows, words, segments in find(batches):
            yield pa.record_batch({
                "label": rows.column("label"), "words": pa.array(words, pa.int64()),
                "scores": pa.array([[s for _, _, s in found] for found in segments], pa.list_(pa.float64()))})

    seen = texts.mapInArrow(summaries, "label int, words long, scores array<double>").toArrow().to_pydict()
    # Gumbel: the mean of lambda * maximum - log(words) is log K plus Euler's constant
    tops = [decay * max(s) - np.log(n) for y, n, s in zip(seen["label"], seen["words"], seen["scores"]) if y == 0 and s]
    log_k = float(np.mean(tops)) - float(np.euler_gamma) if tops else 0.0
    model = model._replace(log_k=log_k)
    evidence = np.array([model.evidence([(0, 0, x) for x in s], n) for n, s in zip(seen["words"], seen["scores"])])
    return model._replace(**dict(zip(("slope", "offset"), fit_logistic(np.log1p(evidence), np.array(seen["label"])))))


def score_toxicity(documents: DataFrame, labels: DataFrame, is_training: Column,
                   threshold: float = THRESHOLD, max_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Probability that each whole text is toxic, with its toxic passages, learned from labels (doc_id, toxic 0 or 1).

    Only labels whose doc_id meets `is_training` are learned from, at most about `max_texts`. Null and
    empty texts have no passages and so the lowest score; if the labels lack one of the two values, every
    text scores 0. Each input row gives one row; other columns are ignored. Columns: doc_id, score,
    predicted (1 from `threshold` up), passages (first word, end word and score of each significant one).
    """
    model = train(frames.labelled_texts(documents, labels.where(is_training), "toxic", max_texts))
    textbuf.release_memory()  # training also took memory of the process that plans the job
    passage = pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model is None:
            for batch in batches:
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array([0.0] * batch.num_rows),
                                       "passages": pa.array([[]] * batch.num_rows, pa.list_(passage))})
            return
        for rows, words, segments in _segments(model)(batches):
            kept = [[s for s in found if model.evidence([s], n) > 0] for found, n in zip(segments, words)]
            evidence = np.array([model.evidence(found, n) for found, n in zip(kept, words)])
            spans = [[{"first": a, "end": z, "score": s} for a, z, s in found] for found in kept]
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": pa.array(model.probability(evidence)),
                                   "passages": pa.array(spans, pa.list_(passage))})

    return (frames.texts(documents)
            .mapInArrow(predict, "doc_id long, score double, passages array<struct<first int, end int, score double>>")
            .select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned on two folds of three; the third is held out."""
    held_out = frames.fold(F.col("doc_id"), 3) == 1
    found = score_toxicity(frames.read(spark, data_dir, "documents"), frames.read(spark, data_dir, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")
