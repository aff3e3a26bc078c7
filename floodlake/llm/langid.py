"""Language of a text: sparse multinomial logistic regression on TF-IDF of character n-grams.

The document frequencies come from every training text. The weights are learned with the
follow-the-regularised-leader update, per coordinate and with elastic-net penalties, on a bounded sample;
a temperature fitted on texts kept out of that step turns the outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames, textbuf

GRAMS = (1, 2, 3)
FEATURES = 1 << 15
#: Texts per language that the weights are learned from, at most.
TEXTS_PER_LANGUAGE = 1500
UNKNOWN = "und"
_SPACE = 0x20
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Lower-case form of every letter by code point, a space for everything else."""
    if not _letters:
        table = np.full(0x110000, _SPACE, dtype=np.uint32)
        for point in range(0x110000):
            if chr(point).isalpha():
                low = chr(point).lower()
                table[point] = ord(low) if len(low) == 1 else point
        _letters.append(table)
    return _letters[0]


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray | None]:
    """Counts of hashed character n-grams for each text of a UTF-8 buffer; None for one without letters."""
    points = _letter_table()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes, rolled = [], np.zeros(len(points), dtype=np.uint32)
    for gram in range(1, max(GRAMS) + 1):
        reach = len(points) - gram + 1
        if reach > 0:
            rolled[:reach] = (rolled[:reach] + points[gram - 1:] + np.uint32(gram)) * np.uint32(0x9E3779B1)
            rolled[:reach] ^= rolled[:reach] >> np.uint32(15)
        codes.append((rolled >> np.uint32(3)) & np.uint32(FEATURES - 1))
    for first, last in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if not (points[first:last] != _SPACE).any():
            yield None
            continue
        own = [codes[gram - 1][first:max(first, last - gram + 1)] for gram in GRAMS]
        yield np.bincount(np.concatenate(own), minlength=FEATURES)


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def outputs(self, counts: np.ndarray) -> np.ndarray:
        return unit_tfidf(counts, self.idf) @ self.weights


def unit_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length one."""
    values = counts * idf
    return (values / max(1e-12, float(np.sqrt(values @ values)))).astype(np.float32)


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One vector per task: texts per feature, and the number of texts last."""
    total = np.zeros(FEATURES + 1, dtype=np.int64)
    for _, data, offsets in textbuf.text_slices(batches):
        for counts in gram_counts(data, offsets):
            if counts is not None:
                total[:-1] += counts > 0
                total[-1] += 1
    yield pa.record_batch({"v": pa.array([total.tobytes()], pa.binary())})


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def follow_regularised_leader(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
                              passes: int = 3, rate: float = 2.0, l1: float = 0.02, l2: float = 0.001) -> np.ndarray:
    """Sparse multinomial weights; `features` has (positions, values) for each text."""
    pull = np.zeros((FEATURES, classes))
    squares = np.zeros((FEATURES, classes))

    def weights(at):
        shrunk = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(3)
    for _ in range(passes):
        for text in order.permutation(len(features)):
            at, values = features[text]
            now = weights(at)
            error = softmax(values @ now)
            error[labels[text]] -= 1
            slope = values[:, None] * error
            grown = squares[at] + slope ** 2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    return weights(slice(None)).astype(np.float32)


def fit_temperature(outputs: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the outputs that makes the labels likeliest."""
    if not len(labels):
        return 1.0
    tries = np.geomspace(0.05, 20, 121)
    return float(min(tries, key=lambda t: -np.log(softmax(outputs / t)[np.arange(len(labels)), labels] + 1e-12).sum()))


def train(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from (doc_id, text, lang). Rows without text or lang are left out; None if nothing remains."""
    texts = texts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    frequencies = frames.summed_vectors(texts.select("text").mapInArrow(_document_frequencies, "v binary"))
    if not sizes or not frequencies[-1]:
        return None
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    languages = sorted(sizes)
    wanted = F.lit(False)
    for lang in languages:
        wanted = wanted | ((F.col("lang") == lang) & frames.hashed_share(F.col("doc_id"), per_language, sizes[lang]))

    def features(batches):
        for rows, data, offsets in textbuf.text_slices(batches):
            found = [(lang, c) for lang, c in zip(rows.column("lang").to_pylist(), gram_counts(data, offsets)) if c is not None]
            at = [np.flatnonzero(c) for _, c in found]
            yield pa.record_batch({
                "lang": pa.array([lang for lang, _ in found], pa.string()),
                "at": pa.array([a.astype(np.int32).tobytes() for a in at], pa.binary()),
                "values": pa.array([unit_tfidf(c, idf)[a].tobytes() for a, (_, c) in zip(at, found)], pa.binary())})

    rows = texts.where(wanted).select("text", "lang").mapInArrow(features, "lang string, at binary, values binary").toArrow()
    vectors = [(np.frombuffer(a.as_buffer(), np.int32), np.frombuffer(v.as_buffer(), np.float32))
               for a, v in zip(rows.column("at"), rows.column("values"))]
    labels = np.array([languages.index(x) for x in rows.column("lang").to_pylist()], dtype=int)
    kept_out = np.arange(len(labels)) % 5 == 0
    learned = np.flatnonzero(~kept_out)
    weights = follow_regularised_leader([vectors[i] for i in learned], labels[learned], len(languages))
    outputs = np.array([vectors[i][1] @ weights[vectors[i][0]] for i in np.flatnonzero(kept_out)])
    return LanguageModel(languages, idf, weights, fit_temperature(outputs, labels[kept_out]))


def identify(documents: DataFrame, is_training: Column, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every whole text, learning from the rows where `is_training` holds.

    `documents` has doc_id, text and lang; other columns are ignored, and lang is only a label. A text
    that is null, empty or without a letter gets 'und' with score 0; without any usable training row every
    text does. Equal outputs go to the first language in code-point order. Each input row gives one row.
    Columns: doc_id, lang_pred, score (calibrated probability of the predicted language).
    """
    texts = frames.texts(documents)
    model = train(documents.where(is_training).select("doc_id", "text", "lang"), per_language)

    def predict(batches):
        for rows, data, offsets in textbuf.text_slices(batches):
            names, scores = [], []
            for counts in gram_counts(data, offsets):
                if counts is None or model is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chances = softmax(model.outputs(counts) / model.temperature)
                names.append(model.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(scores, pa.float64())})

    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every stored document, learned on two folds of three; the third is held out."""
    held_out = frames.fold(F.col("doc_id"), 3) == 1
    found = identify(frames.read(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
