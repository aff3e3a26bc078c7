"""Licence statements in texts, found through the rare words of known phrases.

Every phrase is indexed by its rarest words over the whole corpus, with their positions in the phrase. A
text is looked up by the words it has of these; hits that agree on where the phrase would begin are
aligned with the phrase, word by word, and count if the phrase's key part is complete and, unless that
names the licence by itself, enough of the other words stand in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames, textbuf

#: Rarest words of a phrase that may start an alignment, and the weight of words that must stand in place.
ANCHORS, LEAST_SHARE = 3, 0.8

_WORDS, _LOWER = textbuf.byte_class("alnum"), textbuf.lower_table()


class Phrase(NamedTuple):
    label: str
    text: str
    key: str  # the part that must be complete; all of it for short phrases
    base: bool = False  # counted at every place
    named: bool = False  # the key part names the licence, whatever stands around it


#: Phrases that mark a licence, as they stand in notices; lower case, words only.
PHRASES = (
    Phrase("cc-by", "cc by", "cc by", True),
    Phrase("gpl", "general public license", "general public license", True),
    Phrase("reserved", "all rights reserved", "all rights reserved", True),
    Phrase("apache", "licensed under the apache license version 2 0", "apache license", named=True),
    Phrase("apache", "apache software license", "apache software license"),
    Phrase("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "source and binary forms"),
    Phrase("bsd", "bsd license", "bsd license"),
    Phrase("cc-by-nc", "cc by nc", "cc by nc"),
    Phrase("cc-by-sa", "cc by sa", "cc by sa"),
    Phrase("lgpl", "gnu lesser general public license", "lesser general public license", named=True),
    Phrase("mit", "released under the mit license", "mit license", named=True),
    Phrase("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Phrase("mpl", "subject to the terms of the mozilla public license", "mozilla public license", named=True),
    Phrase("unlicense", "free and unencumbered software released into the public domain", "unencumbered software"),
)


def vocabulary(phrases: Iterable[Phrase]) -> np.ndarray:
    """Sorted hashes of all words in the phrases."""
    return np.unique(np.array([textbuf.hash_word(w) for p in phrases for w in p.text.split()], dtype=np.uint64))


def _numbers(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each hash among the known ones, or -1."""
    at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


class PhraseIndex:
    """Postings of the rarest phrase words: word number -> (phrase, position in it)."""

    def __init__(self, phrases: Iterable[Phrase], idf: np.ndarray):
        self.phrases, self.known = tuple(phrases), vocabulary(phrases)
        self.words, self.weights, self.keys, self.anchors = [], [], [], []
        for phrase in self.phrases:
            words = phrase.text.split()
            numbers = _numbers(np.array([textbuf.hash_word(w) for w in words], dtype=np.uint64), self.known)
            key = phrase.key.split()
            first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            self.words.append(numbers)
            self.weights.append(idf[numbers] / idf[numbers].sum())
            self.keys.append(range(first, first + len(key)))
            # the key part is always complete, so its rarest word is in every match
            rarest = sorted(self.keys[-1], key=lambda i: (-idf[numbers[i]], i))
            self.anchors.append(rarest[:1] if phrase.base else rarest[:ANCHORS])

    def places(self, numbers: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each phrase: texts, starts and shares of the places where it stands; words are numbered by `_numbers`."""
        hits = np.flatnonzero(numbers >= 0)
        order = np.argsort(numbers[hits], kind="stable")
        hits, postings = hits[order], numbers[hits][order]
        for which, words in enumerate(self.words):
            starts = None
            for anchor in self.anchors[which]:  # places that all anchors agree on
                low, high = np.searchsorted(postings, [words[anchor], words[anchor] + 1])
                own = hits[low:high] - anchor
                starts = own if starts is None else np.intersect1d(starts, own, assume_unique=True)
            texts = np.searchsorted(bounds, starts + self.keys[which][0], side="right") - 1
            share, whole = np.zeros(len(starts)), np.ones(len(starts), dtype=bool)
            for place, (word, weight) in enumerate(zip(words, self.weights[which])):
                at = starts + place
                inside = (at >= bounds[texts]) & (at < bounds[texts + 1])
                equal = inside & (numbers[at.clip(0, len(numbers) - 1)] == word)
                share += weight * equal
                if place in self.keys[which]:
                    whole &= equal
            found = whole if self.phrases[which].named else whole & (share >= LEAST_SHARE - 1e-9)
            yield which, texts[found], starts[found], share[found].clip(max=1.0)


def word_idf(documents: DataFrame, phrases: Iterable[Phrase]) -> np.ndarray:
    """Inverse document frequency of the phrases' words over all texts."""
    known = vocabulary(phrases)

    def count(batches):
        total = np.zeros(len(known) + 1, dtype=np.int64)
        for _, data, offsets in textbuf.text_slices(batches):
            hashes, bounds = textbuf.word_hashes(data, offsets, _WORDS, _LOWER)
            numbers = _numbers(hashes, known)
            at = np.flatnonzero(numbers >= 0)
            texts = np.searchsorted(bounds, at, side="right") - 1
            total[:-1] += np.bincount(np.unique(texts * len(known) + numbers[at]) % len(known), minlength=len(known))
            total[-1] += len(offsets) - 1
        yield pa.record_batch({"v": pa.array([total.tobytes()], pa.binary())})

    total = frames.summed_vectors(frames.texts(documents).select("text").mapInArrow(count, "v binary"))
    return np.ones(len(known)) if total is None else np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def scan_licenses(documents: DataFrame, phrases: tuple[Phrase, ...] = PHRASES) -> DataFrame:
    """Licence phrases in every whole text.

    Words are runs of ASCII letters, digits and non-ASCII characters, letters A-Z lower-cased. Null and
    empty texts have no words and no places. Each input row gives one row; other columns are ignored.
    Columns: doc_id, n_words, n_base (places of the base phrases), first_word and last_word (their
    smallest and largest start, from 0), base_labels, labels (base and other labels; both distinct, sorted,
    joined by commas), score (largest share of a phrase that was found, by weight of its words).
    """
    index = PhraseIndex(phrases, word_idf(documents, phrases))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in textbuf.text_slices(batches):
            hashes, bounds = textbuf.word_hashes(data, offsets, _WORDS, _LOWER)
            count = len(offsets) - 1
            n_base, score = np.zeros(count, dtype=np.int64), np.zeros(count)
            first, last = np.full(count, len(hashes)), np.full(count, -1)
            labels: list[list[set[str]]] = [[set(), set()] for _ in range(count)]
            for which, texts, starts, share in index.places(_numbers(hashes, index.known), bounds):
                phrase = index.phrases[which]
                np.maximum.at(score, texts, share)
                if phrase.base:
                    n_base += np.bincount(texts, minlength=count)
                    np.minimum.at(first, texts, starts - bounds[texts])
                    np.maximum.at(last, texts, starts - bounds[texts])
                for text in np.unique(texts).tolist():
                    labels[text][1].add(phrase.label)
                    if phrase.base:
                        labels[text][0].add(phrase.label)
            none = n_base == 0
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(bounds), pa.int64()),
                "n_base": pa.array(n_base), "first_word": pa.array(first, pa.int64(), mask=none),
                "last_word": pa.array(last, pa.int64(), mask=none),
                "base_labels": pa.array([",".join(sorted(base)) for base, _ in labels], pa.string()),
                "labels": pa.array([",".join(sorted(every)) for _, every in labels], pa.string()),
                "score": pa.array(score)})

    return (frames.texts(documents).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases in all stored documents."""
    return scan_licenses(frames.read(spark, data_dir, "documents"))
