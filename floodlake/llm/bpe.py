"""Byte-level BPE on whole batches of words, as numpy matrices.

A text is cut by the split pattern, and each distinct piece is encoded once per task. Pieces of like
length stand as rows of a padded matrix of token ids. In every round each row merges its leftmost pair of
minimum rank, found in a hashed table of pairs, and closes the gap; rows without a mergeable pair are done.
A very long piece would need as many rounds as it has bytes, so it merges the same pairs from a heap instead.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames, textbuf

#: How a text is cut before merging: English endings, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Distinct pieces, and ids of them, that a Python process remembers before it starts afresh.
REMEMBERED, REMEMBERED_IDS = 120_000, 2_000_000
#: Cells of one padded matrix, and bytes from which a piece is merged by itself.
MATRIX_CELLS, LONG_PIECE = 1 << 18, 1000
_NO_PAIR = np.iinfo(np.int32).max


class PairTable:
    """Open-addressed hash table from a pair of token ids to the id of the merged token (its rank)."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(2 * len(pairs)).bit_length() + 1))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, dtype=np.int64)
        self.values = np.full(len(self.keys), _NO_PAIR, dtype=np.int32)
        left, self.probes = np.arange(len(pairs)), 0
        while len(left):
            slots = self._slots(pairs[left], self.probes)
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = pairs[left[placed]], merged[left[placed]]
            left = np.delete(left, placed)
            self.probes += 1

    def _slots(self, pairs: np.ndarray, probe: int) -> np.ndarray:
        hashed = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        return (hashed.view(np.int64) + probe) & (len(self.keys) - 1)

    def ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank of each pair; the largest int32 where a pair does not merge."""
        pairs = (first.astype(np.int64) << 32) | second
        found, open_ = np.full(pairs.shape, _NO_PAIR, dtype=np.int32), np.flatnonzero((first >= 0) & (second >= 0))
        flat, out = pairs.ravel(), found.ravel()
        for probe in range(self.probes):
            slots = self._slots(flat[open_], probe)
            keys = self.keys[slots]
            hit = keys == flat[open_]
            out[open_[hit]] = self.values[slots[hit]]
            open_ = open_[~hit & (keys != -1)]
            if not len(open_):
                break
        return out.reshape(pairs.shape)


class Vocabulary:
    """Tokens by rank, and the pairs that merge into each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.rank_of = ranks
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                first, second = ranks.get(token[:cut]), ranks.get(token[cut:])
                if first is not None and second is not None:
                    pairs.append((first << 32) | second)
                    merged.append(rank)
        self.pairs = PairTable(np.array(pairs, dtype=np.int64), np.array(merged, dtype=np.int32))

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a text file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and how many each piece has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        rows: list[tuple[np.ndarray, np.ndarray]] = []
        first, short = 0, int((sizes < LONG_PIECE).sum())
        while first < short:
            # rows of at most a quarter more length than the shortest, and of a bounded number of cells
            last = int(np.searchsorted(sizes[order], sizes[order[first]] * 5 // 4 + 1, side="right"))
            last = min(last, short, first + max(1, MATRIX_CELLS // int(sizes[order[first]] * 5 // 4 + 1)))
            rows.append(self._merge([pieces[i] for i in order[first:last]], sizes[order[first:last]]))
            first = last
        for long in order[short:].tolist():
            ids = self._merge_long(pieces[long])
            rows.append((ids, np.array([len(ids)])))
        counts = np.empty(len(pieces), dtype=np.int64)
        counts[order] = np.concatenate([c for _, c in rows]) if rows else []
        flat = np.concatenate([ids for ids, _ in rows]) if rows else np.zeros(0, np.int32)
        starts = np.empty(len(pieces), dtype=np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return flat[spread(starts, counts)], counts

    def _merge(self, pieces: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = int(sizes.max())
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int32)
        filled = np.arange(width + 1) < sizes[:, None]
        ids[filled] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        done, live = np.full((len(pieces), width + 1), -1, dtype=np.int32), np.arange(len(pieces))
        ranks = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(live):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(live)), at]
            going = best != _NO_PAIR
            if not going.all():
                done[live[~going], :ids.shape[1]] = ids[~going]
                live, ids, ranks, at, best = live[going], ids[going], ranks[going], at[going], best[going]
                if not len(live):
                    break
            row, columns = np.arange(len(live)), np.arange(ids.shape[1] - 1)
            ids[row, at] = best
            # close the gap behind the merged pair, then look up the two pairs that changed
            ids[:, :-1] = np.where(columns > at[:, None], ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ranks[:, :-1] = np.where(columns[:-1] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NO_PAIR
            ranks[row, at] = self.pairs.ranks(ids[row, at], ids[row, at + 1])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pairs.ranks(ids[before, at[before] - 1], ids[before, at[before]])
            used = int((ids >= 0).any(axis=0).sum()) + 1
            if used < ids.shape[1]:
                ids, ranks = ids[:, :used].copy(), ranks[:, :used - 1].copy()
        kept = done >= 0
        return done[kept], kept.sum(axis=1)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one piece; a heap has its mergeable pairs by rank and place."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first, second = np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32)
        ranks = self.pairs.ranks(first, second)
        waiting = [(rank, at) for at, rank in enumerate(ranks.tolist()) if rank != _NO_PAIR]
        heapq.heapify(waiting)
        found = [*ranks.tolist(), _NO_PAIR]  # the rank of the pair that starts at each place, as it is now
        while waiting:
            rank, at = heapq.heappop(waiting)
            if found[at] != rank:
                continue
            gone = after[at]
            ids[at], ids[gone], found[gone] = rank, -1, _NO_PAIR
            after[at] = after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            for place in (before[at], at):
                if place >= 0:
                    follower = after[place]
                    pair = self.tokens[ids[place]] + self.tokens[ids[follower]] if follower < len(ids) else None
                    found[place] = self.rank_of.get(pair, _NO_PAIR)
                    if found[place] != _NO_PAIR:
                        heapq.heappush(waiting, (found[place], place))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


class _Numbers(dict):
    """Numbers distinct pieces in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class Encoder:
    """Encodes texts piece by piece and remembers a bounded number of pieces."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.known.new = []
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self._forget()
        numbers = []
        for text in texts:
            pieces = self.split(text)
            numbers.append(np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces)))
        new, self.known.new = self.known.new, []
        if new:
            ids, counts = self.vocabulary.encode_pieces([piece.encode() for piece in new])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        number = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        counts = self.counts[number]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, numbers)])]
        out = self.ids[spread(self.starts[number], counts)], np.diff(ends)
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        return out


@lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    """One encoder per Python process, so that later tasks find known pieces."""
    return Encoder(Vocabulary.read(SparkFiles.get(name)))


def _encoded(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, the token ids of all their texts, and how many each text has."""
    encoder = _encoder(name)
    for rows, data, offsets in textbuf.text_slices(batches):
        raw = data.tobytes()
        yield rows, *encoder.encode([raw[a:z].decode() for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist())])


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every text, without special tokens.

    `rank_file` holds a base64 token and its rank per line; Spark sends it to the executors. Null texts
    count as empty and have no ids. Rows keep their doc_id whatever it is, repeated ones too; other
    columns are ignored. Columns: doc_id, ids (array of int).
    """
    documents.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, counts in _encoded(batches, name):
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "ids": lists})

    return (frames.texts(documents)
            .mapInArrow(encode_batches, "doc_id long, ids array<int>"))


def _decoded(ids: np.ndarray, counts: np.ndarray, tokens: list[bytes]) -> list[bytes]:
    ends = np.cumsum([0, *counts]).tolist()
    return [b"".join(map(tokens.__getitem__, ids[a:z].tolist())) for a, z in zip(ends[:-1], ends[1:])]


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The bytes that token ids stand for. Keeps doc_id and ids and adds `decoded` (binary)."""
    encoded.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoder(name).vocabulary.tokens
        for batch in batches:
            ids = batch.column("ids")
            texts = _decoded(ids.flatten().to_numpy(zero_copy_only=False), ids.value_lengths().to_pylist(), tokens)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": ids, "decoded": pa.array(texts, pa.binary())})

    return encoded.mapInArrow(decode_batches, "doc_id long, ids array<int>, decoded binary")


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every text; digests of the ids and of the decoded bytes show any change.

    Takes rows as `encode` does. One Python step does it all, so a core needs one Python process and only
    digests leave it. Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256.
    """
    documents.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoder(name).vocabulary.tokens
        for rows, ids, counts in _encoded(batches, name):
            ends = np.cumsum([0, *counts]).tolist()
            listed = [",".join(map(str, ids[a:z].tolist())).encode() for a, z in zip(ends[:-1], ends[1:])]
            digests = ([hashlib.sha256(x).hexdigest() for x in part] for part in (listed, _decoded(ids, counts, tokens)))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                                   **dict(zip(("ids_sha256", "decoded_sha256"), map(pa.array, digests)))})

    return frames.texts(documents).mapInArrow(
        digest_batches, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of all stored documents through the vocabulary in the folder TOKENIZER_DIR."""
    return token_digests(frames.read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
