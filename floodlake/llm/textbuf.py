"""Words and their hashes for whole Arrow batches of text, without a Python loop over words.

Texts stay in the UTF-8 buffer that Arrow hands over. A word is a run of bytes of a class (see
`byte_class`); its 64-bit hash comes from running sums over the buffer, so cost follows the number of
bytes. Classes hold either all or none of the bytes from 0x80 up, which keeps characters whole.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240613).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def byte_class(spec: str) -> np.ndarray:
    """Flags for the 256 byte values: "spaced" (all but ASCII white space) or "alnum" (0-9, A-Z, a-z, non-ASCII)."""
    flags = np.ones(256, dtype=bool)
    if spec == "spaced":
        flags[[0x20, *range(0x09, 0x0E)]] = False
    elif spec == "alnum":
        flags[:0x80] = False
        for first, last in ("09", "AZ", "az"):
            flags[ord(first):ord(last) + 1] = True
    else:
        raise ValueError(f"unknown byte class {spec!r}")
    return flags


def lower_table() -> np.ndarray:
    """Byte values with A-Z turned to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size <= SLICE_BYTES + 1:  # tables for one huge text are not kept
            _powers[base] = table
    return table


def release_memory() -> None:
    """Give freed memory back to the system; the Python process goes on to other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with at most `limit` bytes of text (or one longer row).

    Yields the rows, their UTF-8 bytes and the byte offsets of the texts. Null texts count as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
            last = min(last, len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last
    release_memory()


def word_spans(data: np.ndarray, offsets: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words before it (one more entry at the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = flags[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    joined = edges[inside[edges] & inside[edges + 1]]  # a word may not run on into the next text
    starts[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each byte span, after mapping the bytes through `table`."""
    values = _BYTE_VALUES if table is None else _BYTE_VALUES[table]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, flags: np.ndarray,
                table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text."""
    starts, ends, bounds = word_spans(data, offsets, flags)
    return span_hashes(data, starts, ends, table), bounds


def hash_word(word: str) -> int:
    """The hash that `word_hashes` gives to a word; for looking up known words."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def per_text(bounds: np.ndarray) -> np.ndarray:
    """The text number of every word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
