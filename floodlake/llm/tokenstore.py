"""Token ids as ORC files in document order: run-length encoded, indexed, and readable by stripe.

A range exchange puts the documents in order of id, so the files of a folder follow each other and each
holds a closed range of ids. ORC stores ids in integer runs and keeps the smallest and largest doc_id of
every stripe and row group, with Bloom filters, so a lookup reads few of them.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlake.llm import frames, textbuf
from floodlake.session import fresh_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
STRIPE_BYTES = 16 << 20
#: Distinct pieces a Python process remembers before it starts afresh.
REMEMBERED = 900_000
#: New pieces are encoded so many to a text, with this sign between them.
JOINED, JOINER = 50, "|"


def _letters_and_signs() -> np.ndarray:
    """1 for a-z and A-Z, 2 for ASCII signs but the apostrophe (it starts endings such as 's), 0 for the rest."""
    kinds = np.zeros(256, dtype=np.uint8)
    for sign in range(0x21, 0x7F):
        kinds[sign] = 1 if chr(sign).isalpha() else 0 if chr(sign).isdigit() or chr(sign) == "'" else 2
    return kinds


_KINDS = _letters_and_signs()


def separated(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Lower-case ASCII letters, and set letters apart from signs by a space, so that fewer distinct pieces remain."""
    kinds, lowered = _KINDS[data], textbuf.lower_table()[data]
    lowered[lowered == 0x0A] = 0x20
    before = np.zeros(len(data), dtype=np.int64)
    before[1:] = (kinds[1:] ^ kinds[:-1]) == 3
    before = np.cumsum(before)
    spaced = np.full(len(data) + (int(before[-1]) if len(data) else 0), 0x20, dtype=np.uint8)
    spaced[np.arange(len(data)) + before] = lowered
    return spaced.tobytes(), offsets + np.concatenate([[0], before])[offsets]


class WordEncoder:
    """Encodes texts by the pieces between spaces, each distinct piece once.

    Right for tokenizers that lower-case, drop white space, and join neither words that it separates nor
    letters with signs. Remembers a bounded number of pieces.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {}
        self.joiner = tokenizer.encode(JOINER, add_special_tokens=False).ids

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids. One text of many pieces takes less time than many texts."""
        alone = [piece for piece in pieces if JOINER in piece or len(self.joiner) != 1]
        rest = [piece for piece in pieces if JOINER not in piece] if len(self.joiner) == 1 else []
        groups = [rest[first:first + JOINED] for first in range(0, len(rest), JOINED)]
        texts = [f" {JOINER} ".join(group) for group in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, np.uint32)
            cuts = (4 * np.flatnonzero(ids == self.joiner[0])).tolist()
            if len(cuts) != len(group) - 1:  # a piece holds the joiner's id itself
                alone += group
                continue
            stored = ids.tobytes()
            self.known.update((piece, stored[a + 4:z]) for piece, a, z in zip(group, [-4, *cuts], [*cuts, len(stored)]))
        for piece, encoded in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[piece] = array("I", encoded.ids).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of each text in a buffer of UTF-8."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        spaced, ends = separated(data, offsets)
        texts = [spaced[a:z].decode().split(" ") for a, z in zip(ends[:-1].tolist(), ends[1:].tolist())]
        new = list(set().union(*texts).difference(self.known))
        for first in range(0, len(new), 10_000):
            self._learn(new[first:first + 10_000])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32) for pieces in texts]


@lru_cache(maxsize=1)
def _encoder(name: str) -> WordEncoder:
    """One encoder per Python process, so that later tasks find known pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return WordEncoder(tokenizer)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text, add `end_id`, and write (doc_id, ids) as ORC in ascending order of doc_id.

    `tokenizer_file` is a file of the tokenizers library whose tokenizer drops white space; Spark sends it
    to the executors. Null and empty texts have the end id alone. Rows without a doc_id come first; rows
    that repeat one stay, in order of text. Other columns are ignored. An empty table gives an empty folder.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(name), np.array([end_id], np.uint32)
        for rows, data, offsets in textbuf.text_slices(batches):
            ids = encoder.encode(data, offsets)
            ends = np.cumsum([0, *(len(x) + 1 for x in ids)])
            flat = np.concatenate([part for x in ids for part in (x, end)]).view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "ids": lists})

    (frames.texts(documents)
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode_batches, "doc_id long, ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 1000).orc(path))


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        flat = memoryview(np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False), dtype="<u4")).cast("B")
        sizes = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum([0, *sizes]).tolist()
        sums = [zlib.crc32(flat[4 * a:4 * z]) for a, z in zip(ends[:-1], ends[1:])]
        yield pa.record_batch({**{c: batch.column(c) for c in ("file", "place", "doc_id")},
                               "n_tokens": pa.array(sizes), "ids_crc32": pa.array(sums, pa.int64())})


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids stand in the whole sequence of a written folder, read from its files.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers).
    """
    stored = spark.read.schema("doc_id long, ids array<int>").orc(path)
    # files by the number of the task that wrote them and their number within it; rows by the part of the file
    # that was read together and their place in it
    name = F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract(name, pattern, 1).cast("long")
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    rows = frames.saved(stored.select(F.struct(number(r"part-(\d+)").alias("task"), number(r"-c(\d+)").alias("part")).alias("file"),
                                      place.alias("place"), "doc_id", "ids")
                        .mapInArrow(_checksums, "file struct<task long, part long>, place struct<block long, row long>, "
                                                "doc_id long, n_tokens long, ids_crc32 long"), "tokens")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))  # one row per file, named in order
    before = files.select("file", (F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")).alias("before"))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, "file").select(
        "doc_id", (F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("start"),
        "n_tokens", "ids_crc32")


def stored_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored documents as token files in a new shared folder and index what the files hold."""
    path = fresh_dir(spark, "token-files")
    write_tokens(frames.read(spark, data_dir, "documents"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_index(spark, path)
