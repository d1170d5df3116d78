"""Reading document texts in Arrow batches, and 64-bit hashes of their parts.

Texts are handled as UTF-8 bytes in blocks of whole documents. A hash of any
span comes from prefix sums modulo 2**64, so hashing every word or every
window of a block takes a few passes of numpy over it.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text in a block; a longer document makes a block of its own.
BLOCK_BYTES = 1 << 18
#: Documents that Spark hands to a Python worker at a time; long texts make its
#: default of 10,000 too many for a worker's memory.
BATCH_DOCUMENTS = 1000
#: Bytes that separate words: space and tab to carriage return.
SPACES = b" \t\n\v\f\r"

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_libc = ctypes.CDLL(None)
_powers = np.ones((2, 1), np.uint64)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ids and texts of the `documents` table in a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same rows, in a session that hands them to Python BATCH_DOCUMENTS at a time."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
    return texts


def id_texts(documents: DataFrame) -> DataFrame:
    """The ids and texts of documents, in small batches. Rows without an id are left out."""
    rows = in_small_batches(documents).where("doc_id IS NOT NULL")
    return rows.select(F.col("doc_id").cast("long"), "text")


def part_count(texts: DataFrame, part_bytes: int = 12 << 20) -> int:
    """Parts that keys of these texts are dealt into, one for each `part_bytes`
    of text and at least the session's number of shuffle partitions."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-size // part_bytes))


def give_back() -> None:
    """Return freed memory to the system: a Python worker outlives its task, and would
    keep it from the next one's worker and from the executor."""
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):
        _libc.malloc_trim(0)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finalizer of splitmix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
#: The same for texts whose letters A-Z count as a-z.
FOLDED_BYTE_CODES = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
#: Bytes inside words, where white space alone separates them.
NOT_SPACE = np.array([b not in SPACES for b in range(256)])
#: The same where punctuation separates words too.
LETTERS_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash's step and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.array([[_STEP], [pow(_STEP, -1, 1 << 64)]], np.uint64)
        grown = np.repeat(steps, max(n, BLOCK_BYTES + 1), axis=1)
        grown[:, 0] = 1
        _powers = np.cumprod(grown, axis=1, dtype=np.uint64)
    return _powers


def span_hashes(codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of codes[a:b] for each a, b; equal spans have equal hashes."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


@dataclass
class Block:
    """Some whole documents: their ids, and their texts one after the other."""

    ids: np.ndarray
    data: np.ndarray
    edges: np.ndarray  # document i is data[edges[i]:edges[i + 1]]

    inner: np.ndarray = field(default_factory=lambda: NOT_SPACE)  # which bytes make words

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and stop of each word, and the index of each document's first word
        (with the number of words at the end)."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = self.inner[self.data]
        first = inside[1:] & ~inside[:-1]  # at i: a word starts at byte i
        last = ~inside[1:] & inside[:-1]  # at i: a word ends before byte i
        cut = self.edges[(self.edges > 0) & (self.edges < len(self.data))]
        cut = cut[inside[cut] & inside[cut + 1]]  # two documents' words touch here
        first[cut] = last[cut] = True
        start, stop = np.flatnonzero(first), np.flatnonzero(last)
        return start, stop, np.searchsorted(start, self.edges)

    def word_hashes(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        start, stop, _ = self.words
        return span_hashes(codes[self.data], start, stop)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as bytes, and their edges; a null text is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[edges[0] : edges[-1]], edges - edges[0]


def blocks(batches: Iterator[pa.RecordBatch], inner: np.ndarray = NOT_SPACE) -> Iterator[Block]:
    """The documents (doc_id, text) of Arrow batches, in blocks."""
    for batch in batches:
        data, edges = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        i = 0
        while i < len(ids):
            j = max(i + 1, int(np.searchsorted(edges, edges[i] + BLOCK_BYTES, "right")) - 1)
            yield Block(ids[i:j], data[edges[i] : edges[j]], edges[i : j + 1] - edges[i], inner)
            i = j
    give_back()
