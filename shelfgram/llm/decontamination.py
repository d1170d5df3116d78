"""Finding benchmark passages in training documents, a few words exchanged or not.

A spaced seed hashes some words of a window and ignores the others. Whatever words
of a passage were exchanged, as long as more than two thirds are equal, it shares a
seed with the benchmark by one of the masks here. Where seeds meet, the document and
the benchmark item are laid side by side and the words around the seed are compared.
Items too short for that are looked up whole, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram.llm.texts import FOLDED_BYTE_CODES, LETTERS_DIGITS, Block, blocks, documents, id_texts, mix

#: Items of fewer words are found only whole and unchanged.
EXACT_BELOW = 12
#: Words in a seed's window; 1 marks a word that counts. Any EXACT_BELOW or more words
#: of which over two thirds are equal hold a window of one of these with equal words.
MASKS = ("10111", "1100101", "111001")
#: Fewest words of an overlap, unless the item is found whole.
MIN_OVERLAP = 13
#: What a differing word costs an overlap, where an equal one adds 1.
MISMATCH = -2
#: Words of a short item that can tell a leak, and the share of documents that may hold it.
TELLING_WORDS = 5
COMMON_SHARE = 0.001
#: Benchmark words compared with the documents in one pass over them.
PASS_WORDS = 250_000
#: Bits of the table that rules out most windows at once.
_TABLE_BITS = 22

_WEIGHTS = mix(np.arange(1, EXACT_BELOW + 1, dtype=np.uint64)) | np.uint64(1)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the words that count in each window of the mask."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, int(mask, 2), np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            out += words[k : k + n] * _WEIGHTS[k]
    return mix(out)


@dataclass
class Passages:
    """Benchmark items' words one after the other, and their seeds in order."""

    items: np.ndarray
    words: np.ndarray
    edges: np.ndarray
    masks: list[str]
    seeds: np.ndarray
    places: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Passages:
        words, edges = block.word_hashes(FOLDED_BYTE_CODES), block.words[2]
        size = np.diff(edges)
        short = np.unique(size[(size > 0) & (size < EXACT_BELOW)])
        masks = [*MASKS, *("1" * n for n in short.tolist())]
        item = np.repeat(np.arange(len(size)), size)
        keys, places = [], []
        for mask in masks:
            found = seeds(words, mask)
            own = item[: len(found)]
            fits = size[own] >= EXACT_BELOW if mask in MASKS else size[own] == len(mask)
            inside = np.flatnonzero(fits & (np.arange(len(found)) + len(mask) <= edges[own + 1]))
            keys.append(found[inside])
            places.append(inside)
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[keys >> np.uint64(64 - _TABLE_BITS)] = True
        return cls(block.ids, words, edges, masks, keys[order], places[order], table)

    def _meetings(self, words: np.ndarray, edges: np.ndarray) -> set[tuple[int, int, int]]:
        """Document index, item index and shift of the alignments that share a seed; of a
        short item only the first in each document."""
        meet = set()
        for mask in self.masks:
            row = seeds(words, mask)
            at = np.flatnonzero(self.table[row >> np.uint64(64 - _TABLE_BITS)])
            low, high = (np.searchsorted(self.seeds, row[at], side) for side in ("left", "right"))
            n = high - low
            at, low = np.repeat(at, n), np.repeat(low, n)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
            place = self.places[low + nth]
            doc = np.searchsorted(edges, at, "right") - 1
            item = np.searchsorted(self.edges, place, "right") - 1
            ok = at + len(mask) <= edges[doc + 1]
            found = np.stack([doc, item, at - place])[:, ok]
            if mask not in MASKS:
                found = found[:, np.unique(found[:2], axis=1, return_index=True)[1]]
            meet.update(zip(*found.tolist()))
        return meet

    def overlaps(self, words: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Document index, item index, the overlap's first word in the document, its
        words and how many of them are equal: the best overlap of each alignment, or the
        whole item where that is too short but over two thirds of the item are equal."""
        for doc, item, shift in sorted(self._meetings(words, edges)):
            size = self.edges[item + 1] - self.edges[item]
            start = max(self.edges[item], edges[doc] - shift)
            stop = min(self.edges[item + 1], edges[doc + 1] - shift)
            equal = self.words[start:stop] == words[start + shift : stop + shift]
            sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, MISMATCH))])
            gain = sums - np.minimum.accumulate(sums)
            last = int(gain.argmax())
            first = int(np.flatnonzero(sums[: last + 1] == sums[: last + 1].min())[-1])
            if last - first < MIN_OVERLAP:
                least = 1 if size >= EXACT_BELOW else size
                if len(equal) < size or sums[-1] < least:
                    continue
                first, last = 0, len(equal)
            at = int(start + first + shift - edges[doc])
            yield doc, item, at, last - first, int(equal[first:last].sum())


def benchmark_overlaps(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it
    holds a passage of, with the longest overlap: its first word in the document, its
    words, and how many are equal.

    Words are runs of letters and digits, upper and lower case alike. Null and empty
    texts overlap with nothing. Items of fewer than EXACT_BELOW words must be found whole
    and unchanged, be it a single word. The benchmark is read in runs of PASS_WORDS words
    and the documents are passed over once for each, so neither has to fit anywhere.
    """
    texts = id_texts(texts)
    items = benchmark.select(F.col("item_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")

    def compare(passages: Passages) -> DataFrame:
        shared = texts.sparkSession.sparkContext.broadcast(passages)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for block in blocks(batches, LETTERS_DIGITS):
                words = block.word_hashes(FOLDED_BYTE_CODES)
                rows = [
                    (int(block.ids[doc]), int(own.items[item]), *rest)
                    for doc, item, *rest in own.overlaps(words, block.words[2])
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows)],
                        ["doc_id", "item_id", "first_word", "words", "equal_words"],
                    )

        schema = "doc_id long, item_id long, first_word long, words long, equal_words long"
        return texts.mapInArrow(scan, schema)

    found = None
    for passages in _passes(items):
        part = compare(passages)
        found = part if found is None else found.unionByName(part)
    longest = F.max_by(F.struct("first_word", "words", "equal_words"), F.struct("equal_words", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(longest.alias("best")).select("doc_id", "item_id", "best.*")


def telling_overlaps(overlaps: DataFrame, documents: int) -> DataFrame:
    """Those of `benchmark_overlaps` that are unlikely to be chance, in a corpus of so many
    documents: all of EXACT_BELOW words or more, and shorter items of at least TELLING_WORDS
    words that no more than COMMON_SHARE of the documents hold, or one alone."""
    holders = overlaps.where(F.col("words") < EXACT_BELOW).groupBy("item_id").agg(F.count_distinct("doc_id").alias("_holders"))
    rare = F.col("_holders") <= max(1.0, COMMON_SHARE * documents)
    short = (F.col("words") >= TELLING_WORDS) & rare
    return overlaps.join(holders, "item_id", "left").where((F.col("words") >= EXACT_BELOW) | short).select(overlaps.columns)


def _passes(items: DataFrame) -> Iterator[Passages]:
    """The benchmark in runs of about PASS_WORDS words; at least one, if empty."""
    run, size = [], 0
    for item in items.toLocalIterator():
        run.append(item)
        size += len(item["text"].split())
        if size >= PASS_WORDS:
            yield _passages(run)
            run, size = [], 0
    yield _passages(run)


def _passages(run: list) -> Passages:
    texts = [r["text"].encode() for r in run]
    edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    ids = np.array([r["doc_id"] if r["doc_id"] is not None else -1 for r in run], np.int64)
    return Passages.of(Block(ids, np.frombuffer(b"".join(texts), np.uint8), edges, LETTERS_DIGITS))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the `benchmark` table, with the item."""
    return benchmark_overlaps(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
