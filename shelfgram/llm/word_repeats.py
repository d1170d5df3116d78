"""Removing passages of words that an earlier document already has.

Two documents share a passage where WINDOW consecutive words agree. Hashing every
window of a large corpus is costly, and most are unique. Anchors are short runs of
words at the places of a difference cover modulo PERIOD: whatever the places of two
equal windows, both hold an anchor at the same distance from their start. So only
anchors are hashed everywhere; where one is found in several documents, it is
extended to the whole windows around it, and these are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfgram.llm.keys import (
    SCHEMA,
    Told,
    by_part,
    reduced,
    told,
    unpacked,
)
from shelfgram.llm.texts import Block, blocks, documents, id_texts, mix, part_count

#: Words of a passage that count as repeated.
WINDOW = 13
#: Each difference modulo PERIOD is one between two places of COVER.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

_WEIGHTS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def _run_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(starts), np.uint64)
    for k in range(length):
        total += words[starts + k] * _WEIGHTS[k]
    return mix(total)


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's word hashes; and the document index, first word and hash of each anchor."""
    words, edges = block.word_hashes(), block.words[2]
    doc = np.repeat(np.arange(len(block.ids)), np.diff(edges))
    at = np.arange(len(words))
    covered = np.isin(np.arange(PERIOD), COVER)[(at - edges[doc]) % PERIOD]
    starts = np.flatnonzero(covered & (at + ANCHOR <= edges[doc + 1]) & (np.diff(edges)[doc] >= WINDOW))
    return words, doc[starts], starts, _run_hashes(words, starts, ANCHOR)


def windows_around(edges: np.ndarray, doc: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """First words of the windows that hold an anchor whole."""
    low = np.maximum(edges[doc], starts - (WINDOW - ANCHOR))
    high = np.minimum(edges[doc + 1] - WINDOW, starts) + 1
    change = np.bincount(low, minlength=edges[-1] + 2) - np.bincount(high, minlength=edges[-1] + 2)
    return np.flatnonzero(np.cumsum(change) > 0)


def _table_blocks(table: pa.Table) -> Iterator[Block]:
    return blocks(iter(table.to_batches()))


def without_repeated_passages(texts: DataFrame) -> DataFrame:
    """What is left of each document (doc_id, text) without repeated passages.

    A word is removed if it lies in a window that also starts in a document with a
    smaller id; windows are judged on the texts as given. `kept` joins the other words
    by spaces. Null and empty texts have no words; texts of fewer than WINDOW words
    stay whole. Rows that repeat an id count as one document.
    """
    parts = part_count(texts)
    texts = id_texts(texts)

    def send(own: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for block in _table_blocks(own):
            _, doc, _, hashes = anchors(block)
            found.append((block.ids[doc], hashes))
        return reduced(*map(np.concatenate, zip(*found)), parts, width=6, earlier=False)

    def extend(own: pa.Table, flags: pa.Table) -> pa.Table:
        known = Told(*unpacked(flags, width=6), width=6)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for block in _table_blocks(own) if len(known) else ():
            words, doc, starts, hashes = anchors(block)
            shared = known(block.ids[doc], hashes)
            edges = block.words[2]
            starts = windows_around(edges, doc[shared], starts[shared])
            doc = np.searchsorted(edges, starts, "right") - 1
            found.append((block.ids[doc], _run_hashes(words, starts, WINDOW)))
        return reduced(*map(np.concatenate, zip(*found)), parts)

    def remove(own: pa.Table, flags: pa.Table) -> pa.Table:
        known = Told(*unpacked(flags))
        columns: list[list] = [[], [], [], []]
        for block in _table_blocks(own):
            words = block.word_hashes()
            start, stop, edges = block.words
            doc = np.repeat(np.arange(len(block.ids)), np.diff(edges))
            gone = np.zeros(len(words) + 1, np.int64)
            if len(known):
                at = np.flatnonzero(np.arange(len(words)) + WINDOW <= edges[doc + 1])
                at = at[known(block.ids[doc[at]], _run_hashes(words, at, WINDOW))]
                gone[at] += 1
                gone[at + WINDOW] -= 1
            kept = np.cumsum(gone)[:-1] == 0
            data = block.data.tobytes()
            for i, doc_id in enumerate(block.ids):
                mine = np.flatnonzero(kept[edges[i] : edges[i + 1]]) + edges[i]
                text = b" ".join([data[a:b] for a, b in zip(start[mine].tolist(), stop[mine].tolist())])
                n = int(edges[i + 1] - edges[i])
                for column, value in zip(columns, (doc_id, n, n - len(mine), text)):
                    column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "n_words", "n_removed", "kept"]
        )

    placed = by_part(texts, parts).groupBy("part")
    shared = placed.applyInArrow(send, SCHEMA).groupBy("part")
    shared = shared.applyInArrow(lambda t: told(t, parts, width=6, earlier=False), SCHEMA)
    windows = placed.cogroup(shared.groupBy("part")).applyInArrow(extend, SCHEMA)
    repeated = windows.groupBy("part").applyInArrow(lambda t: told(t, parts), SCHEMA)
    result = "doc_id long, n_words long, n_removed long, kept binary"
    return placed.cogroup(repeated.groupBy("part")).applyInArrow(remove, result)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words earlier documents have already, and a digest of
    the words that stay."""
    left = without_repeated_passages(documents(spark, folder))
    return left.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
