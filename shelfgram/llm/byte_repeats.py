"""Strings of bytes that several documents share, from suffix arrays of the repeated parts.

Windows of LEAST bytes that follow each other mostly hold the same anchor, the short
string in them with the smallest hash, and make one segment. Equal windows have
equal anchors, so only segments whose anchor several documents have can repeat
anything, and all segments of an anchor meet in one part. A part compares them in slices
of whole anchors, so that its memory does not grow with its size.

A part sorts the suffixes of its segments and measures the common prefix of each
with the next. One scan with a stack turns these lengths into the tree of intervals
of suffixes that share a prefix. An interval whose suffixes are preceded by
different bytes cannot be extended to the left: it is a maximal repeat, with all
its places. Every string that repeats lies in one with the same places, so maximal
repeats tell which bytes an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from shelfgram.llm.keys import SCHEMA, Told, by_part, document_part, grouped, packed, part_of, reduced, told, unpacked
from shelfgram.llm.texts import BYTE_CODES, Block, blocks, documents, give_back, id_texts, part_count, span_hashes, text_bytes

#: Bytes of a string that count as repeated.
LEAST = 50
#: Bytes of an anchor, and anchors in a window.
ANCHOR = 20
ANCHORS = LEAST - ANCHOR + 1
#: Most bytes of a segment, in whole words of eight.
LONGEST = 80
#: Bytes of text in a part.
PART_BYTES = 6 << 20
#: Parts of the segments for each part of the texts.
FINER = 8

#: Suffixes that are sorted at a time, if the anchors allow it.
SLICE = 200_000

_SEGMENTS = "part int, docs binary, starts binary, counts binary, lengths binary, slices binary, bytes binary"


def segments(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document index, first byte in the block, length and anchor hash of each segment."""
    n = len(block.data)
    if n < LEAST:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(n - ANCHOR + 1)
    low = span_hashes(BYTE_CODES[block.data], at, at + ANCHOR)
    width = 1
    while width < ANCHORS:  # the least of the anchors in each window
        step = min(width, ANCHORS - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    at = np.arange(len(low))
    doc = np.repeat(np.arange(len(block.ids)), np.diff(block.edges))[: len(low)]
    inside = at + LEAST <= block.edges[doc + 1]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (doc[1:] != doc[:-1])
    # Text that repeats itself can keep its anchor for long; such stretches are cut.
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % (LONGEST - LEAST + 1) == 0
    start = np.flatnonzero(new & inside)
    stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return doc[start], start, stop - start + LEAST, low[start]


def prefix_intervals(common: np.ndarray, least: int = LEAST) -> Iterator[tuple[int, int, int]]:
    """The intervals (length, low, high) of sorted suffixes low to high, inclusive, that
    share a prefix of `length` bytes, at least `least`: the inner ones first.

    common[i] is the length of the common prefix of suffixes i and i + 1.
    """
    stack: list[tuple[int, int]] = []  # length and low of the intervals still open
    for i in np.flatnonzero((common >= least) | np.append(False, common[:-1] >= least)).tolist():
        length, low = int(common[i]), i
        while stack and stack[-1][0] > length:
            before, low = stack.pop()
            yield before, low, i
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, low))
    while stack:
        length, low = stack.pop()
        yield length, low, len(common)


@dataclass
class SuffixArray:
    """The sorted suffixes, of LEAST bytes or more, of different segments."""

    segment: np.ndarray
    offset: np.ndarray
    before: np.ndarray  # the byte before; -1 at the start of a segment
    common: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> SuffixArray:
        count = lengths - LEAST + 1
        segment = np.repeat(np.arange(len(starts)), count)
        offset = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
        at = starts[segment] + offset
        left = (lengths[segment] - offset).astype(np.uint8)
        rows = sliding_window_view(np.append(data, np.zeros(LONGEST, np.uint8)), LONGEST)[at]
        for i in range(0, len(rows), 1 << 15):
            rows[i : i + (1 << 15)] *= np.arange(LONGEST, dtype=np.uint8) < left[i : i + (1 << 15), None]
        order = np.lexsort(rows.view(">u8").T[::-1]) if len(rows) else np.zeros(0, int)
        common = np.zeros(max(0, len(order) - 1), np.int64)
        for i in range(0, len(common), 1 << 15):
            x, y = order[i : i + (1 << 15)], order[i + 1 : i + 1 + (1 << 15)]
            x = x[: len(y)]
            differ = rows[x] != rows[y]
            equal = np.where(differ.any(axis=1), differ.argmax(axis=1), LONGEST)
            common[i : i + len(y)] = np.minimum(equal, np.minimum(left[x], left[y]))
        before = np.where(offset > 0, data[np.maximum(at - 1, 0)].astype(np.int64), -1)
        return cls(segment[order], offset[order], before[order], common)


def maximal_repeats(suffixes: SuffixArray) -> list[tuple[int, int, int]]:
    """The intervals whose suffixes are preceded by different bytes, or start a segment."""
    if not len(suffixes.before):
        return []
    changes = np.append(0, np.cumsum(suffixes.before[1:] != suffixes.before[:-1])).tolist()
    starts = (suffixes.before == -1).tolist()
    return [i for i in prefix_intervals(suffixes.common) if changes[i[1]] != changes[i[2]] or starts[i[1]]]


@dataclass
class Segments:
    """Different segments of a part, and the documents and places that each was found at."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owner_segment: np.ndarray
    owner_doc: np.ndarray
    owner_start: np.ndarray

    @classmethod
    def slices(cls, table: pa.Table) -> Iterator[Segments]:
        """The segments of a part, some whole anchors at a time."""
        give_back()
        types = {"docs": "<i8", "starts": "<i4", "counts": "<i4", "lengths": "u1", "slices": "u1", "bytes": "u1"}
        columns = [np.concatenate([np.zeros(0, t), *(np.frombuffer(v.as_py(), t) for v in table.column(n))]) for n, t in types.items()]
        docs, places, counts, lengths, slices, data = columns
        lengths = lengths.astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        owners = np.cumsum(counts) - counts
        sizes = np.cumsum(np.bincount(slices, lengths - LEAST + 1, 256))
        of_slice = (np.maximum(sizes - 1, 0) // SLICE).astype(np.int64)[slices]
        for number in np.unique(of_slice):
            own = np.flatnonzero(of_slice == number)
            order, first, group = grouped(_hashes(data, starts[own], lengths[own]))
            same = np.empty(len(own), np.int64)
            same[order] = group
            one = own[order[first]]
            count = counts[own]
            owner = np.repeat(owners[own] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            yield cls(data, starts[one], lengths[one], np.repeat(same, count), docs[owner], places[owner].astype(np.int64))


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each segment; segments lie one after the other."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(0, len(starts), 1 << 11):
        start, length = starts[i : i + (1 << 11)], lengths[i : i + (1 << 11)]
        at = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
        own = np.cumsum(length) - length
        out[i : i + (1 << 11)] = span_hashes(BYTE_CODES[data[at]], own, own + length)
    return out


def _packed_segments(data: np.ndarray, docs, places, starts, lengths, part, slices) -> pa.RecordBatch:
    """Rows of _SEGMENTS; equal segments are sent once, with all their places."""
    same = _hashes(data, starts, lengths)
    order = np.lexsort((same, part))
    docs, places, starts, lengths, part, slices, same = (x[order] for x in (docs, places, starts, lengths, part, slices, same))
    new = np.ones(len(docs), bool)
    new[1:] = (part[1:] != part[:-1]) | (same[1:] != same[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(first, append=len(docs))
    rows = []
    edges = np.flatnonzero(np.diff(part[first], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        own = slice(first[a], first[b] if b < len(first) else len(docs))
        size = lengths[first[a:b]]
        at = np.repeat(starts[first[a:b]] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        arrays = docs[own].astype("<i8"), places[own].astype("<i4"), counts[a:b].astype("<i4"), size.astype("u1"), slices[first[a:b]], data[at]
        rows.append((int(part[first[a]]), *(x.tobytes() for x in arrays)))
    names = ["part", "docs", "starts", "counts", "lengths", "slices", "bytes"]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(len(names))], names
    )


def _repeated_segments(texts: DataFrame, parts: int) -> DataFrame:
    """The segments whose anchor several documents have."""

    def send(own: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for block in blocks(iter(own.combine_chunks().to_batches())):
            doc, _, _, hashes = segments(block)
            found.append((block.ids[doc], hashes))
        return reduced(*map(np.concatenate, zip(*found)), parts, width=6, earlier=False)

    def extend(own: pa.Table, flags: pa.Table) -> pa.Table:
        known = Told(*unpacked(flags, width=6), width=6)
        data, _ = text_bytes(own.column("text"))
        found = [(*(np.zeros(0, np.int64),) * 5, np.zeros(0, np.uint8))]
        base = 0
        for block in blocks(iter(own.combine_chunks().to_batches())):
            doc, start, length, hashes = segments(block)
            shared = known(block.ids[doc], hashes)
            doc, start = doc[shared], start[shared]
            part = part_of(hashes[shared], FINER * parts)
            found.append((block.ids[doc], start - block.edges[doc], start + base, length[shared], part, hashes[shared].astype(np.uint8)))
            base += len(block.data)
        return pa.Table.from_batches([_packed_segments(data, *map(np.concatenate, zip(*found)))])

    placed = by_part(texts, parts).groupBy("part")
    shared = placed.applyInArrow(send, SCHEMA).groupBy("part")
    shared = shared.applyInArrow(lambda t: told(t, parts, width=6, earlier=False), SCHEMA)
    return placed.cogroup(shared.groupBy("part")).applyInArrow(extend, _SEGMENTS)


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Every place (doc_id, start in bytes) of each maximal repeat of LEAST bytes or more.

    Places with the same `repeat` hold the same `length` bytes, and are preceded by
    different bytes or lie at the start of a segment. Repeats longer than a segment
    come as several that overlap.
    """
    parts = part_count(texts, PART_BYTES)

    def groups(table: pa.Table) -> pa.Table:
        number, found = table.column("part")[0].as_py() << 32, []
        for own in Segments.slices(table):
            suffixes = SuffixArray.of(own.data, own.starts, own.lengths)
            order = np.argsort(own.owner_segment, kind="stable")
            edges = np.searchsorted(own.owner_segment[order], np.arange(len(own.starts) + 1))
            for length, low, high in maximal_repeats(suffixes):
                number += 1
                for segment, offset in zip(suffixes.segment[low : high + 1], suffixes.offset[low : high + 1]):
                    mine = order[edges[segment] : edges[segment + 1]]
                    found += [(number, length, int(own.owner_doc[i]), int(own.owner_start[i] + offset)) for i in mine]
        columns = zip(*found) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["repeat", "length", "doc_id", "start"])

    found = _repeated_segments(id_texts(texts), parts).groupBy("part")
    return found.applyInArrow(groups, "repeat long, length long, doc_id long, start long")


def held_earlier(own: Segments) -> tuple[np.ndarray, np.ndarray]:
    """Document and place (first byte << 32 | byte after the last) of each run of bytes
    that lies in strings which a document with a smaller id has too."""
    least = np.full(len(own.starts), np.iinfo(np.int64).max)
    np.minimum.at(least, own.owner_segment, own.owner_doc)
    suffixes = SuffixArray.of(own.data, own.starts, own.lengths)
    docs = least[suffixes.segment]
    # How far each suffix repeats what an earlier document has: outer intervals come first,
    # and the longer repeats inside them replace what they say.
    reach = np.zeros(len(docs), np.int64)
    for length, low, high in reversed(maximal_repeats(suffixes)):
        places = docs[low : high + 1]
        reach[low : high + 1][places > places.min()] = length
    ends = np.cumsum(own.lengths)
    base = ends - own.lengths
    found = np.flatnonzero(reach)
    start = base[suffixes.segment[found]] + suffixes.offset[found]
    covered = np.zeros(int(own.lengths.sum()) + 1, np.int64)
    np.add.at(covered, start, 1)
    np.add.at(covered, start + reach[found], -1)
    gone = np.append(np.cumsum(covered)[:-1] > 0, False)
    starts, stops = gone[:-1].copy(), gone[:-1].copy()
    starts[1:] &= ~gone[:-2]
    stops &= ~gone[1:]
    starts[base] = gone[base]
    stops[ends - 1] = gone[ends - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    edges = np.searchsorted(first, np.append(base, len(gone)))

    # A document that is not the first with a segment loses all of it; the first one loses
    # what repeats in other segments, at each place where it has this one.
    later = own.owner_doc > least[own.owner_segment]
    places = own.owner_start[later]
    whole = places << 32 | (places + own.lengths[own.owner_segment[later]])
    segment, doc, place = (x[~later] for x in (own.owner_segment, own.owner_doc, own.owner_start))
    count = edges[segment + 1] - edges[segment]
    owner = np.repeat(np.arange(len(segment)), count)
    run = np.repeat(edges[segment] - (np.cumsum(count) - count), count) + np.arange(len(owner))
    move = place[owner] - base[segment[owner]]
    some = (first[run] + move) << 32 | (last[run] + move)
    return np.concatenate([own.owner_doc[later], doc[owner]]), np.concatenate([whole, some]).astype(np.uint64)


def without_repeated_strings(texts: DataFrame) -> DataFrame:
    """What is left of each document (doc_id, text), as UTF-8 bytes, without repeats.

    A byte is removed if it lies in a string of LEAST bytes that also starts in a
    document with a smaller id; strings are judged on the texts as given, and may
    overlap. n_spans counts the runs of removed bytes. Null texts are empty. Rows that
    repeat an id count as one document.
    """
    parts = part_count(texts, PART_BYTES)
    texts = id_texts(texts)

    def compare(table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64)), *map(held_earlier, Segments.slices(table))]
        docs, places = map(np.concatenate, zip(*found))
        return pa.Table.from_batches([packed(document_part(docs, parts), docs, places)])

    def remove(own: pa.Table, flags: pa.Table) -> pa.Table:
        docs, places = unpacked(flags)
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order].astype(np.int64)
        columns: list[list] = [[], [], [], [], []]
        data, edges = text_bytes(own.column("text"))
        for doc_id, a, b in zip(own.column("doc_id").to_pylist(), edges, edges[1:]):
            low, high = np.searchsorted(docs, [doc_id, doc_id + 1])
            gone = np.zeros(b - a + 1, np.int64)
            np.add.at(gone, places[low:high] >> 32, 1)
            np.add.at(gone, places[low:high] & 0xFFFFFFFF, -1)
            kept = np.cumsum(gone)[:-1] == 0
            spans = int((~kept[1:] & kept[:-1]).sum() + (b > a and not kept[0]))
            text = data[a:b][kept].tobytes()
            for column, value in zip(columns, (doc_id, int(b - a), int(b - a) - len(text), spans, text)):
                column.append(value)
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pa.table([pa.array(c, pa.binary() if n == "kept" else pa.int64()) for c, n in zip(columns, names)], names=names)

    found = _repeated_segments(texts, parts).groupBy("part").applyInArrow(compare, SCHEMA)
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return by_part(texts, parts).groupBy("part").cogroup(found.groupBy("part")).applyInArrow(remove, result)


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many bytes earlier documents have already, in how many
    runs, and a digest of the bytes that stay."""
    left = without_repeated_strings(documents(spark, folder))
    return left.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
