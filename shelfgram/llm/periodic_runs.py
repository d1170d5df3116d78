"""Periodic runs: stretches of a text that say the same words over and over.

A run with period q and length of at least 2q and SHORTEST holds max(q, SHORTEST - q)
words in a row that equal those q further on. One of these places lies on a grid of that
width, so comparing the grid of each period finds every run. How far such a place extends
to both sides is asked of a grammar that recompression builds: it turns blocks of equal
symbols into one symbol, then pairs of neighbours, and so on. Equal stretches get equal
symbols but for a few at their ends, so two places are compared in few steps, however much
they share.

Each document is searched where it is read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfgram.llm.texts import Block, blocks, id_texts, mix

#: Words of the shortest run.
SHORTEST = 12
#: Neighbouring places that must match too before the grammar is asked; fewer than the
#: places that any run has on its grid.
NEIGHBOURS = 4

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@dataclass
class Level:
    """The symbols of one level of the grammar, and how they make up the next."""

    symbols: np.ndarray
    sizes: np.ndarray  # words under each symbol
    child: np.ndarray  # its first symbol one level below
    head: np.ndarray  # whether it is the first of its symbol one level above
    above: np.ndarray  # that symbol
    together: np.ndarray  # equal symbols from here to the end of its block; 1 where pairs are made


class Grammar:
    """The run-length grammar of a sequence whose last symbol comes only once."""

    def __init__(self, symbols: np.ndarray):
        self._levels: list[Level] = []
        ones = np.ones(len(symbols), np.int32)
        self._next = symbols.astype(np.int64), ones, np.arange(len(symbols), dtype=np.int32)

    def _level(self, number: int) -> Level:
        while len(self._levels) <= number:
            self._grow()
        return self._levels[number]

    def _grow(self) -> None:
        symbols, sizes, child = self._next
        places = np.arange(len(symbols), dtype=np.int32)
        number = len(self._levels)
        head = np.ones(len(symbols), bool)
        if number % 2 == 0:
            head[1:] = symbols[1:] != symbols[:-1]
            first = np.flatnonzero(head)
            count = np.diff(first, append=len(symbols))
            together = (np.repeat(first + count, count) - places).astype(np.int32)
            made = symbols[first] << 32 | count
        else:
            left = mix(symbols.astype(np.uint64) + np.uint64(number << 32)) & np.uint64(1) == 0
            head[1:] = ~(left[:-1] & ~left[1:])
            first = np.flatnonzero(head)
            together = np.ones(len(symbols), np.int32)
            second = np.append(symbols, 0)[np.minimum(first + 1, len(symbols))] + 1
            made = symbols[first] << 32 | np.where(np.diff(first, append=len(symbols)) == 2, second, 0)
        above = (np.cumsum(head) - 1).astype(np.int32)
        self._levels.append(Level(symbols, sizes, child, head, above, together))
        names = np.unique(made, return_inverse=True)[1].astype(np.int64)
        self._next = names, np.add.reduceat(sizes, first), first.astype(np.int32)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols from x and from y on are equal, for each two different places."""
        x, y = x.copy(), y.copy()
        equal = np.zeros(len(x), np.int64)
        top = np.zeros(len(x), np.int64)

        def match(level: Level, which: np.ndarray) -> np.ndarray:
            """Pass the equal symbols before the next difference or the next heads."""
            a, b = x[which], y[which]
            steps = np.where(level.symbols[a] == level.symbols[b], np.minimum(level.together[a], level.together[b]), 0)
            equal[which] += steps * level.sizes[a].astype(np.int64)
            x[which], y[which] = a + steps, b + steps
            return steps

        # Up, for as long as both places match and begin symbols of the next level.
        rising, number = np.arange(len(x)), 0
        while len(rising):
            level = self._level(number)
            top[rising] = number
            inside = rising[~(level.head[x[rising]] & level.head[y[rising]])]
            match(level, inside)
            a, b = x[rising], y[rising]
            rising = rising[level.head[a] & level.head[b] & (level.symbols[a] == level.symbols[b])]
            x[rising], y[rising] = level.above[x[rising]], level.above[y[rising]]
            number += 1
        # Down again, through what the first different symbols still share.
        for number in range(int(top.max(initial=0)), 0, -1):
            falling = np.flatnonzero(top >= number)
            child = self._level(number).child
            x[falling], y[falling] = child[x[falling]], child[y[falling]]
            match(self._level(number - 1), falling)
        return equal


def _candidates(words: np.ndarray, periods: range) -> tuple[np.ndarray, np.ndarray]:
    """Places on the grid of each period that match the place one period on, with
    NEIGHBOURS in a row."""
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in periods:
        width = max(period, SHORTEST - period)
        at = np.flatnonzero(words[:-period:width] == words[period::width]) * width
        places.append(at)
        found.append(np.full(len(at), period))
    at, period = np.concatenate(places), np.concatenate(found)
    row = np.zeros(len(at), np.int64)
    good = np.zeros(len(at), bool)
    for step in range(1 - NEIGHBOURS, NEIGHBOURS):
        one = np.clip(at + step, 0, len(words) - 1 - period)
        row = np.where(words[one] == words[one + period], row + 1, 0)
        good |= row >= NEIGHBOURS
    return at[good], period[good]


def periodic_stretches(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, length, period) in a sequence of numbers, by start and period.

    The first and last number, and one between any two documents, come only once. No
    document is longer than `longest`.
    """
    forward, backward = Grammar(words), Grammar(words[::-1])
    within = np.full(len(words), -1)  # the longest run so far that holds each word
    runs = np.zeros((0, 3), np.int64)
    low = 1
    while low <= longest // 2:
        high = min(2 * low, longest // 2 + 1)
        at, period = _candidates(words, range(low, high))
        if len(runs):
            # Multiples of a run's period give the same run again.
            start, length, known = runs[within[at]].T
            at, period = (v[~((within[at] >= 0) & (at + period < start + length) & (period % known == 0))] for v in (at, period))
        last = len(words) - 1
        before = backward.common(last - at + 1, last - at - period + 1)
        length = before + period + forward.common(at, at + period)
        long = length >= np.maximum(SHORTEST, 2 * period)
        found = np.unique(np.stack([at - before, length, period], axis=1)[long], axis=0)
        runs = np.concatenate([runs, found])
        for number in range(len(runs) - len(found), len(runs)):
            start, length, _ = runs[number]
            own = within[start : start + length]
            own[(own < 0) | (runs[own, 1] < length)] = number
        low = high
    # A stretch has the least of the periods that it was found with.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(block: Block, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by single spaces."""
    start, stop, first = block.words
    doc = np.repeat(np.arange(len(block.ids)), np.diff(first))[kept]
    start, size = start[kept], stop[kept] - start[kept]
    size += np.append(doc[1:] == doc[:-1], False)[: len(doc)]  # a space after all but the last
    ends = np.cumsum(size)
    data = np.append(block.data, np.uint8(32))[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
    spaced = np.flatnonzero(np.append(doc[1:] == doc[:-1], False)[: len(doc)])
    data[ends[spaced] - 1] = 32
    edges = np.append(0, ends)[np.searchsorted(doc, np.arange(len(block.ids) + 1))]
    return pa.Array.from_buffers(pa.large_string(), len(block.ids), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])


def _searched(block: Block) -> pa.RecordBatch:
    _, _, first = block.words
    counts = np.diff(first)
    names = np.unique(block.word_hashes(), return_inverse=True)[1]
    # A number of its own before the first document and after each.
    place = np.arange(len(names)) + np.repeat(np.arange(len(counts)), counts) + 1
    words = np.arange(len(names) + len(counts) + 1) + len(names)
    words[place] = names
    runs = periodic_stretches(words, int(counts.max(initial=0)))
    doc = np.searchsorted(first + np.arange(len(first)) + 1, runs[:, 0], "right") - 1
    start = runs[:, 0] - doc - 1
    repeated = np.zeros(len(names) + 1, np.int64)
    np.add.at(repeated, start + runs[:, 2], 1)
    np.add.at(repeated, start + runs[:, 1], -1)
    kept = np.cumsum(repeated)[:-1] == 0
    values = pa.StructArray.from_arrays([pa.array(v) for v in (start - first[doc], runs[:, 1], runs[:, 2])], fields=list(_RUNS.value_type))
    edges = pa.array(np.searchsorted(doc, np.arange(len(counts) + 1)), pa.int32())
    columns = [pa.array(block.ids, pa.int64()), pa.ListArray.from_arrays(edges, values, type=_RUNS), _joined(block, kept).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def with_periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each document's words, and its text without the repetitions.

    `documents` has doc_id and text. Words are parted by space, tab and line breaks, and
    compared by their 64-bit hashes. A run (start, length, period) is a stretch of at least
    SHORTEST words and two periods in which words one period apart are equal, with no
    smaller period, and which neither neighbouring word extends; start counts from 0.
    `collapsed` leaves out what comes after the first period of any run, and joins the other
    words by single spaces. Null and empty texts have no runs and are collapsed to "". Rows
    without an id are left out; rows that repeat one are searched each on its own.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_searched, blocks(batches))

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return id_texts(documents).mapInArrow(search, schema)
