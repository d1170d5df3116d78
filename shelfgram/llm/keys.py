"""Exchanging documents' 64-bit keys (hashes of shingles, windows, anchors) compactly.

A row of the exchange holds many keys of many documents that belong to one part
of the key range: documents once with their number of keys, and the keys in six
or eight bytes. Spark shuffles the rows by part, and one numpy sort of a part
finds the keys that documents share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram.llm.texts import give_back, mix

#: Columns of the exchange. `kind` tells apart what a job sends.
SCHEMA = "part int, kind int, docs binary, counts binary, keys binary"
#: Keys gathered in a task before they are sent on.
BUFFERED = 1 << 18


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key; parts split the range of keys evenly."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Row i has the bytes of values[edges[i]:edges[i + 1]]."""
    size = values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    offsets = (edges * size).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def packed(part: np.ndarray, docs: np.ndarray, keys: np.ndarray, kind: int = 0, width: int = 8) -> pa.RecordBatch:
    """Rows of the exchange, one for each part. Keys of a document should be together.

    With width 6, the lower 48 bits of a key are sent; its part stands for the rest.
    """
    part = part.astype(np.uint16) if len(part) and part.max() < 1 << 16 else part
    order = np.argsort(part, kind="stable")
    part, docs, keys = part[order], docs[order], keys[order]
    del order
    new = np.ones(len(part), bool)
    new[1:] = part[1:] != part[:-1]
    rows = np.flatnonzero(new)
    new[1:] |= docs[1:] != docs[:-1]
    first = np.flatnonzero(new)
    edges = np.append(rows, len(part))
    runs = np.searchsorted(first, edges)
    narrow = np.ascontiguousarray(keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(part[rows].astype(np.int32)),
            pa.array(np.full(len(rows), kind, np.int32)),
            _binary(docs[first].astype("<i8"), runs),
            _binary(np.diff(first, append=len(part)).astype("<i4"), runs),
            _binary(narrow, edges),
        ],
        ["part", "kind", "docs", "counts", "keys"],
    )


def unpacked(table: pa.Table, kind: int = 0, width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The documents and keys of one kind, one after the other."""
    give_back()
    own = table.column("kind").to_numpy() == kind
    size = int(pc.binary_length(table.column("keys")).to_numpy()[own].sum()) // width
    docs, keys = np.empty(size, np.int64), np.zeros(size, "<u8")
    wide, at = keys.view(np.uint8).reshape(-1, 8), 0
    for this, d, c, v in zip(own.tolist(), *(table.column(n) for n in ("docs", "counts", "keys"))):
        if this:
            values = np.frombuffer(v.as_buffer(), np.uint8).reshape(-1, width)
            stop = at + len(values)
            docs[at:stop] = np.repeat(np.frombuffer(d.as_buffer(), "<i8"), np.frombuffer(c.as_buffer(), "<i4"))
            wide[at:stop, :width] = values
            at = stop
    return docs, keys


def buffered(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(docs, keys) of many blocks, joined into larger ones."""
    docs: list[np.ndarray] = []
    keys: list[np.ndarray] = []
    size = 0
    for d, k in found:
        docs.append(d)
        keys.append(k)
        size += len(k)
        if size >= BUFFERED:
            yield np.concatenate(docs), np.concatenate(keys)
            docs, keys, size = [], [], 0
    if docs:
        yield np.concatenate(docs), np.concatenate(keys)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, each group's first place in it, and
    each place's group."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(first), np.cumsum(first) - 1


def document_part(docs: np.ndarray, parts: int) -> np.ndarray:
    """The part in which `by_part` puts each document."""
    return docs % 1_000_003 % parts


def by_part(texts: DataFrame, parts: int) -> DataFrame:
    """Texts with the part that everything found about them is sent to."""
    part = F.pmod(F.pmod("doc_id", F.lit(1_000_003)), F.lit(parts))
    return texts.select(part.cast("int").alias("part"), "doc_id", "text")


def passed_on(table: pa.Table, kind: int, new_kind: int) -> pa.Table:
    """Rows of one kind, which are in the right part already, under another kind."""
    own = table.filter(pc.equal(table.column("kind"), kind))
    columns = {name: own.column(name) for name in ("part", "kind", "docs", "counts", "keys")}
    return pa.table(columns | {"kind": pa.array(np.full(len(own), new_kind, np.int32))})


#: Kind of what documents learn in their own group and need no exchange for.
LEARNED = 1


def reduced(docs: np.ndarray, keys: np.ndarray, parts: int, width: int = 8, earlier: bool = True) -> pa.Table:
    """What a group of whole documents sends to find the keys that others have too.

    Of each key only the smallest holder is sent to the key's part, so a key that very
    many documents hold adds one entry for each group. The other holders learn here
    that an earlier document has it. Unless `earlier` is asked, the smallest one learns
    too that it is not alone.
    """
    order, first, group = grouped(keys)
    ranked = docs[order]
    later = ranked > (np.minimum.reduceat(ranked, first)[group] if len(first) else ranked)
    least = np.flatnonzero(~later)
    least = np.sort(order[least[np.flatnonzero(np.diff(group[least], prepend=-1))]])
    learned = later if earlier or not len(first) else np.logical_or.reduceat(later, first)[group]
    learned = np.sort(order[learned])
    return pa.Table.from_batches(
        [
            packed(part_of(keys[least], parts), docs[least], keys[least], width=width),
            packed(document_part(docs[learned], parts), docs[learned], keys[learned], LEARNED, width),
        ]
    )


def told(table: pa.Table, parts: int, width: int = 8, earlier: bool = True) -> pa.Table:
    """Tells documents which of their keys earlier documents have (or any others), from
    what groups sent `reduced`; and passes on what they learned there."""
    docs, keys = unpacked(table, width=width)
    order, first, group = grouped(keys)
    ranked = docs[order]
    if len(first):
        least = np.minimum.reduceat(ranked, first)
        order = order[ranked > least[group] if earlier else (np.maximum.reduceat(ranked, first) > least)[group]]
    docs, keys = docs[np.sort(order)], keys[np.sort(order)]
    found = pa.Table.from_batches([packed(document_part(docs, parts), docs, keys, width=width)])
    return pa.concat_tables([found, passed_on(table, LEARNED, 0)])


class Told:
    """The keys that documents were told of; says which of other keys are among them."""

    def __init__(self, docs: np.ndarray, keys: np.ndarray, width: int = 8):
        self._low = np.uint64((1 << 8 * width) - 1)
        self._known = np.unique(self._both(docs, keys))
        self._table = np.zeros(1 << 22, bool)  # rules out most keys at once
        self._table[self._known >> np.uint64(42)] = True

    def _both(self, docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return mix(mix(docs.astype(np.uint64)) ^ (keys & self._low))

    def __len__(self) -> int:
        return len(self._known)

    def __call__(self, docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
        both = self._both(docs, keys)
        known = self._table[both >> np.uint64(42)]
        at = np.flatnonzero(known)
        if len(at):
            place = np.minimum(np.searchsorted(self._known, both[at]), len(self._known) - 1)
            known[at] = self._known[place] == both[at]
        return known
