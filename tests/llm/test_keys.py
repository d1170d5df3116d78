import tracemalloc

import numpy as np
import pyarrow as pa

from shelfgram.llm.keys import packed, part_of, unpacked
from shelfgram.llm.texts import mix


def peak(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_exchange_holds_few_copies_of_the_keys():
    n, parts = 500_000, 8
    docs, keys = np.arange(n) // 300, mix(np.arange(n, dtype=np.uint64))
    part = part_of(keys, parts)
    unpacked(pa.Table.from_batches([packed(part[:9], docs[:9], keys[:9])]))  # the first call imports modules
    rows, packing = peak(lambda: packed(part, docs, keys))
    (found_docs, found), unpacking = peak(lambda: unpacked(pa.Table.from_batches([rows])))
    order = np.argsort(part, kind="stable")
    assert np.array_equal(found, keys[order]) and np.array_equal(found_docs, docs[order])
    # A document and a key take 16 bytes.
    assert packing < 36 * n and unpacking < 24 * n
