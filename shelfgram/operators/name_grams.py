"""The n-grams of many names at once, inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def grams_of(names: pa.ChunkedArray, n: int) -> tuple[pa.Array, np.ndarray]:
    """Every n-gram of the names, repeats kept, and the row of the name that each is from.
    Null names have none."""
    texts = [name or "" for name in names.to_pylist()]
    grams = pa.array([text[i : i + n] for text in texts for i in range(len(text) - n + 1)], pa.string())
    counts = np.fromiter((max(len(text) - n + 1, 0) for text in texts), np.int64, len(texts))
    return grams, np.repeat(np.arange(len(texts)), counts)


def places(grams: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Where each gram stands in a vocabulary; its length for those that it lacks."""
    return pc.fill_null(pc.index_in(grams, vocabulary), len(vocabulary)).to_numpy(zero_copy_only=False)
