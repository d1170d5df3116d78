"""The most similar names of the same class, for each name asked about.

Names are compared as sets of their n-grams (Jaccard similarity). Blocks of the names asked
about meet blocks of the names offered, and each task returns only the closest ids of its
block: names are sent, but never the much larger number of pairs that share an n-gram. The
result is exact. The time grows with the pairs of names in a class, at some nanoseconds a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgram.functions.text import gram_total
from shelfgram.operators.name_grams import grams_of, places
from shelfgram.sources.tables import checkpointed, shuffle_partitions

# Names of a class that one task compares with each other; larger classes are split.
ASKED_PER_BLOCK = 20_000
OFFERED_PER_BLOCK = 100_000
# Numbers in a task's table of n-grams by names, and the most names in it.
TABLE_SIZE = 100_000_000
WIDTH = 8_192


def _gram_sets(names: pa.ChunkedArray, grams: pa.Array, owners: np.ndarray, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """The different n-grams of each name as places in the vocabulary, the names that they
    are from, and their number for each name."""
    owners, grams = np.divmod(np.unique(owners * len(vocabulary) + places(grams, vocabulary)), max(len(vocabulary), 1))
    return grams, owners, np.bincount(owners, minlength=len(names))


def _first_ids(similar: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` different ids with the greatest similarities, ties to the smaller id."""
    some = 8 * k
    if len(ids) > 2 * some:
        near = similar >= np.partition(similar, -some)[-some]
        found = _sorted_ids(similar[near], ids[near], k)
        if len(found[1]) == k:
            return found
    return _sorted_ids(similar, ids, k)


def _sorted_ids(similar: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -similar))
    _, first = np.unique(ids[order], return_index=True)
    chosen = order[np.sort(first)[:k]]
    return similar[chosen], ids[chosen]


def _closest_in_block(asked: pa.ChunkedArray, offered: pa.ChunkedArray, ids: np.ndarray, k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each name asked about, the similarities and ids of its ``k`` closest offers, best
    first; -1 fills up. ``ids`` are whole numbers in the order of the ids, one for each offer."""
    found = [grams_of(names, n) for names in (asked, offered)]
    vocabulary = pc.unique(pa.concat_arrays([grams for grams, _ in found]))
    grams, owners, sizes = _gram_sets(asked, *found[0], vocabulary)
    their_grams, their_owners, their_sizes = _gram_sets(offered, *found[1], vocabulary)

    # Offers of similar size stand together, so that most of a table can be ruled out at once.
    by_size = np.argsort(their_sizes, kind="stable")
    place = np.empty_like(by_size)
    place[by_size] = np.arange(len(by_size))
    by_place = np.argsort(place[their_owners], kind="stable")
    their_grams, at = their_grams[by_place], place[their_owners][by_place]
    their_sizes, ids = their_sizes[by_size], ids[by_size]

    best = np.full((len(asked), k), -1.0)
    best_ids = np.full((len(asked), k), -1)
    width = int(np.clip(TABLE_SIZE // max(len(vocabulary), 1), 64, WIDTH))
    starts = np.arange(0, len(ids), width)
    usual = np.median(sizes) if len(sizes) else 0
    for start in starts[np.argsort(np.abs(their_sizes[starts] - usual), kind="stable")]:
        size, id_ = their_sizes[start : start + width], ids[start : start + width]
        least, most = size[0], size[-1]
        if not most:
            continue
        own = slice(*np.searchsorted(at, (start, start + width)))
        held, row = np.unique(their_grams[own], return_inverse=True)
        # No more n-grams are shared than the largest name has.
        table = np.zeros((len(held), len(size)), np.uint8 if most < 256 else np.uint32)
        table[row, at[own] - start] = 1
        rows = np.full(len(vocabulary), -1)
        rows[held] = np.arange(len(held))
        rows = rows[grams]
        known = rows >= 0
        ends = np.cumsum(np.bincount(owners[known], minlength=len(asked)))
        rows = rows[known]
        # The similarity that the sizes allow.
        reach = np.minimum(sizes, most) / np.maximum(np.maximum(sizes, least), 1)
        for i in np.flatnonzero((np.diff(ends, prepend=0) > 0) & (reach >= best[:, -1])):
            shared = np.add.reduce(table[rows[ends[i - 1] if i else 0 : ends[i]]], axis=0, dtype=table.dtype)
            worst = max(best[i, -1], 0.0)
            needed = max(int(np.ceil(worst * (sizes[i] + least) / (1 + worst) - 1e-6)), 1)
            close = np.flatnonzero(shared >= needed)
            if not len(close):
                continue
            both = shared[close].astype(np.int64)
            similar = both / (sizes[i] + size[close] - both)
            better = (similar > best[i, -1]) | ((similar == best[i, -1]) & (id_[close] < best_ids[i, -1]))
            if better.any():
                full = best_ids[i] >= 0
                similar = np.concatenate([best[i, full], similar[better]])
                similar, chosen = _first_ids(similar, np.concatenate([best_ids[i, full], id_[close[better]]]), k)
                best[i, : len(chosen)], best_ids[i, : len(chosen)] = similar, chosen
    return best, best_ids


def most_similar_items(asked: DataFrame, offered: DataFrame, k: int = 3, n: int = 2) -> DataFrame:
    """(class_id, name, rank, item_id, jaccard): for each different (class_id, name) of
    ``asked``, the ``k`` ids of ``offered`` in that class with the most similar names, ties to
    the smaller id. An id with several names counts once, with the closest.

    Names that share no n-gram with any offered name have no rows, nor do null names.
    """
    names = asked.select("class_id", "name").where(gram_total("name", n) > 0).distinct()
    ids = offered.select("class_id", "name", "item_id").where(F.col("item_id").isNotNull() & (gram_total("name", n) > 0)).distinct()
    # Ids of one name are equally similar, so only its k smallest can be among the best.
    first = Window.partitionBy("class_id", "name").orderBy("item_id")
    ids = ids.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    names, ids = checkpointed(names), checkpointed(ids)

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("class_id").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    def one_of(count: str):
        return F.pmod(F.xxhash64("name"), F.col(count)).cast("int")

    def each_of(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    classes = checkpointed(blocks(names, ASKED_PER_BLOCK, "_n").join(blocks(ids, OFFERED_PER_BLOCK, "_m"), "class_id"))
    left = names.join(classes, "class_id").withColumn("_a", one_of("_n")).withColumn("_b", each_of("_m")).drop("_n", "_m")
    right = ids.join(classes, "class_id").withColumn("_b", one_of("_m")).withColumn("_a", each_of("_n")).drop("_n", "_m")

    def compare(block: pa.Table, offers: pa.Table) -> pa.Table:
        known = pc.unique(offers["item_id"])
        known = known.take(pc.sort_indices(known))
        best, best_ids = _closest_in_block(block["name"], offers["name"], places(offers["item_id"], known), k, n)
        row, rank = np.nonzero(best_ids >= 0)
        return pa.table({
            "class_id": block["class_id"].take(row), "name": block["name"].take(row),
            "item_id": known.take(best_ids[row, rank]), "jaccard": best[row, rank],
        })

    # The time of a block follows from its pairs, not its bytes: a fixed number of tasks keeps
    # small tables from being compared in a few.
    spark = asked.sparkSession
    tasks = max(shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism)
    key = ["class_id", "_a", "_b"]
    left, right = (t.repartition(tasks, *key).groupBy(*key) for t in (left, right))
    found = left.cogroup(right).applyInArrow(compare, "class_id string, name string, item_id string, jaccard double")
    found = found.groupBy("class_id", "name", "item_id").agg(F.max("jaccard").alias("jaccard"))
    best = Window.partitionBy("class_id", "name").orderBy(F.desc("jaccard"), "item_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("class_id", "name", "rank", "item_id", "jaccard")
