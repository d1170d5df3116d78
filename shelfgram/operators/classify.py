"""Fitted class weights used as a classifier."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram import ITEM_COLUMNS
from shelfgram.functions.text import gram_total
from shelfgram.operators.joins import checked_small
from shelfgram.operators.name_grams import grams_of, places
from shelfgram.operators.scoring import score_against
from shelfgram.operators.weights import packed_by_class
from shelfgram.sources.tables import checkpointed

# Names that are compared with one copy of the weights, and weights that a task holds.
NAMES_PER_BLOCK = 400_000
WEIGHTS_PER_BLOCK = 8_000_000
# Numbers in a task's table of grams by classes, and in its table of names by classes.
TABLE_SIZE = 4_000_000
CHUNK_SIZE = 100_000


def _best_in_block(names: pa.Table, classes: pa.Table, n: int, scale: float) -> tuple[np.ndarray, ...]:
    """For each name: the row of the best class in ``classes`` (sorted by id; -1 if it shares no
    gram with any), its score in whole steps of 1 / scale, and its score."""
    grams, owners = grams_of(names["name"], n)
    vocabulary = pc.unique(grams)
    grams = places(grams, vocabulary)
    lengths = np.bincount(owners, minlength=names.num_rows)
    first = np.cumsum(lengths) - lengths
    by_length = np.argsort(lengths, kind="stable")

    held = classes["grams"].combine_chunks()
    ends = np.cumsum(pc.list_value_length(held).to_numpy())
    at = places(held.flatten(), vocabulary)
    value = classes["weights"].combine_chunks().flatten().to_numpy()
    base, rate = (classes[c].to_numpy() for c in ("base", "rate"))

    best = np.full(names.num_rows, -1)
    best_steps = np.full(names.num_rows, np.iinfo(np.int64).min)
    best_score = np.zeros(names.num_rows)
    width = int(np.clip(TABLE_SIZE // (len(vocabulary) + 1), 1, 64))
    for start in range(0, len(ends), width):
        stop = min(start + width, len(ends))
        own = slice(ends[start - 1] if start else 0, ends[stop - 1])
        column = np.repeat(np.arange(stop - start), np.diff(ends[start:stop], prepend=own.start))
        # The last row stands for grams that no class here has, and fills up short names.
        score = np.zeros((len(vocabulary) + 1, stop - start))
        score[at[own], column] = value[own]
        shared = np.zeros(score.shape, bool)
        shared[at[own], column] = True
        score[-1], shared[-1] = 0, False
        # Sums of doubles differ in the last bit with their order; sums of whole numbers do
        # not, so that equal scores are true ties.
        steps = np.rint(score * scale).astype(np.int64)
        chunk = max(CHUNK_SIZE // (stop - start), 1)
        for rows in (by_length[i : i + chunk] for i in range(0, len(by_length), chunk)):
            longest = lengths[rows[-1]]
            if not longest:
                continue
            position = np.arange(longest)
            inside = position < lengths[rows, None]
            own_grams = np.full(inside.shape, len(vocabulary))
            own_grams[inside] = grams[(first[rows, None] + position)[inside]]
            total = np.rint(base[start:stop] * scale).astype(np.int64) + lengths[rows, None] * np.rint(rate[start:stop] * scale).astype(np.int64)
            candidate = np.zeros(total.shape, bool)
            for i in position:
                total += steps[own_grams[:, i]]
                candidate |= shared[own_grams[:, i]]
            total[~candidate] = np.iinfo(np.int64).min
            top = total.argmax(axis=1)
            most = total[np.arange(len(rows)), top]
            better = most > best_steps[rows]
            won, top = rows[better], top[better]
            best[won], best_steps[won] = start + top, most[better]
            best_score[won] = score[own_grams[better], top[:, None]].sum(axis=1) + base[start + top] + lengths[won] * rate[start + top]
    return best, best_steps, best_score


def best_classes(names: DataFrame, classes: DataFrame, n: int = 2) -> DataFrame:
    """(name, class_id, score) for the different names: the class with the greatest score, ties
    to the smallest class id. ``classes`` has a row for each class (class_id, grams, weights,
    base, rate); a name's score is the sum of the weights of its grams, repeats kept, plus
    base, plus rate for each gram. Names that share no gram with any class are absent.

    Blocks of names meet blocks of classes, and each task returns the best class of its block
    for a name. So names and weights are sent, but never the much larger number of pairs of a
    name and a class."""
    names = checkpointed(names.select("name").where(gram_total("name", n) > 0).distinct())
    classes = checkpointed(classes)
    n_names, longest = names.agg(F.count("*"), F.max(gram_total("name", n))).first()
    largest = F.greatest(F.array_max(F.transform("weights", F.abs)), F.abs("base"), F.abs("rate"))
    n_weights, largest = classes.agg(F.sum(F.size("grams")), F.max(largest)).first()
    # The finest steps with which no sum leaves the range of whole numbers.
    scale = 2.0 ** (61 - math.ceil(math.log2((largest or 0) * (2 * (longest or 0) + 1) + 1)))
    n_blocks = max(names.sparkSession.sparkContext.defaultParallelism, -(-n_names // NAMES_PER_BLOCK))
    n_parts = max(-(-(n_weights or 0) // WEIGHTS_PER_BLOCK), 1)

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = names.withColumn("_block", F.pmod(F.xxhash64("name"), F.lit(n_blocks)).cast("int")).withColumn("_part", every(n_parts))
    right = classes.withColumn("_part", F.pmod(F.xxhash64("class_id"), F.lit(n_parts)).cast("int")).withColumn("_block", every(n_blocks))

    def compare(block: pa.Table, part: pa.Table) -> pa.Table:
        part = part.sort_by("class_id")
        best, steps, score = _best_in_block(block, part, n, scale)
        found = np.flatnonzero(best >= 0)
        return pa.table({
            "name": block["name"].take(found), "class_id": part["class_id"].take(best[found]),
            "steps": steps[found], "score": score[found],
        })

    # Blocks are hashed to tasks; with spare tasks, few of them get more than one block.
    tasks = 4 * n_blocks * n_parts
    left, right = (t.repartition(tasks, "_block", "_part").groupBy("_block", "_part") for t in (left, right))
    found = left.cogroup(right).applyInArrow(compare, "name string, class_id string, steps bigint, score double")
    best = found.groupBy("name").agg(F.min(F.struct((-F.col("steps")).alias("steps"), "class_id", "score")).alias("_b"))
    return best.select("name", "_b.class_id", "_b.score")


def best_class_per_name(names: DataFrame, weights: DataFrame, n: int = 2) -> DataFrame:
    """(name, predicted_class_id, best_score) for distinct names: the class c
    with the greatest s(c) = sum over the name's grams of tfidf(c, gram), ties
    to the smallest class id. Candidates are the classes that weight at least
    one of the name's grams; names reaching none are absent."""
    classes = packed_by_class(weights).withColumns({"base": F.lit(0.0), "rate": F.lit(0.0)})
    best = best_classes(names, classes, n)
    return best.select("name", F.col("class_id").alias("predicted_class_id"), F.col("score").alias("best_score"))


def predict_classes(items: DataFrame, weights: DataFrame, n: int = 2) -> DataFrame:
    """For each item row: the best class for its name (see
    :func:`best_class_per_name`), that score, and the score in its own class
    (the ordinary item score)."""
    fixed, small = checked_small(weights)
    predicted = best_class_per_name(items, fixed, n)
    own = score_against(items, fixed, small, n).withColumnRenamed("score", "own_score")
    return own.join(predicted, "name", "left").select(
        *ITEM_COLUMNS, "predicted_class_id", "best_score", "own_score"
    )
