"""Scoring names against fitted weights."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgram import ITEM_COLUMNS
from shelfgram.functions.text import char_ngrams
from shelfgram.operators.name_grams import grams_of, places
from shelfgram.operators.weights import packed_by_class

# Items that are scored against one copy of their class's weights; larger classes are split.
ITEMS_PER_PART = 100_000


def item_grams(
    items: DataFrame, n: int = 2, key: Sequence[str] = ITEM_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """(by..., key..., class_id, gram): one row per gram occurrence of each item's
    name, and one row with a null gram for a name with none, so the item is
    not lost. Only ``key`` is carried, not the name itself unless it is part
    of the key."""
    cols = [*by, *key] + ([] if "class_id" in key else ["class_id"])
    return items.select(*cols, F.explode_outer(char_ngrams("name", n)).alias("gram"))


def lookup_weights(grams: DataFrame, weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left join each (class_id, gram) to its weight in that class; a miss is 0.0."""
    joined = grams.join(weights.select(*by, "class_id", "gram", "tfidf"), [*by, "class_id", "gram"], "left")
    return joined.withColumn("tfidf", F.coalesce(F.col("tfidf"), F.lit(0.0)))


def score_items(
    items: DataFrame,
    weights: DataFrame,
    n: int = 2,
    by: Sequence[str] = (),
    key: Sequence[str] = ITEM_COLUMNS,
    collapse_repeats: bool = False,
) -> DataFrame:
    """(by..., key..., score): the sum of the item's own-class weights over its
    name's grams, repeats counted again, no length normalisation; a name with
    no grams scores 0.0.

    ``key`` identifies a row; it defaults to the four item columns (an id with
    two names or classes is scored twice). Long texts should pass a short
    unique key such as a document id, so the text is not copied into every
    gram row of the shuffle, and ``collapse_repeats=True``: the repeats of a
    gram within one text are then counted map-side before the weight lookup,
    which ships one row per distinct (text, gram) instead of one per
    occurrence, at the price of one more (much smaller) shuffle.
    """
    grams = item_grams(items, n, key, by)
    group = [*by, *key] + ([] if "class_id" in key else ["class_id"])
    if collapse_repeats:
        grams = grams.groupBy(*group, "gram").agg(F.count(F.lit(1)).alias("_n"))
        scored = lookup_weights(grams, weights, by)
        return scored.groupBy(*group).agg(F.sum(F.col("_n") * F.col("tfidf")).alias("score"))
    scored = lookup_weights(grams, weights, by)
    return scored.groupBy(*group).agg(F.sum("tfidf").alias("score"))


def score_items_by_class(
    items: DataFrame, weights: DataFrame, n: int = 2, by: Sequence[str] = (), key: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """The scores of :func:`score_items` for different item rows, with weights too large to
    broadcast. Items meet the whole vocabulary of their class in one task, so each item is
    sent once, and not a row for each of its grams. Large classes are split into parts that
    get a copy of the vocabulary each."""
    group = [*by, "class_id"]
    columns = [*by, *key]
    rows = items.select(*columns)
    parts = rows.groupBy(*group).agg(F.ceil(F.count("*") / ITEMS_PER_PART).cast("int").alias("_parts"))
    large = parts.where("_parts > 1")
    split = rows.join(large, group, "left").withColumn(
        "_part", F.pmod(F.xxhash64("item_id", "name"), F.coalesce("_parts", F.lit(1))).cast("int")
    )
    copies = packed_by_class(weights, by).join(large, group, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    )

    def score(part: pa.Table, known: pa.Table) -> pa.Table:
        totals = np.zeros(part.num_rows)
        if part.num_rows and known.num_rows:
            grams, owners = grams_of(part["name"], n)
            found = places(grams, known["grams"].combine_chunks().flatten())
            values = np.append(known["weights"].combine_chunks().flatten().to_numpy(), 0.0)
            totals = np.bincount(owners, values[found], part.num_rows)
        return part.select(columns).append_column("score", pa.array(totals, pa.float64()))

    schema = rows.schema.add("score", "double")
    both = split.drop("_parts").groupBy(*group, "_part").cogroup(copies.drop("_parts").groupBy(*group, "_part"))
    return both.applyInArrow(score, schema)


def score_against(
    items: DataFrame, weights: DataFrame, small: bool, n: int = 2, by: Sequence[str] = (), key: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """(by..., key..., score) of different item rows, by the way that suits the size of the
    weights: ``small`` ones are broadcast. The key holds the item columns."""
    return (score_items if small else score_items_by_class)(items, weights, n, by, key)


def run_date_literal(run_date: str | _dt.date | None) -> Column:
    """The run date as a date literal, today when not given."""
    if run_date is None:
        return F.current_date()
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    return F.lit(run_date)


def stamp_run_date(df: DataFrame, run_date: str | _dt.date | None = None) -> DataFrame:
    """Put one ``run_date`` (a date, the same on every row) in front of ``df``."""
    return df.select(run_date_literal(run_date).alias("run_date"), *df.columns)
