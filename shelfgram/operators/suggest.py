"""Suggesting a class for a name, by how likely each class is to hold it.

A class is as likely as its share of the items, times the chance of each of the name's
n-grams in it. Counts are smoothed, so that an n-gram unknown to a class makes it less
likely but not impossible. The logarithm of the chance splits into a part for each n-gram
that the class has, and one that only needs the class's total and the name's length: names
are joined to the classes that share an n-gram with them, and to no others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram.functions.text import gram_total
from shelfgram.operators import weights
from shelfgram.operators.classify import best_classes
from shelfgram.operators.weights import packed_by_class
from shelfgram.sources.tables import checkpointed

#: Added to the count of every n-gram in every class.
SMOOTHING = 0.1


@dataclass(frozen=True)
class NameClasses:
    """What is known of each class: (class_id, prior, unknown), the logarithms of its share
    of the items and of the chance of an n-gram it lacks; and of its n-grams: (class_id,
    gram, gain), how much more likely one is than an unknown one."""

    classes: DataFrame
    grams: DataFrame


def fit_name_classes(items: DataFrame, n: int = 2, smoothing: float = SMOOTHING) -> NameClasses:
    """Classes as their items' names (name, class_id) show them."""
    counts = checkpointed(weights.class_gram_counts(items, n))
    vocabulary = counts.agg(F.count_distinct("gram")).first()[0]
    n_items = items.count()
    totals = items.groupBy("class_id").agg(F.count("*").alias("n")).join(weights.class_totals(counts), "class_id", "left")
    unknown = F.lit(smoothing) / (F.coalesce("total", F.lit(0)) + smoothing * max(vocabulary, 1))
    classes = totals.select("class_id", F.log(F.col("n") / n_items).alias("prior"), F.log(unknown).alias("unknown"))
    return NameClasses(checkpointed(classes), counts.select("class_id", "gram", F.log1p(F.col("cnt") / smoothing).alias("gain")))


def likeliest_class(names: DataFrame, known: NameClasses, n: int = 2) -> DataFrame:
    """(name, suggested_class_id) for each different name of at least n characters; ties go
    to the smallest class id. Names without a known n-gram get the most common class."""
    names = checkpointed(names.select("name").where(gram_total("name", n) > 0).distinct())
    learned = packed_by_class(known.grams, value="gain").join(known.classes, "class_id")
    best = best_classes(names, learned.withColumnsRenamed({"prior": "base", "unknown": "rate"}), n)
    usual = known.classes.agg(F.min(F.struct((-F.col("prior")).alias("p"), "class_id")).alias("_usual"))
    return names.join(best, "name", "left").crossJoin(F.broadcast(usual)).select(
        "name", F.coalesce("class_id", "_usual.class_id").alias("suggested_class_id")
    )
