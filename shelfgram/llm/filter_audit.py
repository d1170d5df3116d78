"""How the quality filters of a corpus act together, in every order.

Documents are counted by the set of filters that they fail. From these few counts a walk
in Gray code finds what every subset of the filters keeps: it switches one filter at a
time and keeps, for each set of failures, how many of them are switched on. What a filter
removes at its step of an order is the difference of two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab and line breaks.
WORDS = r"[^\x20\x09-\x0D]+"
#: The filters, by the letters that orders are written in.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "under 80 % of the words differ",
    "C": "over 10 % of the characters are capitals A-Z",
    "D": "holds one of #$%&*|",
    "E": "a document with a smaller id has the same text",
}
#: What is counted: documents, and those labelled as good or as toxic.
COUNTS = ("documents", "good", "toxic")

_STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _mask(failures: list[Column]) -> Column:
    """A number whose bit i is set where the document fails filter i."""
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)]
    return sum(bits[1:], bits[0])


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by language and failed filters: part, mask and a column for each of COUNTS.

    `documents` has doc_id, text and lang; `labels` has doc_id, quality and toxic, and may
    lack documents. A null text is empty, a null language the part "". A document without
    an id has no smaller one before it.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    split = split.withColumn("words", F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)))
    counted = split.select(
        "doc_id", "part", "text", F.size("words").alias("words"), F.size(F.array_distinct("words")).alias("different")
    )
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    failures = [
        F.col("words") < 100,
        F.col("different") * F.lit(100).cast("long") < F.col("words") * F.lit(80).cast("long"),
        capitals * F.lit(100).cast("long") > F.length("text") * F.lit(10).cast("long"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    rows = counted.select("doc_id", "part", _mask(failures).alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")).checkpoint()
    # The first document of each text is found by its digest, but looked up by its id:
    # however many copies a text has, no task gets them all.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    mask = F.col("mask") + F.when(copy, 1 << len(failures)).otherwise(0)
    sums = F.count("*").alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:])
    return rows.groupBy("part", mask.alias("mask")).agg(*sums)


def survivors(cells: np.ndarray) -> np.ndarray:
    """What each subset of n filters keeps: row s sums the rows of `cells` (one for each set
    of failures, 2**n in all) that fail no filter of s."""
    failures = np.arange(len(cells))
    on = np.zeros(len(cells), int)  # the failures of each cell that are switched on
    kept, subset = cells.sum(axis=0), 0
    states = np.zeros_like(cells)
    states[0] = kept
    for step in range(1, len(cells)):
        switched = step & -step
        subset ^= switched
        fails = failures & switched > 0
        if subset & switched:
            kept = kept - cells[fails & (on == 0)].sum(axis=0)
            on[fails] += 1
        else:
            on[fails] -= 1
            kept = kept + cells[fails & (on == 0)].sum(axis=0)
        states[subset] = kept
    return states


def steps_of_orders(counts: DataFrame, filters: str = "".join(FILTERS)) -> DataFrame:
    """Each step of each order of the filters, for every part of `failure_counts`.

    kept and removed count documents after and at the step; redundant ones fail its filter
    but were removed before, unique_fails fail no other filter; good_lost and toxic_lost are
    labelled documents removed at the step. shapley is what the filter removes in all orders
    together.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}

    def steps(states: np.ndarray, cells: np.ndarray) -> Iterator[tuple]:
        failures = np.arange(len(cells))
        for order in permutations(filters):
            before = 0
            for step, name in enumerate(order, 1):
                after = before | bits[name]
                removed = states[before] - states[after]
                failed = cells[failures & bits[name] > 0, 0].sum()
                yield "".join(order), step, states[after][0], removed[0], failed - removed[0], cells[bits[name], 0], removed[1], removed[2]
                before = after

    def orders(counted: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((1 << len(filters), len(COUNTS)), np.int64)
        cells[counted["mask"]] = counted[list(COUNTS)]
        names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
        out = pd.DataFrame(steps(survivors(cells), cells), columns=names)
        own = [order[step - 1] for order, step in zip(out["filter_order"], out["step"])]
        out["shapley"] = out.groupby(own)["removed"].transform("sum")
        out.insert(0, "part", counted["part"].iloc[0])
        return out

    return counts.groupBy("part").applyInPandas(orders, _STEPS)


def document_filter_steps(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes at each step of each order, by language, for the
    `documents` table and its `labels`."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic")
    return steps_of_orders(failure_counts(documents, labels))
