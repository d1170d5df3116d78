"""Connected components of links between rows, as joins and minima.

Each round sends every node to the smallest node it is linked to: first the larger
neighbours of a node, then the smaller ones. The links turn into stars around the smallest
node of each component in a number of rounds that grows with the logarithm of its size.
The minima are aggregated before the shuffle, and every round is checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram.sources.tables import checkpointed


def _to_smallest(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Links (by..., node, other) with `other` replaced by the node's smallest neighbour,
    itself included; the other neighbours are linked to that one too."""
    least = links.groupBy(*by, "node").agg(F.least(F.min("other"), F.col("node")).alias("_least"))
    moved = links.join(least, [*by, "node"]).select(*by, F.col("other").alias("node"), F.col("_least").alias("other"))
    return moved.unionByName(least.withColumnRenamed("_least", "other")).where("node != other").distinct()


def connected_components(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., node, component): the smallest node that each linked node reaches.

    ``links`` has by..., a and b; nodes of different ``by`` groups are different. Links of a
    node to itself and nulls link nothing.
    """
    stars = checkpointed(
        links.where("a != b").select(*by, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    while True:
        both = stars.unionByName(stars.select(*by, F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy(*by, "node").agg(F.least(F.min("other"), F.col("node")).alias("_least"))
        larger = both.where("other > node").join(least, [*by, "node"])
        larger = larger.select(*by, F.col("other").alias("node"), F.col("_least").alias("other")).distinct()
        after = checkpointed(_to_smallest(larger, by))
        if after.exceptAll(stars).isEmpty() and stars.exceptAll(after).isEmpty():
            break
        stars = after
    centres = stars.select(*by, F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return stars.withColumnRenamed("other", "component").unionByName(centres)
