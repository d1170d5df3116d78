"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is its smallest id.

    Each round gives an id the smallest label among its neighbours and then that
    label's own label, which halves the length of chains. Rounds end when no label
    changes; each one is checkpointed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    labels = labels.withColumn("component", F.least("id", "component")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
        near = near.agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("near"))
        roots = labels.select(F.col("id").alias("near"), F.col("component").alias("root"))
        moved = lower.join(roots, "near").select("id", F.col("component").alias("old"), F.col("root").alias("component"))
        moved = moved.checkpoint()
        changed = moved.where("component < old").limit(1).count()
        labels = moved.select("id", "component")
        if not changed:
            return labels
