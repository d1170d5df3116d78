"""Phrases of any length that recur in the names of a class.

Phrases grow from short to long. A phrase can only be frequent where the phrase it starts
with is, so each round reads on from the places at which the last one ended in a frequent
phrase, and about doubles the length. Names without such a place are left behind.

Ids are counted before names are cut into phrases: ids that share one name count as a number
beside it. Only an id with several names in a class keeps its rows apart, as a phrase in two
of its names counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram.functions.text import code_points
from shelfgram.operators.joins import checked_small
from shelfgram.sources.tables import checkpointed

#: Most lengths that one round tries, so that long repeated names don't give all at once.
LENGTHS_PER_ROUND = 32


def name_holders(items: DataFrame) -> DataFrame:
    """(class_id, name, item_id, n_ids): the ids behind each name of a class, a null class
    included. Ids with one name are counted together, with a null item_id; others have a row
    for each name."""
    ids = items.where("item_id IS NOT NULL").select("class_id", "item_id", "name").distinct()
    ids = checkpointed(ids)
    differ = F.min("name") != F.max("name")
    apart = ids.groupBy("class_id", "item_id").agg(differ.alias("_several"), F.min("name").alias("name"))
    single = apart.where("NOT _several").groupBy("class_id", "name").agg(F.count("*").alias("n_ids"))
    single = single.select("class_id", "name", F.lit(None).cast("string").alias("item_id"), "n_ids")
    several = apart.where("_several").select(F.col("class_id").alias("_class"), F.col("item_id").alias("_id"))
    named = ids.join(several, F.col("class_id").eqNullSafe(F.col("_class")) & (F.col("item_id") == F.col("_id")), "left_semi")
    return single.unionByName(named.withColumn("n_ids", F.lit(1).cast("bigint")))


def _phrases(first: int, last: int):
    """The different phrases of first to last characters at the places `starts` of a name."""
    ends = f"sequence({first}, least({last}, char_length(name) - s + 1))"
    return F.expr(f"array_distinct(flatten(transform(starts, s -> transform({ends}, l -> substring(name, s, l)))))")


def _starts_with_room(length: int):
    return F.expr(f"filter(starts, s -> s + {length} - 1 <= char_length(name))")


def frequent_phrases(items: DataFrame, min_items: int = 5, min_percent: int = 1) -> DataFrame:
    """(class_id, phrase, n_items, n_items_all): each phrase of two characters or more that at
    least ``min_items`` ids of a class have in a name, and ``min_percent`` of its ids, with the
    number of ids that have it in any class."""
    items = checkpointed(items.where("class_id IS NOT NULL AND name IS NOT NULL").select("class_id", "item_id", "name").distinct())
    sizes = items.groupBy("class_id").agg(F.count_distinct("item_id").alias("_ids"))
    sizes, _ = checked_small(sizes)
    everywhere = items.withColumn("class_id", F.lit(None).cast("string"))
    holders = name_holders(items).unionByName(name_holders(everywhere))
    places = holders.withColumn("starts", F.expr("sequence(1, greatest(char_length(name), 1))"))
    first, last, found = 2, 3, None
    while True:
        places = checkpointed(places.withColumn("starts", _starts_with_room(first)).where("size(starts) > 0"))
        if places.isEmpty():
            break
        held = places.select("class_id", "item_id", "n_ids", F.explode(_phrases(first, last)).alias("phrase"))
        once = F.when(F.col("item_id").isNull(), F.sum("n_ids")).otherwise(1)
        held = held.groupBy("class_id", "phrase", "item_id").agg(once.alias("n"))
        counts = checkpointed(held.groupBy("class_id", "phrase").agg(F.sum("n").alias("n_items")))
        enough = (F.col("n_items") >= min_items) & (100 * F.col("n_items") >= min_percent * F.col("_ids"))
        frequent = counts.join(sizes, "class_id").where(enough).select("class_id", "phrase", "n_items")
        total = counts.where("class_id IS NULL").select("phrase", F.col("n_items").alias("n_items_all"))
        frequent = checkpointed(frequent.join(total, "phrase").select("class_id", "phrase", "n_items", "n_items_all"))
        found = frequent if found is None else found.unionByName(frequent)
        places = _places_of(places, frequent.where(code_points("phrase") == last), last)
        first, last = last + 1, last + min(last + 1, LENGTHS_PER_ROUND)
    if found is None:
        return items.select("class_id", F.col("name").alias("phrase"), F.lit(0).cast("bigint").alias("n_items"), F.lit(0).cast("bigint").alias("n_items_all")).limit(0)
    return found


def _places_of(places: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """The places at which one of the phrases, all of one length, starts. Names counted over
    all classes go on where the phrase is frequent in any class."""
    anywhere = phrases.select(F.lit(None).cast("string").alias("_class"), F.col("phrase").alias("_phrase")).distinct()
    known, _ = checked_small(phrases.select(F.col("class_id").alias("_class"), F.col("phrase").alias("_phrase")).unionByName(anywhere))
    each = places.withColumn("starts", _starts_with_room(length)).withColumn("_start", F.explode("starts"))
    each = each.withColumn("_at", F.expr(f"substring(name, _start, {length})"))
    kept = each.join(known, F.col("class_id").eqNullSafe(F.col("_class")) & (F.col("_at") == F.col("_phrase")), "left_semi")
    return kept.groupBy("class_id", "name", "item_id", "n_ids").agg(F.collect_list("_start").alias("starts"))


def complete_phrases(phrases: DataFrame) -> DataFrame:
    """The phrases that no longer phrase of the class contains with the same n_items.

    A phrase never has more ids than one it contains, so it's enough to look at those one
    character longer."""
    shorter = F.array(F.expr("substring(phrase, 2)"), F.expr("substring(phrase, 1, char_length(phrase) - 1)"))
    within = phrases.select("class_id", F.explode(shorter).alias("phrase"), "n_items")
    return phrases.join(within, ["class_id", "phrase", "n_items"], "left_anti")
