"""Near-duplicate names by MinHash locality-sensitive hashing.

Each name becomes the set of its distinct n-grams. A MinHash signature of
``bands * rows`` values is computed per name with built-in hash functions, and
two names of the same class become candidates when all ``rows`` values of
some band agree. The chance of that is ``1 - (1 - J**rows)**bands`` for
Jaccard similarity J: with the default 10 bands of 5 rows it is above 0.9998
at J = 0.9 and about 0.03 at J = 0.3, so almost every similar pair is found
while dissimilar names rarely meet. Candidates are then checked with the
exact Jaccard similarity, so no returned pair is below the threshold.

Work is done once per distinct (class, name); item ids are attached only to
pairs that passed, so ids sharing one name never multiply the candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgram.functions.text import char_ngrams
from shelfgram.operators.components import connected_components
from shelfgram.sources.tables import checkpointed


def minhash_bands(names: DataFrame, n: int = 2, bands: int = 10, rows: int = 5) -> DataFrame:
    """(class_id, name, grams, band, bucket): the LSH buckets of each distinct
    (class, name) with at least one gram; ``grams`` is the sorted set of its
    distinct n-grams.

    The signature is ``bands * rows`` minimum hashes, each a plain
    ``min(xxhash64(gram, i))`` aggregate over the name's exploded grams, so it
    runs in generated code; the grouping matches the distinct names'
    partitioning and adds no shuffle.
    """
    k = bands * rows
    sets = names.select("class_id", "name").distinct()
    grams = sets.select("class_id", "name", F.explode(F.array_distinct(char_ngrams("name", n))).alias("gram"))
    signature = grams.groupBy("class_id", "name").agg(
        *[F.min(F.xxhash64("gram", F.lit(i))).alias(f"_h{i}") for i in range(k)]
    )
    band_keys = F.array(
        *[F.xxhash64(*[F.col(f"_h{j * rows + t}") for t in range(rows)]) for j in range(bands)]
    )
    return signature.select(
        "class_id",
        "name",
        F.array_sort(F.array_distinct(char_ngrams("name", n))).alias("grams"),
        F.posexplode(band_keys).alias("band", "bucket"),
    )


def jaccard(a, b):
    """Exact Jaccard similarity of two set-valued array columns."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_name_pairs(
    items: DataFrame, n: int = 2, threshold: float = 0.8, bands: int = 10, rows: int = 5
) -> DataFrame:
    """(class_id, name_a, name_b, jaccard) for distinct names of one class with
    exact Jaccard >= ``threshold`` (name_a < name_b), found through LSH buckets."""
    keyed = minhash_bands(items, n, bands, rows)
    a = keyed.select("class_id", "band", "bucket", F.col("name").alias("name_a"), F.col("grams").alias("grams_a"))
    b = keyed.select("class_id", "band", "bucket", F.col("name").alias("name_b"), F.col("grams").alias("grams_b"))
    candidates = (
        a.join(b, ["class_id", "band", "bucket"])
        .where(F.col("name_a") < F.col("name_b"))
        .select("class_id", "name_a", "name_b", "grams_a", "grams_b")
        .dropDuplicates(["class_id", "name_a", "name_b"])
    )
    scored = candidates.select("class_id", "name_a", "name_b", jaccard("grams_a", "grams_b").alias("jaccard"))
    return scored.where(F.col("jaccard") >= threshold)


def similar_name_links(
    items: DataFrame, n: int = 2, threshold: float = 0.8, bands: int = 20, rows: int = 4, near: int = 3
) -> DataFrame:
    """(class_id, name_a, name_b): links that hold similar names of a class together.

    Names of a bucket are not paired with each other: each is compared with the bucket's
    first name and with the ``near`` names before it in the order of the bucket, so links
    grow with the names. Similar names meet in many buckets, each with another first name.
    Every link has an exact Jaccard similarity of at least ``threshold``.
    """
    keyed = minhash_bands(items, n, bands, rows)
    bucket = Window.partitionBy("class_id", "band", "bucket").orderBy("name")
    other = F.struct("name", "grams")
    others = [F.first(other).over(bucket), *(F.lag(other, i).over(bucket) for i in range(1, near + 1))]
    keyed = keyed.withColumn("_others", F.array_distinct(F.array(*others)))
    pairs = keyed.select("class_id", "name", "grams", F.explode("_others").alias("_o"))
    similar = (F.col("_o.name") < F.col("name")) & (jaccard("grams", "_o.grams") >= threshold)
    return pairs.where(similar).select("class_id", F.col("_o.name").alias("name_a"), F.col("name").alias("name_b")).distinct()


def listing_groups(items: DataFrame, n: int = 2, threshold: float = 0.8) -> DataFrame:
    """(class_id, item_id, group_id, n_items): item ids of a class whose names are near
    duplicates, chained into groups of two ids or more and named by the smallest id.

    An id that shares its name with many others is linked to the first of them only.
    Names without n-grams link nothing.
    """
    ids = items.select("class_id", "name", "item_id").where(F.size(char_ngrams("name", n)) > 0).distinct()
    ids = checkpointed(ids)
    first = ids.groupBy("class_id", "name").agg(F.min("item_id").alias("_first"))
    same = ids.join(first, ["class_id", "name"]).select("class_id", F.col("item_id").alias("a"), F.col("_first").alias("b"))
    a = first.select("class_id", F.col("name").alias("name_a"), F.col("_first").alias("a"))
    b = first.select("class_id", F.col("name").alias("name_b"), F.col("_first").alias("b"))
    names = similar_name_links(ids, n, threshold).join(a, ["class_id", "name_a"]).join(b, ["class_id", "name_b"])
    groups = connected_components(same.unionByName(names.select("class_id", "a", "b")), ["class_id"])
    sizes = groups.groupBy("class_id", "component").agg(F.count("*").alias("n_items"))
    return groups.join(sizes, ["class_id", "component"]).select(
        "class_id", F.col("node").alias("item_id"), F.col("component").alias("group_id"), "n_items"
    )


def near_duplicate_items(
    items: DataFrame, n: int = 2, threshold: float = 0.8, bands: int = 10, rows: int = 5
) -> DataFrame:
    """(class_id, item_id_a, item_id_b, jaccard): pairs of different item ids of
    one class whose names are near duplicates (item_id_a < item_id_b; the
    greatest similarity when the ids have several names). Ids that share the
    very same name (with at least one gram) pair with similarity 1.0."""
    ids = items.select("class_id", "name", "item_id").distinct()
    pairs = similar_name_pairs(items, n, threshold, bands, rows)
    ida = ids.select("class_id", F.col("name").alias("name_a"), F.col("item_id").alias("_ia"))
    idb = ids.select("class_id", F.col("name").alias("name_b"), F.col("item_id").alias("_ib"))
    across = pairs.join(ida, ["class_id", "name_a"]).join(idb, ["class_id", "name_b"]).select(
        "class_id", "_ia", "_ib", "jaccard"
    )
    with_grams = ids.where(F.size(char_ngrams("name", n)) > 0)
    same_a = with_grams.select("class_id", "name", F.col("item_id").alias("_ia"))
    same_b = with_grams.select("class_id", "name", F.col("item_id").alias("_ib"))
    same = same_a.join(same_b, ["class_id", "name"]).where(F.col("_ia") < F.col("_ib")).select(
        "class_id", "_ia", "_ib", F.lit(1.0).alias("jaccard")
    )
    both = across.unionByName(same).where(F.col("_ia") != F.col("_ib"))
    ordered = both.select(
        "class_id",
        F.least("_ia", "_ib").alias("item_id_a"),
        F.greatest("_ia", "_ib").alias("item_id_b"),
        "jaccard",
    )
    return ordered.groupBy("class_id", "item_id_a", "item_id_b").agg(F.max("jaccard").alias("jaccard"))
