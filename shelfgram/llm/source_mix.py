"""Mixing the sources of a corpus to target weights, in Spark's own functions.

Targets are words for each source. The mix is dealt out in blocks of equal size by
Sainte-Laguë's method: each next block goes to the source with the highest quotient
target / (2 * blocks so far + 1). A shard takes the next stretch of that order, so every
shard, and every number of first shards, holds the sources in their proportions to within
about a block.

Only the quotients near a shard's end decide anything, about two for each source; all
others are won or lost for certain. A seed puts the documents of a source in a row, and
the source's blocks are taken from there, from the front again after the last one. So all
but the documents at the ends of a stretch are taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab and line breaks.
WORDS = r"[^\x20\x09-\x0D]+"
#: Blocks that make up the whole mix.
BLOCKS = 1_000_000
#: Shards that the mix is dealt into.
SHARDS = 64
#: How often the mix may take a document.
MOST_REPEATS = 3
SEED = 17


def _source() -> Column:
    """A source as a text that is never null; the null source comes last."""
    return F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))


def _in_seeded_order(documents: DataFrame, seed: int, buckets: int) -> DataFrame:
    """What the mix needs of each document: `_source`, `size` in words, and its place in the
    source's row, by `_bucket` and then `_order`, both from the seed."""
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    return documents.select(
        "doc_id",
        "source",
        _source().alias("_source"),
        size.alias("size"),
        order.alias("_order"),
        F.pmod(order, F.lit(buckets)).alias("_bucket"),
    )


def targets(sources: DataFrame, budget: int, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds `target`, the words that a mix of `budget` words takes from each of the
    `sources` (_source, source_size, weight).

    Sources share the budget by weight, but none gives more than `most_repeats` times its
    size; what is over is shared again by weight among the others.
    """
    # In the order of size for weight, a source is at its limit if its share of what those
    # before it leave is.
    ranked = Window.orderBy(F.col("_most") / F.col("weight"), "_source")
    earlier = ranked.rowsBetween(Window.unboundedPreceding, -1)
    shares = sources.withColumns({"_most": F.col("source_size") * float(most_repeats), "weight": F.col("weight").cast("double")})
    taking = shares.where("weight > 0")
    everything = Window.partitionBy()
    taking = taking.withColumns(
        {
            "_left": budget - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0)),
            "_weights": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)),
        }
    )
    taking = taking.withColumn("_full", F.col("_most") * F.col("_weights") <= F.col("weight") * F.col("_left"))
    level = F.max(F.when(~F.col("_full"), F.col("_left") / F.col("_weights"))).over(everything)
    taking = taking.withColumn("target", F.when(F.col("_full"), F.col("_most")).otherwise(F.col("weight") * level))
    rest = shares.where("weight IS NULL OR weight <= 0").withColumn("target", F.lit(0.0))
    columns = [*sources.columns, "target"]
    return taking.select(columns).unionByName(rest.select(columns))


def block_quotas(shares: DataFrame, blocks: int, shards: int = SHARDS) -> DataFrame:
    """The blocks (_source, shard, quota) that each source has in the first shards, up to
    and with `shard`, when `blocks` are dealt by highest quotients to `shares` (_source,
    target). Equal quotients go to the smaller source first."""
    some = shares.where("target > 0").select("_source", "target")
    count, total = some.agg(F.count("*"), F.sum("target")).first()
    share = F.col("target") / F.lit(float(total or 1))
    ends = some.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    end = F.floor((F.col("shard") + 1) * F.lit(blocks) / F.lit(shards))
    # With `count` sources, the quotient that ends a stretch differs from the even one by
    # half a block of each at most. One more block on both sides allows for rounding.
    sure = F.greatest(F.ceil(share * (end - count / 2) - 0.5) - 1, F.lit(0)).cast("long")
    last = F.greatest(F.ceil(share * (end + count / 2) - 0.5) + 1, sure).cast("long")
    ends = ends.select("_source", "shard", "target", end.alias("_end"), sure.alias("_sure"), last.alias("_last"))
    open_ = ends.withColumn("_block", F.explode(F.sequence("_sure", "_last")))
    by_quotient = Window.partitionBy("shard").orderBy(F.desc(F.col("target") / (F.col("_block") * 2 + 1)), "_source", "_block")
    open_ = open_.withColumn("_rank", F.row_number().over(by_quotient))
    left = ends.groupBy("shard").agg((F.first("_end") - F.sum("_sure")).alias("_open"))
    won = F.count(F.when(F.col("_rank") <= F.col("_open"), 1))
    return open_.join(left, "shard").groupBy("_source", "shard").agg((F.first("_sure") + won).alias("quota"))


def mixed(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    most_repeats: int = MOST_REPEATS,
    blocks: int = BLOCKS,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """What a mix takes of each of the `documents` (doc_id, source, text).

    `weights` (source, weight) has a row for each source; sources without a positive
    weight give nothing. The mix has `budget` words, as many as all documents if None.

    Returns doc_id, source, size (words), source_size, target (words of the source that the
    mix should take), taken (words of the document that it takes, repeats counted) and
    pieces, a list of (shard, start, length) in words. The same documents and seed give the
    same mix. A null text has no words; a null source is a source like others. Rows that
    repeat an id are documents of their own.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _in_seeded_order(documents, seed, buckets).checkpoint()
    # A large source is summed, and later read, by buckets.
    sizes = rows.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words")).checkpoint()
    sources = sizes.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    total = sizes.agg(F.sum("_words")).first()[0] or 0
    budget = total if budget is None else budget
    block = max(1, -(-budget // blocks))
    given = weights.select(_source().alias("_source"), "weight").groupBy("_source").agg(F.max("weight").alias("weight"))
    shares = targets(sources.join(given, "_source", "left"), budget, most_repeats).checkpoint()

    most = F.col("source_size") * most_repeats
    quotas = block_quotas(shares, round(budget / block), shards).join(shares, "_source")
    quotas = quotas.groupBy("_source").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("shard", F.least(F.col("quota") * block, most).alias("end")))), lambda q: q["end"]).alias("_ends")
    )
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    starts = starts.join(shares, "_source").join(quotas, "_source", "left").drop("_words", "weight")

    own = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id", "size")
    earlier = F.coalesce(F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.withColumn("_earlier", earlier).join(starts, ["_source", "_bucket"])
    placed = placed.withColumn("_at", F.col("_before") + F.col("_earlier"))

    ends = F.coalesce("_ends", F.array().cast("array<bigint>"))
    rounds = F.sequence(F.lit(0), F.lit(most_repeats - 1))

    def of_round(number: Column) -> Column:
        first = F.col("_at") + number * F.col("source_size")

        def of_shard(end: Column, shard: Column) -> Column:
            begin = F.greatest(F.coalesce(F.get(ends, shard - 1), F.lit(0)), first)
            length = F.least(end, first + F.col("size")) - begin
            return F.struct(shard.alias("shard"), (begin - first).alias("start"), length.alias("length"))

        return F.filter(F.transform(ends, of_shard), lambda piece: piece["length"] > 0)

    # Words that the source gives after this document first comes up; each round, they take
    # a document's words once more.
    after = F.greatest(F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) - F.col("_at"), F.lit(0))
    taken = sum(F.least(F.greatest(after - r * F.col("source_size"), F.lit(0)), F.col("size")) for r in range(most_repeats))
    pieces = F.flatten(F.transform(rounds, of_round))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), pieces.alias("pieces"))


def cut_pieces(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts (shard, doc_id, text) of a mix, one for each piece. Whole documents keep
    their text as it is; the words of others are joined by single spaces. Needs unique ids."""
    pieces = mix.select("doc_id", "size", F.explode("pieces").alias("piece"))
    words = F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("piece.start") + 1).cast("int"), F.col("piece.length").cast("int")), " ")
    text = F.when(F.col("piece.length") == F.col("size"), F.col("text")).otherwise(part)
    return pieces.join(documents.select("doc_id", "text"), "doc_id").select("piece.shard", "doc_id", text.alias("text"))


def rotating_weights(documents: DataFrame) -> DataFrame:
    """The weights 1, 2, 3, 1, ... for the sources in the order of their names, null last."""
    names = documents.select("source").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return names.select("source", ((rank - 1) % 3 + 1).alias("weight"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of the `documents` table a mix of the table's size
    takes, with sources weighing 1, 2, 3 in turn."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mixed(documents, rotating_weights(documents)).select("doc_id", "size", "source_size", "target", "taken", "source")
