"""Near-duplicate documents: an exact Jaccard join of their word shingles.

A document's shingles are ordered from rare to frequent. Two documents that are
similar enough share a shingle early in that order, so only the first ones (the
prefix) need an index. Shingles found in one document alone match nothing, and
a document where they fill the prefix has no partner.

Rare shingles are indexed singly. Frequent ones would bring together too many
documents, so they are dealt into classes, the prefix is made longer by one
shingle for each class, and pairs of frequent shingles of a class are indexed:
similar documents then share a pair in some class.

Documents that meet in the index are verified with their whole sets. They are
first compared with one centre for each index entry. Two that stay in different
components can be similar only if they share shingles that the centre lacks, or
if one is smaller than it; only such pairs are compared, so that large groups of
copies cost little more than their size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram.llm.components import connected_components
from shelfgram.llm.keys import SCHEMA, buffered, grouped, packed, part_of, passed_on, unpacked
from shelfgram.llm.texts import FOLDED_BYTE_CODES, Block, blocks, documents, id_texts, mix, part_count

#: Words in a shingle.
SHINGLE = 5
#: Least similarity of a link, in hundredths.
SIMILARITY = 80
#: A shingle of more documents than this is frequent.
FREQUENT = 1000
#: Documents that tell which shingles are very common, the least share of them that
#: hold such a one, and most of these shingles.
COMMON_SAMPLE, COMMON_SHARE, COMMON_MOST = 10_000, 0.01, 1 << 16
#: Classes of frequent shingles, and how many more shingles a prefix then has.
CLASSES = 8

#: Added to the numbers of frequent shingles, so that they come last.
_LAST = 1 << 48
_WEIGHTS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Document index and hash of each distinct shingle. A document with fewer than
    SHINGLE words has all of them as its one shingle."""
    words, edges = block.word_hashes(FOLDED_BYTE_CODES), block.words[2]
    doc = np.repeat(np.arange(len(block.ids)), np.diff(edges))
    length = np.minimum(edges[doc + 1] - np.arange(len(words)), SHINGLE)
    starts = np.flatnonzero((length == SHINGLE) | (np.arange(len(words)) == edges[doc]))
    length, doc = length[starts], doc[starts]
    words = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    hashes = length.astype(np.uint64)
    for k in range(SHINGLE):
        hashes += np.where(length > k, words[starts + k], np.uint64(0)) * _WEIGHTS[k]
    hashes = mix(hashes)
    order = np.argsort(hashes)
    order = order[np.argsort(doc[order].astype(np.uint32), kind="stable")]
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]


def _apart(docs: np.ndarray, parts: int) -> np.ndarray:
    return part_of(mix(docs.astype(np.uint64)), parts)


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Hashes of very common shingles, the most common last, from a sample of documents."""
    every = max(1, texts.count() // COMMON_SAMPLE)
    sample = id_texts(texts).where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(shingles(block)[1].view(np.int64))], ["shingle"])

    least = max(FREQUENT / every, COMMON_SHARE * sample.count())
    held = sample.mapInArrow(hashed, "shingle long").groupBy("shingle").count().where(F.col("count") > least)
    most = held.orderBy(F.desc("count"), "shingle").limit(COMMON_MOST).collect()
    return np.array([r["shingle"] for r in reversed(most)], np.int64).view(np.uint64)


def shared_shingles(texts: DataFrame) -> DataFrame:
    """For each document its number of shingles, and the numbers of those that other
    documents have too, rare ones first. Equal shingles have equal numbers.

    The holders of a shingle meet in one part to number it. Very common shingles have
    their numbers beforehand, so that no part receives a large share of all documents.
    """
    parts = part_count(texts)
    common = common_shingles(texts)
    by_hash = np.argsort(common)
    ranked = common[by_hash]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes: list[tuple[np.ndarray, np.ndarray]] = []

        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for block in blocks(batches):
                doc, hashes = shingles(block)
                sizes.append((block.ids, np.bincount(doc, minlength=len(block.ids)).astype(np.uint64)))
                yield block.ids[doc], hashes

        for docs, hashes in buffered(found()):
            if len(common):
                place = np.minimum(np.searchsorted(ranked, hashes), len(ranked) - 1)
                numbered = ranked[place] == hashes
                own = docs[numbered]
                yield packed(_apart(own, parts), own, (2 * _LAST + by_hash[place[numbered]]).astype(np.uint64), kind=2)
                docs, hashes = docs[~numbered], hashes[~numbered]
            yield packed(part_of(hashes, parts), docs, hashes, width=6)
            ids, counts = (np.concatenate(x) for x in zip(*sizes))
            sizes.clear()
            yield packed(_apart(ids, parts), ids, counts, kind=1)

    def number(key: tuple, table: pa.Table) -> pa.Table:
        docs, hashes = unpacked(table, width=6)
        order, first = grouped(hashes)[:2]
        held = np.diff(first, append=len(hashes))
        del hashes  # a part's arrays are large
        rank = np.empty(len(first), np.int64)
        rank[np.argsort(held, kind="stable")] = np.arange(len(first))
        numbers = rank * parts + key[0].as_py() + np.where(held > FREQUENT, _LAST, 0)
        own = np.empty(len(docs), np.int64)
        own[order] = np.repeat(np.where(held > 1, numbers, -1), held)
        del order, first, held, rank, numbers
        shared = own >= 0
        docs, own = docs[shared], own[shared]
        found = pa.Table.from_batches([packed(_apart(docs, parts), docs, own.view(np.uint64))])
        return pa.concat_tables([found, passed_on(table, 1, 1), passed_on(table, 2, 0)])

    def gather(table: pa.Table) -> pa.Table:
        ids, sizes = unpacked(table, kind=1)
        docs, numbers = unpacked(table)
        order = np.argsort(numbers)
        docs, numbers = docs[order], numbers[order]
        order = np.argsort(docs, kind="stable")
        docs, numbers = docs[order], numbers[order].view(np.int64)
        order = np.argsort(ids, kind="stable")
        ids, sizes = ids[order], sizes[order].view(np.int64)
        low, high = np.searchsorted(docs, ids), np.searchsorted(docs, ids, "right")
        possible = 100 * (high - low) >= SIMILARITY * np.maximum(sizes, 1)
        lists = [numbers[a:b] if ok else None for a, b, ok in zip(low, high, possible)]
        return pa.table({"doc_id": ids, "size": sizes, "shared": pa.array(lists, pa.list_(pa.int64()))})

    return (
        id_texts(texts)
        .mapInArrow(send, SCHEMA)
        .groupBy("part")
        .applyInArrow(number, SCHEMA)
        .groupBy("part")
        .applyInArrow(gather, "doc_id long, size long, shared array<long>")
    )


def _least(size: np.ndarray | int) -> int:
    return -(-SIMILARITY * size // 100)


def index_entries(size: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of a document with `size` shingles, some of them shared; and how
    many shingles it can have in common with a document that it first meets there."""
    own = size - len(shared)  # shingles of no other document come first
    prefix = size - _least(size) + 1
    left = len(shared) - np.arange(len(shared))
    singles = shared[: max(0, prefix - own)]
    if not len(singles) or singles[-1] < _LAST:
        return singles, left[: len(singles)]
    longer = np.arange(min(len(shared), max(0, prefix + CLASSES - own)))
    frequent = longer[shared[longer] >= _LAST]
    numbers = shared[frequent].astype(np.uint64)
    of = mix(numbers) % np.uint64(CLASSES)
    alone = len(singles) if _least(size) <= CLASSES else int((singles < _LAST).sum())
    entries, lefts = [singles[:alone]], [left[:alone]]
    for k in range(CLASSES):
        some = np.flatnonzero(of == k)
        i, j = np.triu_indices(len(some), 1)
        entries.append((mix(numbers[some[i]]) + numbers[some[j]]).view(np.int64) | np.int64(-1 << 63))
        # One shingle of each other class at most may have been in common before.
        lefts.append(np.minimum(left[frequent[some[i]]] + CLASSES - 1, len(shared)))
    return np.concatenate(entries), np.concatenate(lefts)


def _entries(sets: DataFrame) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            found = [index_entries(n, s.values.to_numpy()) for n, s in zip(sizes, batch.column("shared"))]
            entries, left = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ([], [])))
            counts = [len(f[0]) for f in found]
            columns = [np.repeat(batch.column(c).to_numpy(), counts) for c in ("doc_id", "size", "held")]
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, (entries, left, *columns))), ["entry", "left", "doc_id", "size", "held"]
            )

    return sets.mapInArrow(index, "entry long, left long, doc_id long, size long, held long")


def _similar(common: Column, size: Column, other: Column) -> Column:
    return 100 * common >= SIMILARITY * (size + other - common)


def _can_be_similar(x: str, y: str) -> Column:
    """Whether two documents that first meet in an entry could be similar. Those that
    could not have met before, in an entry where they pass."""
    return _similar(F.least(f"{x}.left", f"{y}.left"), F.col(f"{x}.size"), F.col(f"{y}.size"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("shared").alias("shared_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("shared").alias("shared_b"))
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    joined = pairs.join(a, "a").join(b, "b")
    return joined.where(_similar(common, F.col("size_a"), F.col("size_b"))).select("a", "b")


def compared_with_centres(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For members (centre, doc_id, component) of the entries of a centre: how many shingles
    they have in common with it, whether they are similar to it, and their other shingles."""
    middle = sets.select(F.col("doc_id").alias("centre"), F.col("size").alias("centre_size"), F.col("shared").alias("middle"))
    both = members.join(sets.select("doc_id", "size", "held", "shared"), "doc_id").join(middle, "centre")
    both = both.withColumn("rest", F.array_except("shared", "middle")).withColumn("common", F.col("held") - F.size("rest"))
    near = _similar(F.col("common"), F.col("size"), F.col("centre_size")).alias("near")
    return both.select("centre", "centre_size", "doc_id", "component", "size", "common", "rest", near)


def still_possible(compared: DataFrame) -> DataFrame:
    """Pairs (a, b) of a centre's members that could be similar and are not linked yet.

    Two documents can have no more of the centre in common than each has of it. Where
    that is too little, they also share a shingle that the centre lacks; these are rare
    even among many near copies, and bring the pair together. Where it is enough and one
    of the two is not similar to the centre, the other is smaller than the centre.
    """
    few = F.least("x.common", "y.common")
    sizes = F.col("x.size"), F.col("y.size")
    open_ = (F.col("x.component") != F.col("y.component")) & ~(F.col("x.near") & F.col("y.near"))

    counts = compared.withColumn("others", F.size("rest"))
    rest = counts.select("centre", "doc_id", "component", "size", "common", "near", "others", F.explode("rest").alias("shingle"))
    by_shingle = rest.alias("x").join(rest.alias("y"), ["centre", "shingle"]).where(
        open_ & (F.col("x.doc_id") < F.col("y.doc_id")) & _similar(few + F.least("x.others", "y.others"), *sizes)
    )
    # Similar documents differ by a quarter in size at most, so they lie in the same band of
    # sizes or in neighbouring ones; and each has most of its shingles from the centre.
    band = F.floor(F.log("size") / math.log(1.3))
    counts = counts.drop("rest").where(100 * F.col("common") >= SIMILARITY * F.col("size"))
    smaller = counts.where("size < centre_size").withColumn("band", band)
    other = counts.where("NOT near").withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    by_size = other.alias("x").join(smaller.alias("y"), ["centre", "band"]).where(open_ & _similar(few, *sizes))

    low, high = F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
    return by_shingle.select(low, high).union(by_size.select(low, high)).distinct()


def near_duplicates(texts: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each document (doc_id, text).

    Documents link when the shingles they share are SIMILARITY hundredths of all
    they have or more; component_id is the smallest id that links lead to, its own
    without any. Null and empty texts have no shingle and no link. Rows that repeat
    an id count as one document with all their shingles' rows in the result.
    """
    found = shared_shingles(texts).checkpoint()
    sets = found.where("shared IS NOT NULL AND size > 0").withColumn("held", F.size("shared").cast("long"))
    # Equal sets hold no shingle of their own; the smallest id stands for all of them.
    equal = sets.where("held = size").select(
        "doc_id", "size", F.xxhash64("shared").alias("one"), F.hash("shared").alias("two")
    )
    key = ["size", "one", "two"]
    copies = equal.join(equal.groupBy(key).agg(F.min("doc_id").alias("first")), key)
    copies = copies.where("first < doc_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).checkpoint()
    sets = sets.join(copies, sets["doc_id"] == copies["a"], "left_anti")

    entries = _entries(sets).checkpoint()
    centre = F.min(F.struct((F.col("size") - F.col("held")).alias("own"), "doc_id", "size", "left"))
    centres = entries.groupBy("entry").agg(centre.alias("c"), F.count("*").alias("n")).where("n > 1")
    centres = centres.select("entry", "c.*")
    met = entries.alias("x").join(centres.alias("y"), "entry").where("x.doc_id <> y.doc_id")
    pairs = met.where(_can_be_similar("x", "y")).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    links = verified(pairs.distinct(), sets).checkpoint()

    # Documents of an entry that are still apart may be similar to each other.
    labels = connected_components(links)
    placed = entries.join(labels, entries["doc_id"] == labels["id"], "left")
    placed = placed.select("entry", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    spread = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = centres.select("entry", F.col("doc_id").alias("centre")).join(spread.where("low < high"), "entry")
    members = placed.join(apart, "entry").select("centre", "doc_id", "component").distinct()
    compared = compared_with_centres(members, sets).checkpoint()
    near = compared.where("near AND doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    more = near.union(verified(still_possible(compared), sets)).checkpoint()
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    stands = copies.join(labels, copies["b"] == labels["id"], "left").select(
        F.col("a").alias("id"), F.coalesce("component", "b").alias("component")
    )
    labels = labels.union(stands)
    return found.join(labels, found["doc_id"] == labels["id"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder))
