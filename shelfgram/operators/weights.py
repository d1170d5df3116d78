"""Fitting bigram weights, with a class playing the part of a document.

For gram ``g`` and class ``c``::

    cnt(c, g)  occurrences of g in the names of class c (repeats kept)
    tf(c, g)   cnt(c, g) / sum over g' of cnt(c, g')
    N          distinct class ids among the items, classes without grams included
    occ(g)     sum over c of cnt(c, g) -- occurrences, not classes
    idf(g)     log10(N / (1 + occ(g))), with no floor: 0 at occ = N - 1, negative beyond
    tfidf      tf(c, g) * idf(g), kept separately in every class

Counting explodes the names once and aggregates with a map-side partial
aggregate, so each task ships one row per (class, gram) it saw rather than
one per occurrence. TF and IDF are both derived from that one counts table.
Every function takes ``by``: extra key columns (such as ``dt``) that make the
fit run for many groups, e.g. all snapshot days, in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgram.functions.text import char_ngrams

OCCURRENCES = "occurrences"
CLASSES = "classes"


def class_gram_counts(
    items: DataFrame, n: int = 2, by: Sequence[str] = (), text: str = "name", cls: str = "class_id"
) -> DataFrame:
    """(by..., class_id, gram, cnt): occurrences of each gram in each class."""
    grams = items.select(*by, F.col(cls).alias("class_id"), F.explode(char_ngrams(text, n)).alias("gram"))
    return grams.groupBy(*by, "class_id", "gram").agg(F.count(F.lit(1)).alias("cnt"))


def class_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., class_id, total): all gram occurrences of a class."""
    return counts.groupBy(*by, "class_id").agg(F.sum("cnt").alias("total"))


def term_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., class_id, gram, tf) with tf = cnt / class total; sums to 1 per class.

    The totals table has one row per class, so it is joined rather than
    computed with a window: a window would put a whole hot class in one task,
    while the join lets adaptive execution broadcast the small side.
    """
    totals = class_totals(counts, by)
    return counts.join(totals, [*by, "class_id"]).select(
        *by, "class_id", "gram", (F.col("cnt") / F.col("total")).alias("tf")
    )


def class_count(items: DataFrame, by: Sequence[str] = (), cls: str = "class_id") -> DataFrame:
    """(by..., n_classes): exact number of distinct class ids among ``items``."""
    return items.groupBy(*by).agg(F.count_distinct(cls).alias("n_classes"))


def gram_occurrences(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., gram, occ, spread): total occurrences of a gram, and the number of
    classes it occurs in."""
    return counts.groupBy(*by, "gram").agg(
        F.sum("cnt").alias("occ"), F.count(F.lit(1)).alias("spread")
    )


def attach_class_count(df: DataFrame, n_classes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Put the class count ``n_classes`` beside every row of ``df``.

    Without ``by`` the count is a single row (a global aggregate), so it is
    broadcast; with ``by`` it is one row per group and joined on the group.
    """
    if not by:
        return df.crossJoin(F.broadcast(n_classes))
    return df.join(n_classes, list(by))


def gram_statistics(
    counts: DataFrame, n_classes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """(by..., gram, occ, spread, n_classes): what inverse frequency is made of."""
    return attach_class_count(gram_occurrences(counts, by), n_classes, by)


def inverse_frequency(
    counts: DataFrame,
    n_classes: DataFrame,
    basis: str = OCCURRENCES,
    by: Sequence[str] = (),
) -> DataFrame:
    """(by..., gram, idf) with idf = log10(N / (1 + x)).

    ``basis="occurrences"`` takes x = occ(g), the total occurrences, so idf
    turns negative once a gram occurs N times. ``basis="classes"`` takes x =
    the number of classes the gram occurs in, the textbook form.
    """
    if basis not in (OCCURRENCES, CLASSES):
        raise ValueError(f"basis must be {OCCURRENCES!r} or {CLASSES!r}")
    x = F.col("occ") if basis == OCCURRENCES else F.col("spread")
    stats = gram_statistics(counts, n_classes, by)
    return stats.select(*by, "gram", F.log10(F.col("n_classes") / (x + 1)).alias("idf"))


def tfidf_weights(tf: DataFrame, idf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., class_id, gram, tfidf): equi-join on gram, then tf * idf. Every
    class keeps its own weight for a shared gram."""
    return tf.join(idf, [*by, "gram"]).select(
        *by, "class_id", "gram", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def one_class_per_gram(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep, for each gram, only the row of its greatest class id in code-point
    order (``'9'`` > ``'10'``); every other class then scores the gram 0."""
    best = weights.groupBy(*by, "gram").agg(F.max(F.struct("class_id", "tfidf")).alias("_w"))
    return best.select(*by, F.col("_w.class_id").alias("class_id"), "gram", F.col("_w.tfidf").alias("tfidf"))


def packed_by_class(weights: DataFrame, by: Sequence[str] = (), value: str = "tfidf") -> DataFrame:
    """(by..., class_id, grams, weights): one row per class with its whole vocabulary in two
    arrays, which is many times smaller to send than a row for each gram."""
    held = weights.dropna(subset=[*by, "class_id", "gram", value])
    packed = held.groupBy(*by, "class_id").agg(F.collect_list(F.struct("gram", F.col(value).alias("weight"))).alias("_w"))
    # New columns: those of weights fitted on some items may be the items' own.
    keys = [F.col(c).alias(c) for c in (*by, "class_id")]
    return packed.select(*keys, F.col("_w.gram").alias("grams"), F.col("_w.weight").alias("weights"))


@dataclass(frozen=True)
class Fit:
    """The tables of one fit. All are lazy DataFrames over the same counts."""

    counts: DataFrame
    tf: DataFrame
    idf: DataFrame
    weights: DataFrame
    n_classes: DataFrame


def fit_weights(
    items: DataFrame,
    n: int = 2,
    basis: str = OCCURRENCES,
    keep_one_class_per_gram: bool = False,
    by: Sequence[str] = (),
) -> Fit:
    """Fit tf, idf and weights from items (item_id, name, class_id, class_name).

    N is counted on the items, not on the grams, so a class whose names are
    all shorter than ``n`` still counts.
    """
    counts = class_gram_counts(items, n, by)
    n_classes = class_count(items, by)
    tf = term_frequency(counts, by)
    idf = inverse_frequency(counts, n_classes, basis, by)
    weights = tfidf_weights(tf, idf, by)
    if keep_one_class_per_gram:
        weights = one_class_per_gram(weights, by)
    return Fit(counts, tf, idf, weights, n_classes)
