"""Reports over a day's fit and scores: what marks a class, which items look
misfiled, how the vocabulary is spread, and how days differ.

Top-k lists use a ranking window filtered on the rank, which Spark turns into
a per-task group limit before the shuffle, so a hot class sends only its
candidates across the network. Summaries are plain aggregates with map-side
partial aggregation; the estimators use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgram import ITEM_COLUMNS
from shelfgram.functions.text import char_ngrams, gram_total
from shelfgram.operators import weights as W
from shelfgram.plans.daily import (
    NEWEST_DAY_SQL,
    PREVIOUS_DAY_SQL,
    AllDayTables,
    DayTables,
    daily_sql_ctes,
    open_stock_rows,
    snapshot_days,
)
from shelfgram.sources.lines import as_date
from shelfgram.sources.tables import InputTables


def top_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """Rows ranked 1..k within ``group`` by ``order`` (rank has no gaps)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_weighted_grams_per_class(spark: SparkSession, root: str, day=None, k: int = 10) -> DataFrame:
    """Each class's ``k`` highest-weighted bigrams, ties by gram."""
    t = DayTables(InputTables(spark, root), day)
    ranked = top_per_group(t.fit.weights, "class_id", [F.col("tfidf").desc(), F.col("gram").asc()], k)
    return ranked.select("class_id", F.col("rank").cast("int").alias("rank"), "gram", "tfidf")


def lowest_scoring_items_per_class(spark: SparkSession, root: str, day=None, k: int = 5) -> DataFrame:
    """Each class's ``k`` lowest-scoring items, the likeliest to be misfiled. Scores that
    differ by no more than the order of their sums can make are ties, ranked by item id."""
    t = DayTables(InputTables(spark, root), day)
    ranked = top_per_group(t.scores, "class_id", [F.round("score", 12), "item_id", "name"], k)
    return ranked.select("class_id", F.col("rank").cast("int").alias("rank"), "item_id", "name", "score")


def class_score_summary(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Per class: number of items, min, max, mean, sample standard deviation
    (null for one item) and number of negative scores."""
    t = DayTables(InputTables(spark, root), day)
    return t.scores.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("avg_score"),
        F.stddev_samp("score").alias("std_score"),
        F.count(F.when(F.col("score") < 0, 1)).alias("n_negative"),
    )


def class_vocabulary_summary(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Per class: items rows, distinct ids, bigram occurrences and distinct
    bigrams; classes whose names give no bigram show zeros."""
    t = DayTables(InputTables(spark, root), day)
    per_class = t.items.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("item_id").alias("n_ids"),
        F.sum(gram_total("name", t.options.n)).alias("total_grams"),
    )
    vocab = t.fit.counts.groupBy("class_id").agg(F.count(F.lit(1)).alias("distinct_grams"))
    return per_class.join(vocab, "class_id", "left").select(
        "class_id",
        "n_rows",
        "n_ids",
        F.col("total_grams").cast("bigint").alias("total_grams"),
        F.coalesce("distinct_grams", F.lit(0)).cast("bigint").alias("distinct_grams"),
    )


def _two_days(tables: InputTables, day_a=None, day_b=None):
    if day_a is not None and day_b is not None:
        return as_date(day_a), as_date(day_b)
    days = snapshot_days(tables.catalog_lines())
    b = day_b or days[-1]
    a = day_a or [d for d in days if d < b][-1]
    return a, b


def snapshot_item_changes(spark: SparkSession, root: str, day_a=None, day_b=None) -> DataFrame:
    """Item rows present on only one of two snapshot days: ``added`` (only on the
    later day B) or ``removed`` (only on A). Both days are built in one job."""
    tables = InputTables(spark, root)
    a, b = _two_days(tables, day_a, day_b)
    items = AllDayTables(tables).items.where(F.col("dt").isin(a, b))
    seen = items.groupBy(*ITEM_COLUMNS).agg(F.count(F.lit(1)).alias("_days"), F.max("dt").alias("_dt"))
    return seen.where(F.col("_days") == 1).select(
        F.when(F.col("_dt") == F.lit(b), "added").otherwise("removed").alias("change"), *ITEM_COLUMNS
    )


def score_changes_between_days(spark: SparkSession, root: str, day_a=None, day_b=None) -> DataFrame:
    """Items scored on both days, each day fitted on its own items: score_a,
    score_b and delta = score_b - score_a."""
    tables = InputTables(spark, root)
    a, b = _two_days(tables, day_a, day_b)
    scores = AllDayTables(tables).scores.where(F.col("run_date").isin(a, b))
    both = scores.groupBy(*ITEM_COLUMNS).agg(
        F.max(F.when(F.col("run_date") == F.lit(a), F.col("score"))).alias("score_a"),
        F.max(F.when(F.col("run_date") == F.lit(b), F.col("score"))).alias("score_b"),
    )
    return both.where(F.col("score_a").isNotNull() & F.col("score_b").isNotNull()).select(
        *ITEM_COLUMNS, "score_a", "score_b", (F.col("score_b") - F.col("score_a")).alias("delta")
    )


def class_weight_drift(spark: SparkSession, root: str, day_a=None, day_b=None) -> DataFrame:
    """How far each class's weights moved from one day to the other, each fitted on its
    own items: the sum of absolute changes (a missing weight is 0), and how many grams
    are weighted on the later or the earlier day only. Scores of classes that moved
    much can't be compared between the days."""
    tables = InputTables(spark, root)
    a, b = _two_days(tables, day_a, day_b)
    before, after = (
        DayTables(tables, day).fit.weights.select("class_id", "gram", F.col("tfidf").alias(name))
        for day, name in ((a, "before"), (b, "after"))
    )
    change = F.abs(F.coalesce("after", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))
    return before.join(after, ["class_id", "gram"], "full_outer").groupBy("class_id").agg(
        F.sum(change).alias("abs_change"),
        F.count(F.when(F.col("before").isNull(), 1)).alias("grams_gained"),
        F.count(F.when(F.col("after").isNull(), 1)).alias("grams_lost"),
    )


def item_gram_weights(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Each item's distinct bigrams with their count in the name, their weight in
    the item's class (0.0 if none) and their contribution to the score."""
    t = DayTables(InputTables(spark, root), day)
    grams = t.items.select(*ITEM_COLUMNS, F.explode(char_ngrams("name", t.options.n)).alias("gram"))
    per_item = grams.groupBy(*ITEM_COLUMNS, "gram").agg(F.count(F.lit(1)).alias("n"))
    joined = per_item.join(t.fit.weights, ["class_id", "gram"], "left")
    tfidf = F.coalesce(F.col("tfidf"), F.lit(0.0))
    return joined.select(
        *ITEM_COLUMNS, "gram", "n", tfidf.alias("tfidf"), (F.col("n") * tfidf).alias("contribution")
    )


def station_stocked_items(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Per stock station: distinct scored item ids it holds and their mean score
    (each score row once, however many stock lines name it)."""
    t = DayTables(InputTables(spark, root), day)
    holds = open_stock_rows(t.stock_lines).select("station", "item_id").distinct()
    per_id = t.scores.groupBy("item_id").agg(F.sum("score").alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    joined = holds.join(per_id, "item_id")
    return joined.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_items"), (F.sum("_sum") / F.sum("_rows")).alias("avg_score")
    )


def grams_shared_by_classes(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Bigrams weighted in two or more classes: how many, the class that keeps
    the weight when only one class may, and the bigram's occurrences."""
    t = DayTables(InputTables(spark, root), day)
    stats = W.gram_occurrences(t.fit.counts).where(F.col("spread") >= 2)
    kept = t.fit.counts.groupBy("gram").agg(F.max("class_id").alias("kept_class_id"))
    return stats.join(kept, "gram").select(
        "gram", F.col("spread").alias("n_classes"), "kept_class_id", F.col("occ").cast("bigint").alias("occ")
    )


def idf_sign_summary(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Bigrams with positive, zero and negative idf, and their occurrences. The
    sign is decided on integers (occ against N - 1), not on the logarithm."""
    t = DayTables(InputTables(spark, root), day)
    stats = W.gram_statistics(t.fit.counts, t.fit.n_classes)
    limit = F.col("n_classes") - 1
    sign = (
        F.when(F.col("occ") < limit, "positive").when(F.col("occ") == limit, "zero").otherwise("negative")
    )
    return stats.groupBy(sign.alias("sign")).agg(
        F.count(F.lit(1)).alias("n_grams"), F.sum("occ").cast("bigint").alias("occurrences")
    )


def class_items_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day and class: items rows and distinct item ids."""
    items = AllDayTables(InputTables(spark, root)).items
    return items.groupBy("dt", "class_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("item_id").alias("n_ids")
    )


# -- Estimators --------------------------------------------------------------

# Classes whose sketch estimate is at most this many distinct grams are
# recounted exactly; the sketch's error there is far below the margin.
EXACT_DISTINCT_BELOW = 200


def approx_distinct_grams_per_class(
    spark: SparkSession, root: str, day=None, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct bigrams per class with a HyperLogLog++ sketch (one
    small sketch per class crosses the network, not the grams). Classes the
    sketch puts at or below ``EXACT_DISTINCT_BELOW`` are recounted exactly,
    which costs little because their grams are few."""
    t = DayTables(InputTables(spark, root), day)
    grams = t.items.select("class_id", F.explode(char_ngrams("name", t.options.n)).alias("gram"))
    est = grams.groupBy("class_id").agg(F.approx_count_distinct("gram", rsd).alias("_est"))
    small = est.where(F.col("_est") <= EXACT_DISTINCT_BELOW).select("class_id")
    exact = (
        grams.join(small, "class_id", "left_semi")
        .groupBy("class_id")
        .agg(F.count_distinct("gram").alias("_exact"))
    )
    return est.join(exact, "class_id", "left").select(
        "class_id", F.coalesce("_exact", "_est").cast("bigint").alias("est_distinct_grams")
    )


# Threshold between "must appear" (share >= 0.001) and "may not appear"
# (share < 0.0005).
FREQUENT_SHARE = 0.00075


def approx_frequent_grams(spark: SparkSession, root: str, day=None, share: float = FREQUENT_SHARE) -> DataFrame:
    """Bigrams whose share of all bigram occurrences is at least ``share``. Every
    item counts; each task sends one partial count per gram."""
    t = DayTables(InputTables(spark, root), day)
    counts = W.gram_occurrences(W.class_gram_counts(t.items, t.options.n))
    total = counts.agg(F.sum("occ").alias("_total"))
    shares = counts.crossJoin(F.broadcast(total)).select(
        "gram", (F.col("occ") / F.col("_total")).alias("est_share")
    )
    return shares.where(F.col("est_share") >= share)


def approx_score_quantiles(spark: SparkSession, root: str, day=None, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of item scores per class from mergeable
    quantile summaries (rank error about n / ``accuracy``)."""
    t = DayTables(InputTables(spark, root), day)
    q = t.scores.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "class_id", "n_items", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exact reports.

_CTES = daily_sql_ctes()

TOP_WEIGHTED_GRAMS_SQL = _CTES + """SELECT class_id, CAST(rank AS INTEGER) AS rank, gram, tfidf FROM (
  SELECT class_id, gram, tfidf, row_number() OVER (PARTITION BY class_id ORDER BY tfidf DESC, gram) AS rank
  FROM weights) WHERE rank <= 10"""

LOWEST_SCORING_ITEMS_SQL = _CTES + """SELECT class_id, CAST(rank AS INTEGER) AS rank, item_id, name, score FROM (
  SELECT class_id, item_id, name, score,
         row_number() OVER (PARTITION BY class_id ORDER BY score, item_id, name) AS rank
  FROM scores) WHERE rank <= 5"""

CLASS_SCORE_SUMMARY_SQL = _CTES + """SELECT class_id, count(*) AS n_items, min(score) AS min_score,
  max(score) AS max_score, avg(score) AS avg_score, stddev_samp(score) AS std_score,
  count(*) FILTER (WHERE score < 0) AS n_negative
FROM scores GROUP BY class_id"""

CLASS_VOCABULARY_SQL = _CTES + """SELECT i.class_id, i.n_rows, i.n_ids, coalesce(c.total_grams, 0) AS total_grams,
  coalesce(c.distinct_grams, 0) AS distinct_grams
FROM (SELECT class_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_ids FROM items GROUP BY class_id) i
LEFT JOIN (SELECT class_id, sum(cnt) AS total_grams, count(*) AS distinct_grams FROM counts GROUP BY class_id) c
USING (class_id)"""

_ITEMS_A = daily_sql_ctes(day=PREVIOUS_DAY_SQL)
_ITEMS_B = daily_sql_ctes(day=NEWEST_DAY_SQL)


def _day_query(ctes: str, select: str) -> str:
    return "(" + ctes + select + ")"


SNAPSHOT_ITEM_CHANGES_SQL = f"""WITH a AS {_day_query(_ITEMS_A, "SELECT item_id, name, class_id, class_name FROM items")},
b AS {_day_query(_ITEMS_B, "SELECT item_id, name, class_id, class_name FROM items")}
SELECT 'added' AS change, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)"""

SCORE_CHANGES_SQL = f"""WITH a AS {_day_query(_ITEMS_A, "SELECT * FROM scores")},
b AS {_day_query(_ITEMS_B, "SELECT * FROM scores")}
SELECT item_id, name, class_id, class_name, a.score AS score_a, b.score AS score_b, b.score - a.score AS delta
FROM a JOIN b USING (item_id, name, class_id, class_name)"""

ITEM_GRAM_WEIGHTS_SQL = _CTES + """SELECT g.item_id, g.name, g.class_id, g.class_name, g.gram, count(*) AS n,
  coalesce(any_value(w.tfidf), 0.0) AS tfidf, count(*) * coalesce(any_value(w.tfidf), 0.0) AS contribution
FROM grams g LEFT JOIN weights w ON w.class_id = g.class_id AND w.gram = g.gram
WHERE g.gram IS NOT NULL
GROUP BY g.item_id, g.name, g.class_id, g.class_name, g.gram"""

STATION_STOCKED_ITEMS_SQL = _CTES + """, holds AS (
  SELECT DISTINCT f[5] AS station, f[4] AS item_id FROM (
    SELECT string_split(line, chr(9)) AS f FROM stock_chain_lines
    WHERE dp = 'ACTIVE' AND dt = DATE '4712-12-31' AND end_date = DATE '4712-12-31') WHERE len(f) >= 5)
SELECT station, count(DISTINCT h.item_id) AS n_items, avg(s.score) AS avg_score
FROM holds h JOIN scores s USING (item_id) GROUP BY station"""

GRAMS_SHARED_SQL = _CTES + """SELECT gram, count(*) AS n_classes, max(class_id) AS kept_class_id, sum(cnt) AS occ
FROM counts GROUP BY gram HAVING count(*) >= 2"""

IDF_SIGN_SQL = _CTES + """SELECT CASE WHEN occ < n - 1 THEN 'positive' WHEN occ = n - 1 THEN 'zero' ELSE 'negative' END AS sign,
  count(*) AS n_grams, sum(occ) AS occurrences
FROM stats, (SELECT n FROM n_classes) GROUP BY 1"""

CLASS_ITEMS_BY_DAY_SQL = r"""WITH cat_rows AS (
  SELECT dt, f[1] AS item_id, regexp_replace(f[2], '[,\n\t\r]', '', 'g') AS name,
         f[25] AS status, f[31] AS class_id, f[32] AS class_name
  FROM (SELECT dt, string_split(line, chr(9)) AS f FROM sku_snapshot_lines) WHERE len(f) >= 32),
stock_ids AS (
  SELECT DISTINCT f[4] AS item_id FROM (
    SELECT string_split(line, chr(9)) AS f FROM stock_chain_lines
    WHERE dp = 'ACTIVE' AND dt = DATE '4712-12-31' AND end_date = DATE '4712-12-31') WHERE len(f) >= 5),
items AS (
  SELECT DISTINCT dt, item_id, name, class_id, class_name FROM cat_rows
  WHERE NOT contains(name, '测试') AND regexp_full_match(class_id, '[0-9]+')
    AND status IS DISTINCT FROM '4' AND item_id IN (SELECT item_id FROM stock_ids))
SELECT dt, class_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_ids FROM items GROUP BY dt, class_id"""

APPROX_DISTINCT_GRAMS_SQL = _CTES + """SELECT class_id, count(*) AS est_distinct_grams FROM counts GROUP BY class_id"""

APPROX_SCORE_QUANTILES_SQL = _CTES + """SELECT class_id, count(*) AS n_items,
  quantile_disc(score, 0.1) AS p10, quantile_disc(score, 0.5) AS p50, quantile_disc(score, 0.9) AS p90
FROM scores GROUP BY class_id"""
