"""Restarting a stopped run from the text it left behind.

A stopped run leaves its items (``skuInfo``) and weights (``TFIDFout``) as
tab-separated text. Lines are told apart by their directory; torn or short
lines are skipped; when a (class, gram) has several weight lines the one
written last (greatest file, then line number) counts. Before reusing saved
stages, ``compare_saved_weights`` and ``saved_items_reconciliation`` show how
they differ from a fresh build.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram import ITEM_COLUMNS
from shelfgram.operators import weights
from shelfgram.plans.daily import SCORE_COLUMNS, DayTables, daily_sql_ctes, score_fitted
from shelfgram.sources import delimited
from shelfgram.sources.lines import SAVED_ITEMS, SAVED_WEIGHTS, as_date, usable
from shelfgram.sources.tables import InputTables, checkpointed, run_dir, save_and_load, save_table


def saved_items(saved_lines: DataFrame) -> DataFrame:
    """Distinct saved item rows: ``skuInfo`` lines of exactly four fields, as they are."""
    rows = usable(saved_lines.where(F.col("dir") == SAVED_ITEMS.source), SAVED_ITEMS)
    return rows.select(*ITEM_COLUMNS).distinct()


def saved_weights(saved_lines: DataFrame) -> DataFrame:
    """Saved (class_id, gram, tfidf): ``TFIDFout`` lines of exactly three fields
    whose weight parses as a number (``-4.5E-5`` included); the last line by
    (file, line_no) wins for a repeated (class, gram)."""
    rows = usable(saved_lines.where(F.col("dir") == SAVED_WEIGHTS.source), SAVED_WEIGHTS, keep=("file", "line_no"))
    parsed = rows.select("file", "line_no", "class_id", "gram", F.col("tfidf").try_cast("double").alias("tfidf"))
    parsed = parsed.where(F.col("tfidf").isNotNull())
    return parsed.groupBy("class_id", "gram").agg(
        F.max_by("tfidf", F.struct("file", "line_no")).alias("tfidf")
    )


def score_saved_run(spark: SparkSession, root: str, run_date) -> DataFrame:
    """Score the saved items against the saved weights, nothing recomputed, and
    write the scores as tab-separated text, stamped with the run date."""
    return _score_saved(InputTables(spark, root).saved_lines(), as_date(run_date), run_dir(spark, "score_saved_run", root, run_date))


def score_text_directories(spark: SparkSession, folder: str, run_date) -> DataFrame:
    """:func:`score_saved_run` from the text directories themselves: the files in
    ``skuInfo`` and ``TFIDFout`` under ``folder``, told apart by their directory."""
    paths = [f"{folder.rstrip('/')}/{layout.source}" for layout in (SAVED_ITEMS, SAVED_WEIGHTS)]
    saved = checkpointed(delimited.union_sources(spark, paths).withColumnRenamed("source", "dir"))
    return _score_saved(saved, as_date(run_date), run_dir(spark, "score_text_directories", folder, run_date))


def _score_saved(saved: DataFrame, run_date: _dt.date, out: str) -> DataFrame:
    items = saved_items(saved)
    scores = save_and_load(score_fitted(items, saved_weights(saved), run_date), f"{out}/scores")
    save_table(delimited.write_delimited(scores, f"{out}/scores_text", list(SCORE_COLUMNS)), f"{out}/scores_rejected")
    return scores


def refit_from_saved_items(spark: SparkSession, root: str, run_date) -> DataFrame:
    """Fit tf, idf and weights from the saved items (taken as they are, no
    filtering), write them, and score the items; saved weights are ignored."""
    tables = InputTables(spark, root)
    run_date = as_date(run_date)
    out = run_dir(spark, "refit_from_saved_items", root, run_date)
    items = save_and_load(saved_items(tables.saved_lines()), f"{out}/items")
    counts = save_and_load(weights.class_gram_counts(items), f"{out}/counts")
    tf = save_and_load(weights.term_frequency(counts), f"{out}/tf")
    idf = save_and_load(weights.inverse_frequency(counts, weights.class_count(items)), f"{out}/idf")
    fitted = save_and_load(weights.tfidf_weights(tf, idf), f"{out}/weights")
    scores = save_and_load(score_fitted(items, fitted, run_date), f"{out}/scores")
    save_table(delimited.write_delimited(scores, f"{out}/scores_text", list(SCORE_COLUMNS)), f"{out}/scores_rejected")
    return scores


def compare_saved_weights(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Saved against freshly fitted weights for every (class, gram) in either,
    with diff = fresh - saved (null when either is missing)."""
    t = DayTables(InputTables(spark, root), day)
    saved = saved_weights(t.tables.saved_lines()).withColumnRenamed("tfidf", "saved_tfidf")
    fresh = t.fit.weights.withColumnRenamed("tfidf", "fresh_tfidf")
    both = saved.join(fresh, ["class_id", "gram"], "full_outer")
    return both.select(
        "class_id", "gram", "saved_tfidf", "fresh_tfidf", (F.col("fresh_tfidf") - F.col("saved_tfidf")).alias("diff")
    )


def saved_items_reconciliation(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Item rows found only among the saved items (``saved_only``) or only
    among items rebuilt from the day's data (``fresh_only``)."""
    t = DayTables(InputTables(spark, root), day)
    saved = saved_items(t.tables.saved_lines()).withColumn("_side", F.lit(1))
    fresh = t.items.withColumn("_side", F.lit(2))
    sides = saved.unionByName(fresh).groupBy(*ITEM_COLUMNS).agg(
        F.min("_side").alias("_lo"), F.max("_side").alias("_hi")
    )
    return sides.where(F.col("_lo") == F.col("_hi")).select(
        F.when(F.col("_lo") == 1, "saved_only").otherwise("fresh_only").alias("side"), *ITEM_COLUMNS
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SAVED_ITEMS_SQL = """SELECT DISTINCT f[1] AS item_id, f[2] AS name, f[3] AS class_id, f[4] AS class_name
FROM (SELECT string_split(line, chr(9)) AS f FROM rerun_text_lines WHERE dir = 'skuInfo') WHERE len(f) = 4"""

SAVED_WEIGHTS_SQL = """SELECT class_id, gram, tfidf FROM (
  SELECT f[1] AS class_id, f[2] AS gram, TRY_CAST(f[3] AS DOUBLE) AS tfidf,
         row_number() OVER (PARTITION BY f[1], f[2] ORDER BY file DESC, line_no DESC) AS r
  FROM (SELECT file, line_no, string_split(line, chr(9)) AS f FROM rerun_text_lines WHERE dir = 'TFIDFout')
  WHERE len(f) = 3 AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL) WHERE r = 1"""

SAVED_RUN_SCORES_SQL = f"""WITH items AS ({SAVED_ITEMS_SQL}),
w AS ({SAVED_WEIGHTS_SQL}),
grams AS (
  SELECT item_id, name, class_id, class_name,
         unnest(list_transform(range(1, length(name)), lambda i: substr(name, i::INTEGER, 2))) AS gram
  FROM items)
SELECT (SELECT max(dt) FROM sku_snapshot_lines) AS run_date, i.item_id, i.name, i.class_id, i.class_name,
       coalesce(sum(w.tfidf), 0.0) AS score
FROM items i
LEFT JOIN grams g ON g.item_id = i.item_id AND g.name = i.name AND g.class_id = i.class_id AND g.class_name = i.class_name
LEFT JOIN w ON w.class_id = g.class_id AND w.gram = g.gram
GROUP BY ALL"""

REFIT_FROM_SAVED_ITEMS_SQL = daily_sql_ctes(items_sql=SAVED_ITEMS_SQL) + "SELECT * FROM scores"

_FRESH = daily_sql_ctes()
COMPARE_SAVED_WEIGHTS_SQL = _FRESH + f""", saved AS ({SAVED_WEIGHTS_SQL})
SELECT class_id, gram, s.tfidf AS saved_tfidf, w.tfidf AS fresh_tfidf, w.tfidf - s.tfidf AS diff
FROM saved s FULL OUTER JOIN weights w USING (class_id, gram)"""

SAVED_ITEMS_RECONCILIATION_SQL = _FRESH + f""", saved AS ({SAVED_ITEMS_SQL})
SELECT 'saved_only' AS side, * FROM (SELECT * FROM saved EXCEPT SELECT * FROM items)
UNION ALL
SELECT 'fresh_only' AS side, * FROM (SELECT * FROM items EXCEPT SELECT * FROM saved)"""
