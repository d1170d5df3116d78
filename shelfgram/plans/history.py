"""Jobs over all days: item versions, stock periods, past scores against the stock of their
day, and bringing a saved fit up to the next day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram import ITEM_COLUMNS
from shelfgram.functions.text import char_ngrams
from shelfgram.operators import history, prepare, weights
from shelfgram.plans.daily import (
    DEFAULT_OPTIONS,
    ScoringOptions,
    backfill,
    catalog_rows,
    daily_sql_ctes,
    items_from_lines,
    stock_periods,
)
from shelfgram.sources.lines import as_date
from shelfgram.sources.tables import InputTables, run_dir, save_and_load


def item_history(spark: SparkSession, root: str) -> DataFrame:
    """One row for each item version and unbroken run of snapshot days that list it, stocked
    or not, written as a table. The rows that hold a day are that day's items."""
    lines = InputTables(spark, root).catalog_lines()
    versions = prepare.distinct_items(prepare.filter_catalog(catalog_rows(lines)), ["dt"])
    runs = history.day_runs(versions, ITEM_COLUMNS, lines.select("dt"))
    return save_and_load(runs, f"{run_dir(spark, 'item_history', root)}/items")


def item_stock_periods(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each item was in stock at any station, with the number of stations;
    periods that are still open have no end."""
    return stock_periods(InputTables(spark, root).stock_lines()).withColumnRenamed("members", "n_stations")


def backfill_scores_as_of(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The scores of every snapshot day (or of ``days``) against the stock of that same day,
    so that what is in stock today does not change past scores. Written by run date."""
    return backfill(spark, root, days, ScoringOptions(stock="as_of"), "backfill_scores_as_of")


def changed_counts(before: DataFrame, after: DataFrame, n: int = 2) -> DataFrame:
    """(class_id, gram, added, removed): n-grams in the names of items that only one of two
    item tables has. Only their names are tokenized."""
    before, after = before.select(*ITEM_COLUMNS), after.select(*ITEM_COLUMNS)
    new = after.exceptAll(before).withColumn("_added", F.lit(1))
    gone = before.exceptAll(after).withColumn("_added", F.lit(0))
    grams = new.unionByName(gone).select("class_id", "_added", F.explode(char_ngrams("name", n)).alias("gram"))
    return grams.groupBy("class_id", "gram").agg(F.sum("_added").alias("added"), F.sum(1 - F.col("_added")).alias("removed"))


def updated_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """(class_id, gram, cnt, added, removed): saved counts with the changes; n-grams that no
    name has any more are left out."""
    joined = counts.join(changes, ["class_id", "gram"], "full")
    joined = joined.na.fill(0, ["cnt", "added", "removed"])
    return joined.withColumn("cnt", F.col("cnt") + F.col("added") - F.col("removed")).where("cnt > 0")


def refit_from_changes(
    spark: SparkSession, root: str, before: str | _dt.date, after: str | _dt.date, options: ScoringOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Brings the counts of one snapshot day up to another from the items that changed, and
    weights them; every table of both days is written. The weights equal a fit of all items
    of the later day."""
    tables = InputTables(spark, root)
    out = run_dir(spark, "refit_from_changes", root, before, after, options)

    def items(day: str | _dt.date, name: str) -> DataFrame:
        rows = items_from_lines(tables.catalog_lines(), tables.stock_lines(), as_date(day), options)
        return save_and_load(rows, f"{out}/{name}")

    old, new = items(before, "items_before"), items(after, "items_after")
    counts = save_and_load(weights.class_gram_counts(old, options.n), f"{out}/counts_before")
    updated = save_and_load(updated_counts(counts, changed_counts(old, new, options.n)), f"{out}/counts_after")
    tf = weights.term_frequency(updated)
    fitted = weights.tfidf_weights(tf, weights.inverse_frequency(updated, weights.class_count(new), options.basis))
    fitted = save_and_load(fitted, f"{out}/weights")
    return updated.join(fitted, ["class_id", "gram"]).select("class_id", "gram", "cnt", "added", "removed", "tfidf")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ITEM_HISTORY_SQL = r"""WITH days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS number FROM (SELECT DISTINCT dt FROM sku_snapshot_lines)),
versions AS (
  SELECT DISTINCT dt, f[1] AS item_id, regexp_replace(f[2], '[,\n\t\r]', '', 'g') AS name, f[31] AS class_id, f[32] AS class_name
  FROM (SELECT dt, string_split(line, chr(9)) AS f FROM sku_snapshot_lines)
  WHERE len(f) >= 32 AND NOT contains(regexp_replace(f[2], '[,\n\t\r]', '', 'g'), '测试')
    AND regexp_full_match(f[31], '[0-9]+') AND f[25] <> '4')
SELECT item_id, name, class_id, class_name, min(dt) AS first_day, max(dt) AS last_day
FROM (SELECT v.*, number - row_number() OVER (PARTITION BY item_id, name, class_id, class_name ORDER BY dt) AS run
      FROM versions v JOIN days USING (dt))
GROUP BY item_id, name, class_id, class_name, run"""

# A start that no other span covers begins a period; it ends at the first end that none covers.
ITEM_STOCK_PERIODS_SQL = """WITH spans AS (
  SELECT DISTINCT f[4] AS item_id, f[5] AS station, CAST(try_strptime(f[7], '%Y-%m-%d') AS DATE) AS a,
         CASE WHEN dp = 'ACTIVE' THEN DATE '9999-12-31' ELSE CAST(try_strptime(f[8], '%Y-%m-%d') AS DATE) END AS b
  FROM (SELECT dp, string_split(line, chr(9)) AS f FROM stock_chain_lines)
  WHERE len(f) >= 8 AND try_strptime(f[7], '%Y-%m-%d') IS NOT NULL AND try_strptime(f[8], '%Y-%m-%d') IS NOT NULL),
valid AS (SELECT * FROM spans WHERE a < b),
starts AS (SELECT DISTINCT item_id, a FROM valid s
           WHERE NOT EXISTS (SELECT 1 FROM valid o WHERE o.item_id = s.item_id AND o.a < s.a AND o.b >= s.a)),
periods AS (SELECT item_id, a, coalesce(lead(a) OVER (PARTITION BY item_id ORDER BY a), DATE '9999-12-31') AS before FROM starts)
SELECT p.item_id, p.a AS start_date, nullif(max(v.b), DATE '9999-12-31') AS end_date, count(DISTINCT v.station) AS n_stations
FROM periods p JOIN valid v ON v.item_id = p.item_id AND v.a >= p.a AND v.a < p.before
GROUP BY p.item_id, p.a"""


def backfill_as_of_sql(days: list[str]) -> str:
    """The scores of each of the days, fitted and stocked on its own."""
    return " UNION ALL ".join(
        f"SELECT * FROM ({daily_sql_ctes(stock='as_of', day=f'''(SELECT DATE '{day}')''')} SELECT * FROM scores)" for day in days
    )


def refit_from_changes_sql(before: str, after: str) -> str:
    """Both days counted from all their items, and compared."""
    a, b = (daily_sql_ctes(day=f"(SELECT DATE '{day}')") for day in (before, after))
    only = """SELECT class_id, gram, count(*) AS k FROM (
      SELECT class_id, unnest(list_transform(range(1, length(name)), lambda i: substr(name, i::INTEGER, 2))) AS gram
      FROM (SELECT * FROM {0} EXCEPT SELECT * FROM {1})) GROUP BY ALL"""
    return f"""WITH a AS ({a} SELECT item_id, name, class_id, class_name FROM items),
b AS ({b} SELECT item_id, name, class_id, class_name FROM items),
w AS ({b} SELECT class_id, gram, cnt, tfidf FROM counts JOIN weights USING (class_id, gram)),
added AS ({only.format('b', 'a')}), removed AS ({only.format('a', 'b')})
SELECT w.class_id, w.gram, w.cnt, coalesce(x.k, 0) AS added, coalesce(y.k, 0) AS removed, w.tfidf
FROM w LEFT JOIN added x USING (class_id, gram) LEFT JOIN removed y USING (class_id, gram)"""
