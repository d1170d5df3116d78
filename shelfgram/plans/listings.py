"""What the names of a day's listings tell: stocked substitutes for items that are out of
stock, and the phrases that mark each class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram import ITEM_COLUMNS
from shelfgram.operators import phrases, prepare, substitutes
from shelfgram.plans.daily import DayTables, daily_sql_ctes, open_stock_rows
from shelfgram.plans.quality import UNSTOCKED_ITEMS_SQL
from shelfgram.sources.tables import InputTables, checkpointed


def suggest_substitutes(spark: SparkSession, root: str, day=None, k: int = 3) -> DataFrame:
    """For each valid item of the day that is out of stock, the ``k`` stocked items of its
    class with the most similar names, best first. Items without any similar name have no
    rows."""
    t = DayTables(InputTables(spark, root), day)
    missing = checkpointed(prepare.drop_stocked(t.filtered_catalog(), open_stock_rows(t.stock_lines)))
    similar = substitutes.most_similar_items(missing, t.items, k, t.options.n)
    similar = similar.withColumnRenamed("item_id", "substitute_item_id")
    return missing.join(similar, ["class_id", "name"]).select(*ITEM_COLUMNS, "rank", "substitute_item_id", "jaccard")


def class_phrases(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The words and phrases of any length that recur in the item names of each class, as a
    dictionary of the class: those that at least 5 ids and 1% of the class's ids have in a
    name, without the parts that only occur within a longer one."""
    t = DayTables(InputTables(spark, root), day)
    return phrases.complete_phrases(phrases.frequent_phrases(t.items))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SUBSTITUTES_SQL = daily_sql_ctes() + f""", missing AS ({UNSTOCKED_ITEMS_SQL}),
sets AS (
  SELECT DISTINCT class_id, name, list_distinct(list_transform(range(1, length(name)), lambda i: substr(name, i::INTEGER, 2))) AS g
  FROM (SELECT class_id, name FROM items UNION SELECT class_id, name FROM missing) WHERE length(name) >= 2),
close AS (
  SELECT a.class_id, a.name, i.item_id,
         max(len(list_intersect(a.g, b.g)) / len(list_distinct(list_concat(a.g, b.g)))) AS jaccard
  FROM sets a JOIN sets b ON a.class_id = b.class_id AND list_has_any(a.g, b.g)
  JOIN items i ON i.class_id = b.class_id AND i.name = b.name
  WHERE (a.class_id, a.name) IN (SELECT (class_id, name) FROM missing)
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY class_id, name ORDER BY jaccard DESC, item_id) AS INTEGER) AS rank FROM close)
SELECT m.item_id, m.name, m.class_id, m.class_name, r.rank, r.item_id AS substitute_item_id, r.jaccard
FROM missing m JOIN ranked r ON r.class_id = m.class_id AND r.name = m.name AND r.rank <= 3"""

CLASS_PHRASES_SQL = daily_sql_ctes() + """, held AS (
  SELECT DISTINCT class_id, item_id, unnest(flatten(list_transform(range(1, length(name)), lambda s:
    list_transform(range(2, length(name) - s + 2), lambda l: substr(name, s::INTEGER, l::INTEGER))))) AS phrase
  FROM items),
per_class AS (SELECT class_id, phrase, count(*) AS n_items FROM held GROUP BY ALL HAVING count(*) >= 5),
everywhere AS (
  SELECT phrase, count(DISTINCT item_id) AS n_items_all FROM held
  WHERE phrase IN (SELECT phrase FROM per_class) GROUP BY phrase),
sizes AS (SELECT class_id, count(DISTINCT item_id) AS n FROM items GROUP BY class_id),
frequent AS (SELECT p.* FROM per_class p JOIN sizes s USING (class_id) WHERE 100 * p.n_items >= s.n)
SELECT f.class_id, f.phrase, f.n_items, e.n_items_all
FROM frequent f JOIN everywhere e USING (phrase)
WHERE NOT EXISTS (
  SELECT 1 FROM frequent g WHERE g.class_id = f.class_id AND g.n_items = f.n_items
    AND length(g.phrase) > length(f.phrase) AND contains(g.phrase, f.phrase))"""
