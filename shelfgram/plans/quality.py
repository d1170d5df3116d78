"""Checks on the raw inputs: parsing into typed tables, lines set aside,
what each cleaning rule removes, and ids or names that conflict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram import ITEM_COLUMNS
from shelfgram.functions.text import clean_name, is_ascii_digits
from shelfgram.operators import prepare, quarantine
from shelfgram.plans.daily import DayTables, catalog_rows, open_stock_rows, resolve_day
from shelfgram.sources.lines import (
    CATALOG,
    CATALOG_POSITION,
    OPEN_PARTITION,
    STOCK,
    STOCK_POSITION,
    snapshot_day,
    strict_date,
    usable,
    with_fields,
)
from shelfgram.sources.tables import InputTables, run_dir, save_and_load, save_table


def parse_catalog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog table: one row per line position wide enough to parse,
    fields as text exactly as in the line, written partitioned by day; shorter
    lines are written aside."""
    tables = InputTables(spark, root)
    lines = tables.catalog_lines()
    out = run_dir(spark, "parse_catalog_snapshot", root)
    save_table(quarantine.quarantine(quarantine.catalog_quarantine(lines)), f"{out}/quarantine")
    rows = catalog_rows(lines).dropDuplicates(list(CATALOG_POSITION))
    typed = rows.select(
        "dt", "file", "line_no", "item_id", "name", "status", "class_id", "class_name",
        F.col("n_fields").cast("int").alias("n_fields"),
    )
    return save_and_load(typed, f"{out}/catalog", partition_by=("dt",)).select(*typed.columns)


def parse_stock_chain(spark: SparkSession, root: str) -> DataFrame:
    """Typed stock chain: item, station, validity dates (null when not a real
    ``yyyy-MM-dd`` day) and whether the row is open; short lines written aside."""
    tables = InputTables(spark, root)
    lines = tables.stock_lines()
    out = run_dir(spark, "parse_stock_chain", root)
    save_table(quarantine.quarantine(quarantine.stock_quarantine(lines)), f"{out}/quarantine")
    rows = usable(lines, STOCK, keep=STOCK_POSITION).dropDuplicates(list(STOCK_POSITION))
    typed = rows.select(
        *STOCK_POSITION,
        "item_id",
        "station",
        strict_date("start").alias("start_date"),
        strict_date("stop").alias("stop_date"),
        (F.col("dp") == OPEN_PARTITION).alias("is_open"),
    )
    return save_and_load(typed, f"{out}/stock")


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line too short to parse, from the catalog, the stock chain and
    the saved text of an earlier run, written as one table."""
    tables = InputTables(spark, root)
    bad = quarantine.quarantine(
        quarantine.catalog_quarantine(tables.catalog_lines()),
        quarantine.stock_quarantine(tables.stock_lines()),
        quarantine.saved_quarantine(tables.saved_lines()),
    ).select(*quarantine.QUARANTINE_COLUMNS)
    out = run_dir(spark, "quarantine_malformed_lines", root)
    return save_and_load(bad.withColumn("n_fields", F.col("n_fields").cast("int")), f"{out}/quarantine")


def catalog_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day, every catalog line counted under the first rule it
    fails (too short, test keyword, bad class id, excluded status, unstocked),
    the lines kept and the distinct items they make."""
    tables = InputTables(spark, root)
    parsed = with_fields(tables.catalog_lines(), CATALOG, keep=("dt",))
    stocked = prepare.stocked_ids(open_stock_rows(tables.stock_lines())).withColumn("_stocked", F.lit(True))
    rows = parsed.withColumn("name", clean_name("name")).join(stocked, "item_id", "left")
    rule = (
        F.when(~CATALOG.accepts(F.col("n_fields")), "malformed")
        .when(F.col("name").contains(prepare.TEST_KEYWORD), "test_keyword")
        .when(~is_ascii_digits("class_id"), "bad_class")
        .when(F.col("status").eqNullSafe(prepare.EXCLUDED_STATUS), "status_4")
        .when(F.col("_stocked").isNull(), "unstocked")
        .otherwise("kept")
    )
    ruled = rows.withColumn("_rule", rule)
    counts = ruled.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        *[
            F.count(F.when(F.col("_rule") == r, 1)).alias(r)
            for r in ("malformed", "test_keyword", "bad_class", "status_4", "unstocked", "kept")
        ],
    )
    items = (
        ruled.where(F.col("_rule") == "kept")
        .select("dt", *ITEM_COLUMNS)
        .distinct()
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return counts.join(items, "dt", "left").select(
        "dt", "lines", "malformed", "test_keyword", "bad_class", "status_4", "unstocked", "kept",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
    )


def unstocked_catalog_items(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Valid catalog items of the day that no open stock line names."""
    t = DayTables(InputTables(spark, root), day)
    return prepare.drop_stocked(t.filtered_catalog(), open_stock_rows(t.stock_lines))


def conflicting_item_ids(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Item ids with two or more item rows on the day: rows, names, classes."""
    t = DayTables(InputTables(spark, root), day)
    per_id = t.items.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("name").alias("n_names"),
        F.count_distinct("class_id").alias("n_classes"),
    )
    return per_id.where(F.col("n_rows") >= 2)


def same_name_different_ids(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Cleaned names held by two or more item ids on the day."""
    t = DayTables(InputTables(spark, root), day)
    per_name = t.items.groupBy("name").agg(
        F.count_distinct("item_id").alias("n_ids"), F.count_distinct("class_id").alias("n_classes")
    )
    return per_name.where(F.col("n_ids") >= 2)


def stock_items_missing_from_catalog(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Item ids of open stock lines that no parseable catalog line of the day
    names: open lines per id (repeats counted) and distinct stations."""
    tables = InputTables(spark, root)
    catalog_lines = tables.catalog_lines()
    day = resolve_day(catalog_lines, day)
    listed = catalog_rows(snapshot_day(catalog_lines, day)).select("item_id").distinct()
    stock = open_stock_rows(tables.stock_lines())
    missing = stock.join(listed, "item_id", "left_anti")
    return missing.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("station").alias("n_stations")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for these jobs.

_OPEN_STOCK_SQL = """(SELECT string_split(line, chr(9)) AS f FROM stock_chain_lines
    WHERE dp = 'ACTIVE' AND dt = DATE '4712-12-31' AND end_date = DATE '4712-12-31')"""

PARSED_CATALOG_SQL = """SELECT DISTINCT dt, file, line_no, f[1] AS item_id, f[2] AS name, f[25] AS status,
  f[31] AS class_id, f[32] AS class_name, CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT dt, file, line_no, string_split(line, chr(9)) AS f FROM sku_snapshot_lines) WHERE len(f) >= 32"""

PARSED_STOCK_SQL = """SELECT DISTINCT dp, dt, end_date, file, line_no, f[4] AS item_id, f[5] AS station,
  CAST(try_strptime(f[7], '%Y-%m-%d') AS DATE) AS start_date,
  CAST(try_strptime(f[8], '%Y-%m-%d') AS DATE) AS stop_date, dp = 'ACTIVE' AS is_open
FROM (SELECT *, string_split(line, chr(9)) AS f FROM stock_chain_lines) WHERE len(f) >= 5"""

QUARANTINED_LINES_SQL = """SELECT DISTINCT source, partition, file, line_no, CAST(n_fields AS INTEGER) AS n_fields, line FROM (
  SELECT 'catalog' AS source, 'dt=' || strftime(dt, '%Y-%m-%d') AS partition, file, line_no,
         len(string_split(line, chr(9))) AS n_fields, line FROM sku_snapshot_lines
  UNION ALL
  SELECT 'stock', 'dp=' || dp || '/dt=' || strftime(dt, '%Y-%m-%d') || '/end_date=' || strftime(end_date, '%Y-%m-%d'),
         file, line_no, len(string_split(line, chr(9))), line FROM stock_chain_lines
  UNION ALL
  SELECT dir, dir, file, line_no, len(string_split(line, chr(9))), line FROM rerun_text_lines
  WHERE dir IN ('skuInfo', 'TFIDFout'))
WHERE (source = 'catalog' AND n_fields < 32) OR (source = 'stock' AND n_fields < 5)
   OR (source = 'skuInfo' AND n_fields <> 4) OR (source = 'TFIDFout' AND n_fields <> 3)"""

CATALOG_FILTER_AUDIT_SQL = r"""WITH stock_ids AS (SELECT DISTINCT f[4] AS item_id FROM """ + _OPEN_STOCK_SQL + r""" WHERE len(f) >= 5),
rows AS (
  SELECT dt, len(f) AS n, f[1] AS item_id, regexp_replace(f[2], '[,\n\t\r]', '', 'g') AS name,
         f[25] AS status, f[31] AS class_id, f[32] AS class_name
  FROM (SELECT dt, string_split(line, chr(9)) AS f FROM sku_snapshot_lines)),
ruled AS (
  SELECT *, CASE WHEN n < 32 THEN 'malformed'
                 WHEN contains(name, '测试') THEN 'test_keyword'
                 WHEN NOT regexp_full_match(class_id, '[0-9]+') THEN 'bad_class'
                 WHEN status = '4' THEN 'status_4'
                 WHEN item_id NOT IN (SELECT item_id FROM stock_ids) THEN 'unstocked'
                 ELSE 'kept' END AS rule
  FROM rows)
SELECT dt, count(*) AS lines,
  count(*) FILTER (WHERE rule = 'malformed') AS malformed,
  count(*) FILTER (WHERE rule = 'test_keyword') AS test_keyword,
  count(*) FILTER (WHERE rule = 'bad_class') AS bad_class,
  count(*) FILTER (WHERE rule = 'status_4') AS status_4,
  count(*) FILTER (WHERE rule = 'unstocked') AS unstocked,
  count(*) FILTER (WHERE rule = 'kept') AS kept,
  count(DISTINCT (item_id, name, class_id, class_name)) FILTER (WHERE rule = 'kept') AS items
FROM ruled GROUP BY dt"""

_DAY_CATALOG_SQL = r"""WITH day AS (SELECT max(dt) AS d FROM sku_snapshot_lines),
filtered AS (
  SELECT DISTINCT item_id, name, class_id, class_name FROM (
    SELECT f[1] AS item_id, regexp_replace(f[2], '[,\n\t\r]', '', 'g') AS name,
           f[25] AS status, f[31] AS class_id, f[32] AS class_name
    FROM (SELECT string_split(line, chr(9)) AS f FROM sku_snapshot_lines WHERE dt = (SELECT d FROM day))
    WHERE len(f) >= 32)
  WHERE NOT contains(name, '测试') AND regexp_full_match(class_id, '[0-9]+') AND status IS DISTINCT FROM '4'),
stock_ids AS (SELECT DISTINCT f[4] AS item_id FROM """ + _OPEN_STOCK_SQL + """ WHERE len(f) >= 5),
items AS (SELECT * FROM filtered WHERE item_id IN (SELECT item_id FROM stock_ids))
"""

UNSTOCKED_ITEMS_SQL = _DAY_CATALOG_SQL + "SELECT * FROM filtered WHERE item_id NOT IN (SELECT item_id FROM stock_ids)"

CONFLICTING_IDS_SQL = _DAY_CATALOG_SQL + """SELECT item_id, count(*) AS n_rows, count(DISTINCT name) AS n_names,
  count(DISTINCT class_id) AS n_classes FROM items GROUP BY item_id HAVING count(*) >= 2"""

SAME_NAME_IDS_SQL = _DAY_CATALOG_SQL + """SELECT name, count(DISTINCT item_id) AS n_ids, count(DISTINCT class_id) AS n_classes
FROM items GROUP BY name HAVING count(DISTINCT item_id) >= 2"""

STOCK_MISSING_FROM_CATALOG_SQL = """WITH listed AS (
  SELECT DISTINCT f[1] AS item_id FROM (
    SELECT string_split(line, chr(9)) AS f FROM sku_snapshot_lines
    WHERE dt = (SELECT max(dt) FROM sku_snapshot_lines)) WHERE len(f) >= 32)
SELECT f[4] AS item_id, count(*) AS n_lines, count(DISTINCT f[5]) AS n_stations
FROM """ + _OPEN_STOCK_SQL + """ WHERE len(f) >= 5 AND f[4] NOT IN (SELECT item_id FROM listed)
GROUP BY f[4]"""
