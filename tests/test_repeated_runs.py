"""Runs that come late, come again or come up empty, and ties between classes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfgram.operators.classify import best_class_per_name
from shelfgram.plans import daily
from shelfgram.plans.daily import AllDayTables
from shelfgram.sources.delimited import read_delimited
from shelfgram.sources.tables import InputTables
from shelfgram.streaming import catalog_stream


def test_lines_of_an_old_day_still_count(spark, data_dir):
    tables = InputTables(spark, os.path.join(data_dir, "sf0.001"))
    root = tempfile.mkdtemp(prefix="shelfgram-late-")
    lines = tables.catalog_lines().where("dt = '2026-11-30'")
    old = lines.withColumn("dt", F.date_sub("dt", 10))
    for arrival in (lines, old):
        arrival.write.mode("append").parquet(f"{root}/lines")
        stream = catalog_stream.line_stream(spark, f"{root}/lines")
        catalog_stream.start_build_items(spark, stream, tables.stock_lines(), f"{root}/items", f"{root}/ck").awaitTermination()
    days = {str(r["dt"]): r["count"] for r in spark.read.parquet(f"{root}/items").groupBy("dt").count().collect()}
    assert len(days) == 2 and days["2026-11-20"] == days["2026-11-30"] > 0


def test_a_day_without_items_replaces_its_earlier_rows(spark, data_dir):
    root = tempfile.mkdtemp(prefix="shelfgram-days-")
    tables = InputTables(spark, os.path.join(data_dir, "sf0.001"))
    for name, table in (("sku_snapshot_lines", tables.catalog_lines()), ("stock_chain_lines", tables.stock_lines())):
        table.write.parquet(f"{root}/{name}.parquet")
    assert daily.backfill_daily_scores(spark, root).where("run_date = '2026-11-29'").count() > 0
    short = tables.catalog_lines().where("dt = '2026-11-29'").withColumn("line", F.lit("x"))
    short.write.mode("overwrite").parquet(f"{root}/sku_snapshot_lines.parquet")
    again = daily.backfill_daily_scores(spark, root)
    assert again.where("run_date = '2026-11-29'").count() == 0
    assert again.where("run_date = '2026-11-30'").count() == AllDayTables(tables).items.where("dt = '2026-11-30'").count()


def test_small_weights_are_no_ties_and_equal_ones_go_to_the_smallest_class(spark):
    names = spark.createDataFrame([("abc",)], "name string")
    rows = [("1", "ab", 1e-13), ("2", "ab", 4e-13), ("3", "bc", 4e-13)]
    best = best_class_per_name(names, spark.createDataFrame(rows, "class_id string, gram string, tfidf double"))
    assert best.first()["predicted_class_id"] == "2"


def test_a_count_fails_on_a_short_line(spark):
    folder = tempfile.mkdtemp(prefix="shelfgram-short-")
    spark.createDataFrame([("a\tb",), ("a",)], "value string").coalesce(1).write.text(f"{folder}/text")
    with pytest.raises(Exception, match="fewer than 2 fields"):
        read_delimited(spark, f"{folder}/text", [("x", 0), ("y", 1)]).count()
