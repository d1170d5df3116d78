"""Tab-separated text and LZO: reading by position, writing without quoting,
rejecting what the format cannot hold, and partitions."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfgram.plans.daily import open_stock_rows
from shelfgram.sources import delimited
from shelfgram.sources.lines import CATALOG, malformed, snapshot_day, usable
from shelfgram.sources.tables import load_table, save_and_load
from tests.fixtures import DAY, catalog_line


def scratch():
    return tempfile.mkdtemp(prefix="shelfgram-io-")


def write_lines(spark, path, lines, compression=None):
    df = spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1)
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", delimited.LZOP_CODEC)
    writer.text(path)


COLUMNS = [("item_id", 0), ("name", 1), ("class_id", 30)]


def test_short_line_fails_or_is_dropped(spark):
    path = os.path.join(scratch(), "catalog")
    write_lines(spark, path, [catalog_line("1", "a", "1", "10", "x"), catalog_line("2", "b", "1", "10", "x", width=31)])
    with pytest.raises(PySparkException):
        delimited.read_delimited(spark, path, COLUMNS, min_fields=32).collect()
    kept = delimited.read_delimited(spark, path, COLUMNS, min_fields=32, on_malformed="drop").collect()
    assert [r.item_id for r in kept] == ["1"]


def test_round_trip_keeps_spaces_quotes_and_empty_fields(spark):
    rows = [(" lead", "trail ", 'a "quoted" name', "", 1.0e-4), ("x", "，", "'", " ", -4.5e-5)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, w double")
    path = os.path.join(scratch(), "text")
    rejected = delimited.write_delimited(df, path)
    assert rejected.count() == 0
    back = delimited.read_delimited(
        spark, path, [("a", 0), ("b", 1), ("c", 2), ("d", 3), ("w", 4, "double")], min_fields=5
    )
    assert sorted(back.collect()) == sorted(df.collect())


def test_values_with_tab_cr_lf_are_rejected(spark):
    df = spark.createDataFrame([("ok", "fine"), ("bad\tone", "x"), ("cr\r", "y"), ("z", "lf\n")], "a string, b string")
    path = os.path.join(scratch(), "text")
    rejected = delimited.write_delimited(df, path)
    assert rejected.count() == 3
    assert [r.value for r in spark.read.text(path).collect()] == ["ok\tfine"]


def test_scientific_double_parses(spark):
    path = os.path.join(scratch(), "w")
    write_lines(spark, path, ["10\tab\t1.0E-4"])
    row = delimited.read_delimited(spark, path, [("w", 2, "double")]).first()
    assert row.w == pytest.approx(0.0001)


def test_partition_filters_skip_other_days_and_closed_stock(spark):
    root = scratch()
    for day in ("2026-11-29", "2026-11-30"):
        write_lines(spark, f"{root}/catalog/dt={day}", [catalog_line(day[-2:], "n", "1", "10", "c")])
    write_lines(spark, f"{root}/stock/dp=ACTIVE/dt=4712-12-31/end_date=4712-12-31", ["x\tx\tx\t30\ts1"])
    write_lines(spark, f"{root}/stock/dp=HISTORY/dt=2026-11-01/end_date=2026-11-01", ["x\tx\tx\t29\ts1"])
    catalog = delimited.read_text_lines(spark, f"{root}/catalog")
    day = snapshot_day(catalog, DAY)
    assert [r.item_id for r in usable(day, CATALOG).collect()] == ["30"]
    stock = delimited.read_text_lines(spark, f"{root}/stock")
    assert [r.item_id for r in open_stock_rows(stock).collect()] == ["30"]
    only = delimited.read_text_lines(spark, f"{root}/catalog", partition_filter=F.col("dt") == F.lit(DAY))
    unnumbered = snapshot_day(delimited.read_text_lines(spark, f"{root}/catalog", numbered=False), DAY)
    assert [r.line_no for r in only.collect()] == [0] and [r.line_no for r in unnumbered.collect()] == [None]
    for lines in (only, unnumbered):
        plan = lines._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        assert scans and all("PartitionFilters: [isnotnull(dt" in line for line in scans)


def test_lzo_round_trip_ignores_index_files(spark):
    root = scratch()
    lines = [f"{i}\tline {i}\t" for i in range(50)]
    write_lines(spark, f"{root}/d", lines, compression="lzo")
    with open(f"{root}/d/part-00000.lzo.index", "wb") as f:
        f.write(b"\x00\x01\x02 not text")
    back = delimited.read_text_lines(spark, f"{root}/d", compression="lzo").orderBy("line_no").collect()
    assert [r.line for r in back] == lines
    assert [r.line_no for r in back] == list(range(50))
    assert all(r.file.endswith(".lzo") for r in back)


def test_compressed_fields_by_position(spark):
    path = os.path.join(scratch(), "c")
    write_lines(spark, path, ["10\t\t0.5", "11\tab\t-4.5E-5\t", "short"], compression="lzo")
    columns = [("weight", 2, "double"), ("gram", 1)]
    got = delimited.read_compressed(spark, path, columns, on_malformed="drop").collect()
    assert sorted(map(tuple, got)) == [(-4.5e-5, "ab"), (0.5, "")]
    with pytest.raises(Exception, match="fewer than 3 fields"):
        delimited.read_compressed(spark, path, columns).count()


def test_line_numbers_of_plain_text(spark):
    root = scratch()
    write_lines(spark, f"{root}/t", ["a", "b\rstill b", "c"])
    back = delimited.read_text_lines(spark, f"{root}/t").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in back] == [(0, "a"), (1, "b\rstill b"), (2, "c")]


def test_union_sources_tags_directories(spark):
    root = scratch()
    write_lines(spark, f"{root}/skuInfo", ["1\tn\t10\tc"])
    write_lines(spark, f"{root}/TFIDFout", ["10\tab\t0.5"])
    got = {(r.source, r.line) for r in delimited.union_sources(spark, [f"{root}/skuInfo", f"{root}/TFIDFout"]).collect()}
    assert got == {("skuInfo", "1\tn\t10\tc"), ("TFIDFout", "10\tab\t0.5")}


def test_stage_table_round_trip(spark):
    df = spark.createDataFrame([("a", 1.5)], "k string, v double")
    path = os.path.join(scratch(), "stage")
    assert save_and_load(df, path).collect() == df.collect()
    df2 = spark.createDataFrame([("b", 2.5)], "k string, v double")
    save_and_load(df2, path)
    assert load_table(spark, path).collect() == df2.collect()


def test_malformed_counts_trailing_empty_field(spark):
    line = "\t".join(["x"] * 31) + "\t"
    df = spark.createDataFrame([(DAY, "f", 0, line), (DAY, "f", 1, "no tabs")], "dt date, file string, line_no bigint, line string")
    assert malformed(df, CATALOG).count() == 1
    assert usable(df, CATALOG).select(F.col("class_name")).first().class_name == ""


def test_save_and_load_several_tables(spark):
    from shelfgram.sources.tables import load_tables, save_tables

    root = scratch()
    tables = {"items": spark.createDataFrame([("1", "n")], "item_id string, name string"),
              "idf": spark.createDataFrame([("ab", -0.5)], "gram string, idf double")}
    save_tables(tables, root)
    back = load_tables(spark, root, ["items", "idf"])
    assert {k: v.collect() for k, v in back.items()} == {k: v.collect() for k, v in tables.items()}
