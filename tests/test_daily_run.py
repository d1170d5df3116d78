"""The daily run writes every stage, sets short lines aside, and a rerun
replaces its outputs instead of adding to them."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfgram.plans.daily import run_daily
from shelfgram.sources.delimited import read_delimited
from tests.fixtures import DAY, GOLDEN_CATALOG, GOLDEN_STOCK, catalog_line, catalog_lines, stock_lines


@pytest.fixture(scope="module")
def inputs(spark):
    catalog = catalog_lines(spark, GOLDEN_CATALOG)
    # made-up short lines: a catalog line with 31 fields and a stock line with 4
    short_catalog = spark.createDataFrame(
        [(DAY, "part-m-00001.lzo", 0, catalog_line("13", "短", "1", "10", "x", width=31))],
        catalog.schema,
    )
    stock = stock_lines(spark, GOLDEN_STOCK)
    short_stock = stock.limit(1).withColumn("line", F.lit("x\tx\tx\t1")).withColumn("line_no", F.lit(99).cast("bigint"))
    return catalog.unionByName(short_catalog), stock.unionByName(short_stock)


def test_stages_quarantine_text_and_rerun(spark, inputs):
    out = tempfile.mkdtemp(prefix="shelfgram-daily-")
    first = run_daily(spark, *inputs, DAY, out)
    scores = sorted(first.scores.collect())
    assert len(scores) == 9
    for stage in ("items", "counts", "tf", "idf", "weights", "scores"):
        assert spark.read.parquet(f"{out}/{stage}").count() > 0, stage
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.source, r.n_fields) for r in bad) == [("catalog", 31), ("stock", 4)]
    text = read_delimited(
        spark, f"{out}/scores_text",
        [("run_date", 0, "date"), ("item_id", 1), ("name", 2), ("class_id", 3), ("class_name", 4), ("score", 5, "double")],
        min_fields=6,
    )
    assert sorted(text.collect()) == scores
    assert spark.read.parquet(f"{out}/scores_rejected").count() == 0
    second = run_daily(spark, *inputs, DAY, out)
    assert sorted(second.scores.collect()) == scores
    assert spark.read.parquet(f"{out}/items").count() == 9
    assert read_delimited(spark, f"{out}/scores_text", [("item_id", 1)], min_fields=6).count() == 9


def test_missing_day_is_an_error(spark, inputs):
    with pytest.raises(ValueError):
        run_daily(spark, *inputs, None, tempfile.mkdtemp(prefix="shelfgram-daily-"))
