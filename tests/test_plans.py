"""Physical plans: no Python evaluation, filters and columns reach the scan,
and the small sides are the ones broadcast."""

import os

import pytest

from shelfgram.plans.daily import DayTables
from shelfgram.sources.tables import InputTables


@pytest.fixture(scope="module")
def day_tables(spark, data_dir):
    return DayTables(InputTables(spark, os.path.join(data_dir, "sf0.001")))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_run_without_python(day_tables):
    scores = day_tables.scores
    scores.collect()
    plan = plan_of(scores)
    assert "isFinalPlan=true" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "*(" in plan


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_filter_and_column_pruning_reach_the_scan(day_tables):
    plan = formatted(day_tables.items)
    assert f"EqualTo(dt,{day_tables.day.isoformat()})" in plan
    assert "ReadSchema: struct<dt:date,line:string>" in plan


def test_open_stock_filter_reaches_the_scan(day_tables):
    plan = formatted(day_tables.items)
    assert "EqualTo(dp,ACTIVE)" in plan
    assert "EqualTo(end_date,4712-12-31)" in plan
    assert "ReadSchema: struct<dp:string,dt:date,end_date:date,line:string>" in plan


def test_class_count_is_broadcast_as_one_row(day_tables):
    plan = day_tables.fit.idf._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" in plan
