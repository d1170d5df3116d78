"""Item versions, stock periods, refits from changes, published runs and listing groups on
small hand-made tables. All names and ids are made up for the tests."""

import datetime as dt
import glob
import os

import pytest

from shelfgram.operators.components import connected_components
from shelfgram.operators.history import day_runs, in_period, merged_periods
from shelfgram.operators.similarity import listing_groups
from shelfgram.operators.suggest import fit_name_classes, likeliest_class
from shelfgram.plans import daily, history, publish
from tests import fixtures
from tests.helpers import duckdb_over, frames_equal

ITEMS = "item_id string, name string, class_id string, class_name string"
DAY, DAY_BEFORE = "2026-11-30", "2026-11-29"


def date(text):
    return dt.date.fromisoformat(text) if text else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_jobs_over_all_days(spark, folder):
    con = duckdb_over(folder, ("sku_snapshot_lines", "stock_chain_lines"))
    frames_equal(history.item_history(spark, folder).toPandas(), con.sql(history.ITEM_HISTORY_SQL).df())
    frames_equal(history.item_stock_periods(spark, folder).toPandas(), con.sql(history.ITEM_STOCK_PERIODS_SQL).df())
    frames_equal(
        history.refit_from_changes(spark, folder, DAY_BEFORE, DAY).toPandas(), con.sql(history.refit_from_changes_sql(DAY_BEFORE, DAY)).df()
    )
    frames_equal(history.backfill_scores_as_of(spark, folder).toPandas(), con.sql(history.backfill_as_of_sql([DAY_BEFORE, DAY])).df())


def test_a_day_is_backfilled_as_it_is_scored_alone(spark, folder):
    alone = daily.score_catalog_as_of(spark, folder, DAY_BEFORE).toPandas()
    history.backfill_scores_as_of(spark, folder)
    again = history.backfill_scores_as_of(spark, folder, [DAY_BEFORE]).where(f"run_date = '{DAY_BEFORE}'").toPandas()
    frames_equal(again, alone)


def test_unchanged_days_change_no_counts(spark, folder):
    same = history.refit_from_changes(spark, folder, DAY, DAY)
    assert same.where("added <> 0 OR removed <> 0").isEmpty() and not same.isEmpty()


def test_a_version_that_returns_is_a_new_run(spark):
    days = spark.createDataFrame([(date(f"2026-01-{d:02}"),) for d in (1, 2, 5, 9)], "dt date")
    rows = [("a", 1), ("a", 2), ("a", 5), ("b", 1), ("b", 5), ("b", 5), (None, 9)]
    seen = spark.createDataFrame([(k, date(f"2026-01-{d:02}")) for k, d in rows], "k string, dt date")
    got = {(r.k, r.first_day.day, r.last_day.day) for r in day_runs(seen, ["k"], days).collect()}
    assert got == {("a", 1, 5), ("b", 1, 1), ("b", 5, 5), (None, 9, 9)}


def test_spans_that_touch_make_one_period(spark):
    spans = [
        ("a", "s1", "2026-01-01", "2026-01-05"), ("a", "s2", "2026-01-05", "2026-01-07"), ("a", "s1", "2026-01-02", "2026-01-03"),
        ("a", None, "2026-01-08", None), ("a", "s1", "2026-02-01", "2026-02-02"), ("b", "s1", "2026-01-05", "2026-01-05"),
    ]
    rows = spark.createDataFrame([(k, s, date(x), date(y)) for k, s, x, y in spans], "k string, s string, start date, stop date")
    periods = merged_periods(rows, "k", "s")
    got = {(r.k, str(r.start_date), str(r.end_date), r.members) for r in periods.collect()}
    assert got == {("a", "2026-01-01", "2026-01-07", 2), ("a", "2026-01-08", "None", 2)}
    days = spark.createDataFrame([("a", date(f"2026-01-{d:02}")) for d in (1, 6, 7, 8, 30)], "k string, dt date")
    assert sorted(r.dt.day for r in in_period(days, periods, "k").collect()) == [1, 6, 8, 30]


def test_long_chains_and_hubs_are_one_component(spark):
    links = [("x", i, i + 1) for i in range(300)] + [("x", 1000, 1001 + i) for i in range(500)] + [("y", 5, 4), ("y", 4, 4), ("y", None, 1)]
    table = spark.createDataFrame(links, "g string, a long, b long").repartition(5)
    got = {(r.g, r.node): r.component for r in connected_components(table, ["g"]).collect()}
    want = {("x", i): 0 for i in range(301)} | {("x", 1000 + i): 1000 for i in range(501)} | {("y", 4): 4, ("y", 5): 4}
    assert got == want


def test_listing_groups_against_all_pairs(spark):
    names = ["红富士苹果新鲜水果5斤装", "红富士苹果新鲜水果5斤", "红富士苹果新鲜水果5斤裝!", "青苹果", "青苹果", "米", "米", "全脂牛奶一升", ""]
    rows = [(f"{i:02}", name, c, "") for i, name in enumerate(names) for c in ("1", "2")] + [("03", "全脂牛奶一升", "1", "")]
    rows += [(f"s{i:03}", "同名的商品", "3", "") for i in range(200)]
    items = spark.createDataFrame(rows, ITEMS)
    grams = {n: {n[i : i + 2] for i in range(len(n) - 1)} for _, n, _, _ in rows}
    group = {(c, i): i for i, _, c, _ in rows}
    links = [
        ((c, i), (d, j)) for i, n, c, _ in rows for j, m, d, _ in rows
        if c == d and i < j and grams[n] and grams[m] and len(grams[n] & grams[m]) >= 0.8 * len(grams[n] | grams[m])
    ]
    for _ in range(len(names)):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    linked = {x for link in links for x in link}
    got = {(r.class_id, r.item_id): r.group_id for r in listing_groups(items).collect()}
    assert got == {x: group[x] for x in linked}
    assert {r.n_items for r in listing_groups(items).where("class_id = '3'").collect()} == {200}


def test_suggested_classes_follow_names_and_shares(spark):
    rows = [(str(i), "鲜牛奶", "10", "") for i in range(3)] + [("7", "牛肉干", "9", ""), ("8", "猪肉干", "9", ""), ("9", "x", "8", "")]
    known = fit_name_classes(spark.createDataFrame(rows, ITEMS))
    asked = spark.createDataFrame([("酸牛奶",), ("鸡肉干",), ("unseen",), ("奶",), ("",), (None,), ("鸡肉干",)], "name string")
    assert {r.name: r.suggested_class_id for r in likeliest_class(asked, known).collect()} == {"酸牛奶": "10", "鸡肉干": "9", "unseen": "10"}
    nothing = fit_name_classes(spark.createDataFrame([], ITEMS))
    assert {r.suggested_class_id for r in likeliest_class(asked, nothing).collect()} == {None}


def test_a_failed_run_leaves_the_published_one(spark, tmp_path, monkeypatch):
    inputs = fixtures.catalog_lines(spark, fixtures.GOLDEN_CATALOG), fixtures.stock_lines(spark, fixtures.GOLDEN_STOCK)
    first = publish.publish_run(spark, *inputs, fixtures.DAY, str(tmp_path)).collect()
    assert {r.stage for r in first} == set(publish.LISTED_STAGES) and len({r.path for r in first}) == 5
    rows = {r.stage: r.n_rows for r in first}
    assert rows["TFout"] == rows["TFIDFout"] >= rows["IDFout"] > 0 and rows["skuout"] == rows["skuInfo"] > 0

    def fail(*_, **__):
        raise OSError("disk full")

    monkeypatch.setattr(daily.delimited, "write_delimited", fail)
    with pytest.raises(OSError):
        publish.publish_run(spark, *inputs, fixtures.DAY, str(tmp_path))
    assert publish.published_run(spark, str(tmp_path), fixtures.DAY).collect() == first


def write_lzo(lines, path, by):
    columns = [*by, "line"]
    lines.select(columns).write.partitionBy(*by).option("compression", "io.airlift.compress.lzo.LzopCodec").text(path)


def test_run_from_compressed_text(spark, tmp_path):
    catalog = fixtures.catalog_lines(spark, fixtures.GOLDEN_CATALOG)
    stock = fixtures.stock_lines(spark, fixtures.GOLDEN_STOCK)
    write_lzo(catalog.unionByName(catalog.selectExpr("date'2026-11-29' AS dt", "file", "line_no", "'torn' AS line")), str(tmp_path / "catalog"), ["dt"])
    write_lzo(stock, str(tmp_path / "stock"), ["dp", "dt", "end_date"])
    (tmp_path / "catalog" / "dt=2026-11-30" / "part-0.lzo.index").write_bytes(b"\0\1 no text\n")
    inputs = str(tmp_path / "catalog"), str(tmp_path / "stock")
    got = publish.run_from_text(spark, *inputs, fixtures.DAY, str(tmp_path / "out"))
    want = daily.run_daily(spark, catalog, stock, fixtures.DAY, str(tmp_path / "lines"))
    frames_equal(got.scores.toPandas(), want.scores.toPandas())
    assert spark.read.parquet(got.path("quarantine")).isEmpty()

    file = max(glob.glob(str(tmp_path / "catalog" / "dt=2026-11-30" / "*.lzo")), key=os.path.getsize)
    with open(file, "r+b") as f:
        f.truncate(os.path.getsize(file) - 5)
    for side in glob.glob(str(tmp_path / "catalog" / "dt=2026-11-30" / ".*.crc")):
        open(side, "wb").close()
    with pytest.raises(Exception, match="FAILED_READ_FILE|truncated|EOF"):
        publish.run_from_text(spark, *inputs, fixtures.DAY, str(tmp_path / "again"))
