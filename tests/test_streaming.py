"""Streams: the final result equals the batch job, and a restart neither
loses nor repeats rows."""

import datetime as dt
import os
import tempfile

from shelfgram.plans.daily import items_from_lines, AllDayTables
from shelfgram.sources.tables import InputTables
from shelfgram.streaming import catalog_stream as S
from tests import fixtures


def test_restart_adds_only_new_rows(spark, data_dir):
    tables = InputTables(spark, os.path.join(data_dir, "sf0.001"))
    lines = tables.catalog_lines()
    root = tempfile.mkdtemp(prefix="shelfgram-stream-")
    src, out, ck = f"{root}/lines", f"{root}/items", f"{root}/ck"
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    first.write.mode("append").parquet(src)
    S.start_build_items(spark, S.line_stream(spark, src), tables.stock_lines(), out, ck).awaitTermination()
    after_first = spark.read.parquet(out).count()
    # the second half arrives, together with a second copy of the first half
    second.write.mode("append").parquet(src)
    first.write.mode("append").parquet(src)
    S.start_build_items(spark, S.line_stream(spark, src), tables.stock_lines(), out, ck).awaitTermination()
    got = spark.read.parquet(out).select("dt", "item_id", "name", "class_id", "class_name")
    want = AllDayTables(tables).items
    assert after_first <= got.count()
    assert got.count() == got.distinct().count()
    assert sorted(got.collect()) == sorted(want.collect())


def test_streamed_scores_use_saved_weights(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = S.stream_score_catalog(spark, root)
    day = items_from_lines(InputTables(spark, root).catalog_lines(), InputTables(spark, root).stock_lines(), None)
    assert got.count() == day.count()


def _two_arrivals(spark, tables, start, out, ck):
    lines = tables.catalog_lines()
    src = f"{out}-lines"
    first, second = lines.randomSplit([0.5, 0.5], seed=11)
    first.write.mode("append").parquet(src)
    start(S.line_stream(spark, src), ck).awaitTermination()
    second.write.mode("append").parquet(src)
    first.write.mode("append").parquet(src)
    start(S.line_stream(spark, src), ck).awaitTermination()


def test_restart_keeps_counts_weights_and_scores_exact(spark, data_dir):
    from shelfgram.plans.rerun import saved_weights
    from shelfgram.operators.scoring import score_items

    tables = InputTables(spark, os.path.join(data_dir, "sf0.001"))
    stock = tables.stock_lines()
    root = tempfile.mkdtemp(prefix="shelfgram-stream-")
    want = AllDayTables(tables)

    _two_arrivals(spark, tables, lambda s, ck: S.start_class_gram_counts(spark, s, stock, f"{root}/counts", ck),
                  f"{root}/c", f"{root}/c-ck")
    got = spark.read.parquet(f"{root}/counts").select("dt", "class_id", "gram", "cnt")
    assert sorted(got.collect()) == sorted(want.fit.counts.select("dt", "class_id", "gram", "cnt").collect())

    _two_arrivals(spark, tables, lambda s, ck: S.start_fit_weights(spark, s, stock, f"{root}/w", ck),
                  f"{root}/w", f"{root}/w-ck")
    got = {(r.dt, r.class_id, r.gram): r.tfidf for r in spark.read.parquet(f"{root}/w/weights").collect()}
    exp = {(r.dt, r.class_id, r.gram): r.tfidf for r in want.fit.weights.collect()}
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) < 1e-12 for k in exp)

    fixed = saved_weights(tables.saved_lines())
    _two_arrivals(spark, tables, lambda s, ck: S.start_score_catalog(spark, s, stock, fixed, f"{root}/s", ck),
                  f"{root}/s", f"{root}/s-ck")
    got = spark.read.parquet(f"{root}/s").select("dt", "item_id", "name", "class_id", "class_name", "score")
    exp = score_items(want.items, fixed, key=("dt", "item_id", "name", "class_id", "class_name"))
    assert got.count() == want.items.count()
    g = {tuple(r[:5]): r.score for r in got.collect()}
    e = {tuple(r[:5]): r.score for r in exp.select("dt", "item_id", "name", "class_id", "class_name", "score").collect()}
    assert g.keys() == e.keys() and all(abs(g[k] - e[k]) < 1e-12 for k in e)


def test_a_batch_rewrites_only_the_days_it_has_items_of(spark):
    root = tempfile.mkdtemp(prefix="shelfgram-stream-")
    src, out, ck = f"{root}/lines", f"{root}/counts", f"{root}/ck"
    stock = fixtures.stock_lines(spark, fixtures.GOLDEN_STOCK)

    def arrive(day, rows):
        fixtures.catalog_lines(spark, rows, day).write.mode("append").parquet(src)
        S.start_class_gram_counts(spark, S.line_stream(spark, src), stock, out, ck).awaitTermination()
        table = spark.read.parquet(out)
        counts = {(r.dt.day, r.class_id, r.gram): r.cnt for r in table.collect()}
        return counts, {f for f in table.inputFiles() if "2026-11-29" in f}

    first, files = arrive(dt.date(2026, 11, 29), [("1", "abab", "1", "10", "x")])
    assert first == {(29, "10", "ab"): 2, (29, "10", "ba"): 1} and files
    second, same = arrive(dt.date(2026, 11, 30), [("1", "ab", "1", "10", "x")])
    assert second == first | {(30, "10", "ab"): 1} and same == files
    third, changed = arrive(dt.date(2026, 11, 29), [("2", "ab", "1", "10", "x"), ("1", "abab", "1", "10", "x")])
    assert third == second | {(29, "10", "ab"): 3} and changed != files


def test_streams_without_lines_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], fixtures.LINE_SCHEMA).write.parquet(f"{tmp_path}/sku_snapshot_lines.parquet")
    spark.createDataFrame([], fixtures.STOCK_SCHEMA).write.parquet(f"{tmp_path}/stock_chain_lines.parquet")
    for job in (S.stream_build_items, S.stream_quarantine_malformed, S.stream_class_gram_counts, S.stream_fit_weights):
        assert job(spark, str(tmp_path)).isEmpty()
