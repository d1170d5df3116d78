"""The hand-computed case: expected weights and scores follow from the
formulas (tf = cnt / class total, idf = log10(N / (1 + occ)))."""

from dataclasses import replace

import pytest

from shelfgram.plans.daily import DEFAULT_OPTIONS, fit_items, items_from_lines, score_fitted
from tests.fixtures import DAY, GOLDEN_CATALOG, GOLDEN_STOCK, catalog_lines, stock_lines

EXPECTED_WEIGHTS = {
    ("030", "哈哈"): 0.0,
    ("10", "果汁"): 0.020823123,
    ("10", "红苹"): 0.050171666,
    ("10", "苹果"): -0.048455007,
    ("10", "青苹"): 0.050171666,
    ("20", " 汁"): 0.050171666,
    ("20", "可可"): 0.041646246,
    ("20", "果汁"): 0.020823123,
    ("20", "橙 "): 0.050171666,
    ("20", "苹果"): -0.016151669,
}

# (item_id, name, class_id) -> (default, one_class_per_gram, basis="classes")
EXPECTED_SCORES = {
    ("1", "红苹果", "10"): (0.001716659, 0.050171666, 0.112641034),
    ("2", "青苹果", "10"): (0.001716659, 0.050171666, 0.112641034),
    ("3", "苹果汁", "10"): (-0.027631884, 0.0, 0.083292491),
    ("3", "苹果汁", "20"): (0.004671454, 0.004671454, 0.041646246),
    ("4", "橙 汁", "20"): (0.100343332, 0.100343332, 0.100343332),
    ("5", "哈哈哈哈", "030"): (0.0, 0.0, 0.903089987),
    ("6", "米", "30"): (0.0, 0.0, 0.0),
    ("7", "可可可", "20"): (0.083292491, 0.083292491, 0.200686664),
    ("8", "", "20"): (0.0, 0.0, 0.0),
}


@pytest.fixture(scope="module")
def inputs(spark):
    return catalog_lines(spark, GOLDEN_CATALOG), stock_lines(spark, GOLDEN_STOCK)


def _scores(spark, inputs, **changes):
    options = replace(DEFAULT_OPTIONS, **changes)
    items = items_from_lines(*inputs, DAY, options)
    fit = fit_items(items, options)
    rows = score_fitted(items, fit.weights, DAY, options).collect()
    return {(r.item_id, r.name, r.class_id): r.score for r in rows}, fit


def test_items_and_class_count(spark, inputs):
    items = items_from_lines(*inputs, DAY)
    assert items.count() == 9
    assert fit_items(items).n_classes.first()["n_classes"] == 4


def test_default_weights(spark, inputs):
    _, fit = _scores(spark, inputs)
    got = {(r.class_id, r.gram): r.tfidf for r in fit.weights.collect()}
    assert got.keys() == EXPECTED_WEIGHTS.keys()
    for k, v in EXPECTED_WEIGHTS.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_tf_sums_to_one_per_class(spark, inputs):
    _, fit = _scores(spark, inputs)
    sums = {r.class_id: r.s for r in fit.tf.groupBy("class_id").agg({"tf": "sum"}).withColumnRenamed("sum(tf)", "s").collect()}
    assert sums.keys() == {"030", "10", "20"}
    assert all(abs(s - 1.0) < 1e-12 for s in sums.values())


@pytest.mark.parametrize(
    "changes,column",
    [({}, 0), ({"one_class_per_gram": True}, 1), ({"basis": "classes"}, 2)],
)
def test_scores(spark, inputs, changes, column):
    got, _ = _scores(spark, inputs, **changes)
    assert got.keys() == EXPECTED_SCORES.keys()
    for k, v in EXPECTED_SCORES.items():
        assert got[k] == pytest.approx(v[column], abs=1e-9), k


def test_require_station(spark, inputs):
    got, fit = _scores(spark, inputs, require_station=True)
    assert len(got) == 8 and ("5", "哈哈哈哈", "030") not in got
    assert fit.n_classes.first()["n_classes"] == 3


def test_repeated_input_changes_nothing(spark, inputs):
    catalog, stock = inputs
    base, _ = _scores(spark, inputs)
    doubled, _ = _scores(spark, (catalog.unionByName(catalog), stock.unionByName(stock)))
    assert doubled.keys() == base.keys()
    for k in base:
        assert doubled[k] == pytest.approx(base[k], abs=1e-12)


def test_zero_length_ngrams_rejected(spark, inputs):
    with pytest.raises(ValueError):
        replace(DEFAULT_OPTIONS, n=0)


def test_repartitioned_input_changes_nothing(spark, inputs):
    catalog, stock = inputs
    base, _ = _scores(spark, inputs)
    for parts in (1, 7):
        got, _ = _scores(spark, (catalog.repartition(parts), stock.repartition(parts)))
        assert got.keys() == base.keys()
        assert all(got[k] == pytest.approx(base[k], abs=1e-12) for k in base)
