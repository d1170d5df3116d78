"""Weights too large to broadcast: no row for each pair of a name and a class is sent, and no
row for each n-gram of an item."""

import random
import re
from collections import Counter

import pytest

from shelfgram import ITEM_COLUMNS
from shelfgram.operators import classify, scoring, suggest
from shelfgram.operators.joins import MAX_BROADCAST_ROWS_SETTING
from shelfgram.operators.weights import fit_weights

WEIGHTS = "class_id string, gram string, tfidf double"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def grams(name: str) -> Counter:
    return Counter(name[i : i + 2] for i in range(len(name) - 1))


def made_up(seed: int):
    rng = random.Random(seed)
    names = {"".join(rng.choices("abcde𝒳", k=rng.randrange(9))) for _ in range(300)}
    # Quarters add up exactly, so that equal scores are equal here too.
    weights = {(str(c), a + b): rng.randrange(-6, 3) / 4 for c in range(150) for a in "abcd𝒳" for b in "abcd𝒳" if rng.random() < 0.1}
    return sorted(names), weights


def test_best_class_without_pairs_of_names_and_classes(spark, monkeypatch):
    monkeypatch.setattr(classify, "WEIGHTS_PER_BLOCK", 150)
    names, weights = made_up(1)
    best = classify.best_class_per_name(
        spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(*k, w) for k, w in weights.items()], WEIGHTS)
    )
    assert "Join" not in plan(best)
    want = {}
    for name in names:
        scores = {
            c: sum(k * weights.get((c, g), 0) for g, k in grams(name).items())
            for c in {c for c, g in weights if g in grams(name)}
        }
        if scores:
            want[name] = min((-s, c) for c, s in scores.items())
    assert {r.name: (-r.best_score, r.predicted_class_id) for r in best.collect()} == want


def test_scores_without_a_row_for_each_gram(spark, monkeypatch):
    monkeypatch.setattr(scoring, "ITEMS_PER_PART", 20)
    names, weights = made_up(2)
    items = spark.createDataFrame([(str(i), n, str(i % 7 * 30), "c") for i, n in enumerate([*names, None])], [*ITEM_COLUMNS])
    fitted = spark.createDataFrame([(*k, w) for k, w in weights.items()], WEIGHTS)
    scored = scoring.score_against(items, fitted, small=False)
    assert not re.search(r"hashpartitioning\([^)]*gram", plan(scored))
    assert sorted(scored.collect()) == sorted(scoring.score_items(items, fitted).collect())


def test_scores_of_many_days_with_weights_fitted_on_the_same_items(spark):
    names, _ = made_up(3)
    items = spark.createDataFrame([(i % 2, str(i), n, str(i % 3), "c") for i, n in enumerate(names)], ["dt", *ITEM_COLUMNS]).checkpoint()
    fitted = fit_weights(items, by=["dt"]).weights.checkpoint()
    got, want = (
        {tuple(r)[:-1]: r.score for r in scoring.score_against(items, fitted, small, by=["dt"]).collect()} for small in (False, True)
    )
    assert len(got) == len(names) and got == pytest.approx(want)


def test_suggested_class_without_pairs_of_names_and_classes(spark):
    items = spark.createDataFrame([("酸奶", "1"), ("酸牛奶", "1"), ("鸡肉", "2")], "name string, class_id string")
    suggested = suggest.likeliest_class(items, suggest.fit_name_classes(items))
    assert not re.search(r"Join[^\n]*gram|hashpartitioning\([^)]*gram", plan(suggested))
    assert {r.name: r.suggested_class_id for r in suggested.collect()} == {"酸奶": "1", "酸牛奶": "1", "鸡肉": "2"}


def test_predicted_classes_do_not_depend_on_the_broadcast_limit(spark):
    names, weights = made_up(4)
    items = spark.createDataFrame([(str(i), n, str(i % 150), "c") for i, n in enumerate(names)], [*ITEM_COLUMNS])
    fitted = spark.createDataFrame([(*k, w) for k, w in weights.items()], WEIGHTS)
    small = classify.predict_classes(items, fitted).collect()
    spark.conf.set(MAX_BROADCAST_ROWS_SETTING, "0")
    try:
        predicted = classify.predict_classes(items, fitted)
        assert not re.search(r"hashpartitioning\([^)]*gram", plan(predicted))
        assert {*predicted.collect()} == {*small}
    finally:
        spark.conf.unset(MAX_BROADCAST_ROWS_SETTING)
