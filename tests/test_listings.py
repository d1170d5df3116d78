"""Substitutes and class phrases, against reference SQL and on small made-up names."""

import os
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shelfgram.operators import substitutes
from shelfgram.operators.phrases import complete_phrases, frequent_phrases
from shelfgram.operators.substitutes import most_similar_items
from shelfgram.plans import listings
from tests import fixtures
from tests.helpers import duckdb_over, frames_equal

ITEMS = "class_id string, item_id string, name string"
DAY = "2026-11-30"


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (listings.suggest_substitutes, listings.SUBSTITUTES_SQL),
    (listings.class_phrases, listings.CLASS_PHRASES_SQL),
])
def test_against_sql(spark, data_dir, name, job, sql):
    folder = os.path.join(data_dir, name)
    want = duckdb_over(folder, ("sku_snapshot_lines", "stock_chain_lines")).sql(sql).df()
    assert len(want)
    frames_equal(job(spark, folder, DAY).toPandas(), want)


def test_substitutes_rank_close_names_first(spark):
    offered = [("1", str(i), "abcdef") for i in (7, 3, 5, 9)] + [
        ("1", "9", "abcdefg"), ("1", "2", "xbcx"), ("2", "1", "abcdefg"), ("1", None, "abcdefg"), ("1", "4", None), ("1", "6", ""),
    ]
    asked = [("1", "-", "abcdefg"), ("1", "-", "bcx"), ("1", "-", "zz"), ("1", "-", "a"), ("1", "-", None), ("3", "-", "abcdef")]
    got = most_similar_items(spark.createDataFrame(asked, ITEMS), spark.createDataFrame(offered, ITEMS)).collect()
    ranks = {(r.name, r["rank"]): (r.item_id, round(r.jaccard, 6)) for r in got}
    assert ranks == {
        ("abcdefg", 1): ("9", 1.0), ("abcdefg", 2): ("3", round(5 / 6, 6)), ("abcdefg", 3): ("5", round(5 / 6, 6)),
        ("bcx", 1): ("2", round(2 / 3, 6)), ("bcx", 2): ("3", round(1 / 6, 6)), ("bcx", 3): ("5", round(1 / 6, 6)),
    }


def closest(name: str, offers: list, k: int = 3) -> list:
    """The closest ids by comparing the name with every offer."""
    def grams(text):
        return {text[i : i + 2] for i in range(len(text) - 1)}

    found = {}
    for other, item_id in offers:
        both = len(grams(name) & grams(other))
        if both:
            found[item_id] = max(found.get(item_id, 0), both / len(grams(name) | grams(other)))
    return sorted((-similar, item_id) for item_id, similar in found.items())[:k]


def made_up_names(rng: random.Random, n: int) -> list[str]:
    # Few letters, so that most names share an n-gram; some names are long.
    return ["".join(rng.choices("abcdefg𝒳", k=rng.choice([0, 1, 3, 5, 8, 12, 300]))) for _ in range(n)]


def test_substitutes_compare_blocks_of_names(spark, monkeypatch):
    monkeypatch.setattr(substitutes, "ASKED_PER_BLOCK", 20)
    monkeypatch.setattr(substitutes, "OFFERED_PER_BLOCK", 30)
    rng = random.Random(5)
    offered = [(str(rng.randrange(2)), str(rng.randrange(90)), name) for name in made_up_names(rng, 200)]
    asked = [(str(i % 3), "-", name) for i, name in enumerate(made_up_names(rng, 100))]
    found = most_similar_items(spark.createDataFrame(asked, ITEMS), spark.createDataFrame(offered, ITEMS))
    assert "FlatMapCoGroups" in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.class_id, r.name, r["rank"]): (-r.jaccard, r.item_id) for r in found.collect()}
    assert got == {
        (c, name, rank): best for c, _, name in asked
        for rank, best in enumerate(closest(name, [(o, i) for d, i, o in offered if d == c]), 1)
    }


def test_closest_names_over_several_tables(monkeypatch):
    monkeypatch.setattr(substitutes, "WIDTH", 64)
    rng = random.Random(6)
    # Wide alphabets give one name more n-grams than a byte can count.
    wide = "".join(map(chr, range(0x4E00, 0x4E00 + 400)))
    offers = [(name, rng.randrange(200)) for name in [*made_up_names(rng, 500), wide, wide[:300]]]
    asked = [*made_up_names(rng, 50), wide, wide[50:]]
    names, ids = zip(*offers)
    best, best_ids = substitutes._closest_in_block(pa.chunked_array([asked]), pa.chunked_array([names]), np.array(ids), 3, 2)
    got = [[(-s, i) for s, i in zip(*row) if i >= 0] for row in zip(best.tolist(), best_ids.tolist())]
    assert got == [closest(name, offers) for name in asked]


def test_phrases_count_ids_once(spark):
    long = "the very same long name of forty-six characters"
    rows = [("1", f"a{i}", f"{i}green tea{i}") for i in range(5)] + [("1", "a0", "green tea, green tea"), ("1", None, "green tea")]
    rows += [("2", f"b{i}", long) for i in range(6)] + [("2", "b9", "green"), ("2", "b8", None), ("2", "b7", "")]
    rows += [("3", f"c{i}", "ab") for i in range(4)]
    got = complete_phrases(frequent_phrases(spark.createDataFrame(rows + rows, ITEMS))).collect()
    assert {tuple(r) for r in got} == {("1", "green tea", 5, 5), ("2", long, 6, 6)}


def test_phrases_of_very_long_names(spark):
    long = "".join(chr(0x4E00 + i * 7 % 5000) for i in range(120))
    rows = [("1", str(i), chr(97 + i) + long) for i in range(5)]
    got = complete_phrases(frequent_phrases(spark.createDataFrame(rows, ITEMS))).collect()
    assert [tuple(r) for r in got] == [("1", long, 5, 5)]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], fixtures.LINE_SCHEMA).write.parquet(f"{tmp_path}/sku_snapshot_lines.parquet")
    spark.createDataFrame([], fixtures.STOCK_SCHEMA).write.parquet(f"{tmp_path}/stock_chain_lines.parquet")
    for job in (listings.suggest_substitutes, listings.class_phrases):
        assert partial(job, day=DAY)(spark, str(tmp_path)).isEmpty()
