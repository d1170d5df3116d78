"""Filters in every order, against filtering the documents one step after the other."""

import re
from collections import Counter
from itertools import permutations

import numpy as np

from shelfgram.llm.filter_audit import failure_counts, steps_of_orders, survivors
from tests.llm.helpers import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(doc_id, text, before):
    words = WORD.findall(text)
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(i < doc_id for i in before[text]),
    }
    return {name for name, fails in checks.items() if fails}


def test_steps_equal_filtering_in_turn(spark):
    various = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", various, various, "SHOUTED " * 120, various + " 5%", prose(1, 20), prose(1, 20), "x " * 300_000, "A|B", "Ä" * 9 + "A", "Ä" * 8 + "A"]
    rows = [(i, t, lang) for i, (t, lang) in enumerate(zip(texts * 2, ["en", None, "de", "en", ""] * 5))]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 20, 2)] + [(1, None, None), (900, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' AS part", "1 AS words")
    marks = {i: (q, t) for i, q, t in labels}
    got = steps_of_orders(failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()

    before = {text: [i for i, t, _ in rows if (t or "") == text] for text in {t or "" for t in texts}}
    parts = {}
    for i, text, lang in rows:
        parts.setdefault(lang or "", []).append((failed(i, text or "", before), *marks.get(i, (0, 0))))
    want, removed = {}, Counter()
    for part, mine in parts.items():
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                redundant = sum(name in d[0] for d in mine) - len(out)
                alone = sum(d[0] == {name} for d in mine)
                want[part, "".join(order), step] = len(left), len(out), redundant, alone, sum(d[1] == 1 for d in out), sum(d[2] == 1 for d in out)
                removed[part, name] += len(out)
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in got} == want
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in got)


def test_every_subset_keeps_what_passes_it():
    cells = np.random.default_rng(3).integers(0, 50, (32, 2))
    for subset, kept in enumerate(survivors(cells)):
        assert (kept == sum(cells[m] for m in range(32) if not m & subset)).all()


def test_rows_without_ids_are_no_copies_and_an_empty_table_has_no_parts(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, lang string"
    counts = failure_counts(spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (5, "a", "en"), (5, "a", "en"), (6, "a", "en")], schema), labels)
    assert {r["mask"]: r["documents"] for r in counts.collect()} == {1: 4, 17: 1}
    assert steps_of_orders(failure_counts(spark.createDataFrame([], schema), labels)).count() == 0
