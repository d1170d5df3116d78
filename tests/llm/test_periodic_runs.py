"""Periodic runs against a comparison of all words with all distances."""

import random

from shelfgram.llm.periodic_runs import with_periodic_runs
from tests.llm.helpers import documents, texts


def runs_of(words):
    """(start, length, period) of every run, by trying each period everywhere."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(12, 2 * period):
                found.setdefault((start, stop + period - start), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def words_of(seed):
    chance = random.Random(seed)
    words = [f"é{chance.randrange(chance.choice([1, 2, 3, 30]))}" for _ in range(chance.choice([1, 11, 12, 40, 200]))]
    if seed % 2:
        start, period = chance.randrange(len(words)), chance.randrange(1, 30)
        words = [word if i < start else words[start + (i - start) % period] if start + period < len(words) else word for i, word in enumerate(words)]
    return words


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rows = {i: "\t ".join(words_of(i)) + "\n" * (i % 3) for i in range(400)}
    got = {r.doc_id: r for r in with_periodic_runs(documents(spark, rows)).collect()}
    assert set(got) == set(rows)
    for i, text in rows.items():
        want = runs_of(text.split())
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == collapsed(text.split(), want)


def test_nulls_copies_and_long_documents(spark):
    rows = texts() | {70: "la " * 200_000, 71: "la la " * 12, 72: "ab " * 11}
    got = {r.doc_id: r for r in with_periodic_runs(documents(spark, rows)).collect()}
    assert [(r.start, r.length, r.period) for r in got[70].runs] == [(0, 200_000, 1)] and got[70].collapsed == "la"
    assert len(got[71].runs) == 1 and not got[72].runs
    assert got[20].collapsed == got[21].collapsed == got[22].collapsed == "" and got[20].runs == []
    assert got[60].collapsed == rows[60]
    assert with_periodic_runs(documents(spark, {})).count() == 0
