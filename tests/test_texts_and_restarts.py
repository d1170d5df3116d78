"""Scores of repeated texts, restarts from text directories and weights of two days."""

import os

import pytest

from shelfgram.plans import daily, reports, rerun

DAYS = "2026-11-29", "2026-11-30"


def test_restart_from_text_directories(spark, tmp_path):
    root = str(tmp_path)
    saved = {
        "skuInfo/part-r-00000": ["1\tab a\t10\tfood", "2\tx\t10\tfood", "torn\tline"],
        "TFIDFout/part-r-00000": ["10\tab\t0.5", "10\tb \t1", "10\tab\t0.25"],
        "TFIDFout/part-r-00001": ["10\tb \t-4.5E-1", "11\tab\t9"],
        "other/part-r-00000": ["3\tab\t10\tfood"],
    }
    for name, lines in saved.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as file:
            file.writelines(line + "\n" for line in lines)
    got = rerun.score_text_directories(spark, root, DAYS[1]).collect()
    assert sorted((str(r.run_date), r.item_id, round(r.score, 9)) for r in got) == [(DAYS[1], "1", -0.2), (DAYS[1], "2", 0.0)]


def test_class_weight_drift(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first, last = ({(r.class_id, r.gram): r.tfidf for r in daily.fit_weights(spark, folder, day).collect()} for day in DAYS)
    want = {}
    for key in first.keys() | last.keys():
        change, gained, lost = want.get(key[0], (0.0, 0, 0))
        change += abs(last.get(key, 0.0) - first.get(key, 0.0))
        want[key[0]] = change, gained + (key not in first), lost + (key not in last)
    got = {r.class_id: tuple(r)[1:] for r in reports.class_weight_drift(spark, folder, *DAYS).collect()}
    assert got.keys() == want.keys()
    assert all(got[c] == (pytest.approx(want[c][0], abs=1e-12), *want[c][1:]) for c in want)
    assert all(tuple(r)[1:] == (0.0, 0, 0) for r in reports.class_weight_drift(spark, folder, DAYS[1], DAYS[1]).collect())
