"""Places of personal data against plain loops over simple patterns, and in texts without
any break. All addresses and numbers are made up for the test."""

import random
import re
import time

from shelfgram.llm import personal_data
from tests.llm.helpers import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def meets(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if meets(k, m.group())]


def spans(spark, rows):
    found = personal_data.with_candidates(documents(spark, rows)).collect()
    return {r.doc_id: [(s.kind, s.start, s.stop) for s in r._sure] for r in found}


def test_spans_equal_plain_loops(spark):
    chance = random.Random(4)
    parts = ["a", "né", "@", ".", "_", "-", " ", "+", "7", "12", "255", "4111 1111 1111 1111", "4111-1111-1111-1112", "a@b.c", "10.0.0.1", "(", ")", "\n", "😀", "+49 30 123456"]
    rows = {i: "".join(chance.choice(parts) for _ in range(chance.randrange(40))) for i in range(4000)}
    got = spans(spark, rows)
    assert got == {i: plain_spans(text) for i, text in rows.items()}
    assert {kind for found in got.values() for kind, _, _ in found} == set(PLAIN)


def test_long_unbroken_texts(spark):
    size = 1_000_000
    long = {
        1: "7" * size, 2: "a" * size, 3: "汉" * size, 4: "7 " * size, 6: "a." * size,
        7: "ann@mail" + ".example" * (size // 8), 8: "+" * size, 9: "a" * size + "@", 10: "@" * size,
    }
    spans(spark, {0: "warm up ann@mail.example"})
    started = time.monotonic()
    got = spans(spark, long)
    assert time.monotonic() - started < 60
    assert got[7] == [("email", 0, len(long[7]))]
    assert not any(got[i] for i in (1, 2, 3, 4, 6, 8, 9, 10))


def test_nothing_is_added_without_counterexamples(spark):
    rows = {i: f"the server started on 2026-01-{i % 28 + 1:02} says ann{i}@mail.example.com" for i in range(40)}
    clean = {r.doc_id: r.text for r in personal_data.redacted(documents(spark, rows)).collect()}
    assert clean == {i: f"the server started on 2026-01-{i % 28 + 1:02} says [EMAIL]" for i in rows}
    assert personal_data.redacted(documents(spark, {})).count() == 0
