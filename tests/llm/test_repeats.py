"""Repeats and near duplicates against brute force over small texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shelfgram.llm import byte_repeats, keys, similarity_join
from shelfgram.llm.byte_repeats import repeated_strings, without_repeated_strings
from shelfgram.llm.similarity_join import near_duplicates
from shelfgram.llm.word_repeats import without_repeated_passages
from tests.llm.helpers import documents, prose, texts

WORD = re.compile("[^\x20\x09-\x0d]+")


def covered(units, length, seen, doc):
    gone = [False] * len(units)
    for i in range(len(units) - length + 1):
        if seen.setdefault(units[i : i + length], doc) < doc:
            gone[i : i + length] = [True] * length
    return gone


def test_words_of_earlier_documents_go(spark):
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in without_repeated_passages(documents(spark)).collect()}
    seen, want = {}, {}
    for doc, text in sorted(texts().items()):
        words = tuple(WORD.findall(text or ""))
        gone = covered(words, 13, seen, doc)
        want[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert got == want and any(n for _, n, _ in want.values())


def periodic_texts():
    """Texts that repeat themselves, and parts of them between other words."""
    chance = random.Random(8)
    rows = {}
    for i in range(60):
        unit = "".join(chance.choice("ab=") for _ in range(chance.choice([1, 2, 7, 33, 90])))
        rows[i] = prose(i, chance.randrange(4)) + unit * chance.randrange(1, 1 + 400 // len(unit)) + prose(i % 5, chance.randrange(9))
    return rows


@pytest.mark.parametrize("rows", [texts(), periodic_texts(), periodic_texts() | texts()])
def test_bytes_of_earlier_documents_go(spark, rows):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_strings(documents(spark, rows)).collect()}
    seen, want = {}, {}
    for doc, text in sorted(rows.items()):
        data = (text or "").encode()
        gone = covered(data, 50, seen, doc)
        runs = len(re.findall("1+", "".join("01"[g] for g in gone)))
        want[doc] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    assert got == want


@pytest.mark.parametrize("size", [40, 200_000])
def test_slices_of_a_part_find_the_same(monkeypatch, size):
    monkeypatch.setattr(byte_repeats, "SLICE", size)
    rows = periodic_texts()
    batch = pa.RecordBatch.from_pydict({"doc_id": list(rows), "text": list(rows.values())})
    (block,) = byte_repeats.blocks(iter([batch]))
    doc, start, length, anchors = byte_repeats.segments(block)
    found = block.ids[doc], start - block.edges[doc], start, length, np.zeros(len(doc), int), anchors.astype(np.uint8)
    part = pa.Table.from_batches([byte_repeats._packed_segments(block.data, *found)])
    gone = {i: np.zeros(len(text.encode()), bool) for i, text in rows.items()}
    for own in byte_repeats.Segments.slices(part):
        for i, place in zip(*byte_repeats.held_earlier(own)):
            gone[i][int(place) >> 32 : int(place) & 0xFFFFFFFF] = True
    seen = {}
    assert all(gone[i].tolist() == covered(text.encode(), 50, seen, i) for i, text in rows.items())


@pytest.mark.parametrize("earlier", [True, False])
def test_a_key_of_many_documents_is_sent_once_for_each_group(earlier):
    chance, parts = random.Random(5), 7
    held = [(doc, key) for doc in range(600) for key in [1 << 60, *chance.choices(range(0, 1 << 62, 1 << 53), k=3)] if doc % 3 or key < 1 << 60]
    sent = []
    for group in range(10):
        docs, own = (np.array(x) for x in zip(*[h for h in held if h[0] % 10 == group]))
        sent.append(keys.reduced(docs, own.astype(np.uint64), parts, earlier=earlier))
        assert (keys.unpacked(sent[-1])[1] == 1 << 60).sum() == 1
    rows = pa.concat_tables(sent)
    got = set()
    for part in range(parts):
        told = keys.told(rows.filter(pc.equal(rows.column("part"), part)), parts, earlier=earlier)
        got |= {(int(d), int(k)) for d, k in zip(*keys.unpacked(told))}
    holders = {}
    for doc, key in held:
        holders.setdefault(key, set()).add(doc)
    want = {(d, k) for d, k in held if (d > min(holders[k]) if earlier else len(holders[k]) > 1)}
    assert got == want


def test_places_of_a_repeat_hold_the_same_bytes(spark):
    rows = {k: v for k, v in texts().items() if k < 60}
    found = {}
    for r in repeated_strings(documents(spark, rows)).collect():
        data = rows[r.doc_id].encode()[r.start : r.start + r.length]
        assert len(data) == r.length >= 50
        found.setdefault(r["repeat"], set()).add(data)
    assert found and all(len(v) == 1 for v in found.values())


def similar_groups(rows):
    """The number of shingles and the group of each document, from comparing all pairs."""
    sets = {}
    for doc, text in rows.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    links = [
        (a, b) for a, x in sets.items() for b, y in sets.items() if x and y and 100 * len(x & y) >= 80 * len(x | y)
    ]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {d: (len(s), group[d]) for d, s in sets.items()}


def found_groups(spark, rows):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()}


def test_groups_of_similar_documents(spark):
    assert found_groups(spark, texts()) == similar_groups(texts())


@pytest.mark.parametrize("frequent", [1000, 20])
def test_copies_that_resemble_each_other_more_than_the_original(spark, monkeypatch, frequent):
    monkeypatch.setattr(similarity_join, "FREQUENT", frequent)
    chance = random.Random(frequent)
    original, rows = prose(7, 90).split(" "), {}
    for i in range(150):
        words = list(original)
        for place in chance.sample(range(5, 90, 12), chance.randint(0, 5)):
            words[place] = chance.choice(["", "left", "right", f"only{i}"])
        rows[i] = " ".join(words)
    want = similar_groups(rows)
    assert 1 < len({g for _, g in want.values()}) < 150
    assert found_groups(spark, rows) == want


def test_empty_tables(spark):
    none = documents(spark).where("false")
    for job in (without_repeated_passages, without_repeated_strings, near_duplicates):
        assert job(none).count() == 0
