"""The pipeline from documents to sequences on small tables. All texts and addresses are made
up for the test."""

import os

import pytest

import corpus_pipeline
from shelfgram.llm.decontamination import telling_overlaps
from tests.llm.helpers import prose

ENGLISH = "this is the one that we have with all of them and from there it was not what they said about"
GERMAN = "das ist nicht der eine und wir haben die anderen von dort mit auf den Weg gebracht wie es war"
PASSAGE = " ".join(f"question{i} about" for i in range(20))
DOCUMENTS = "doc_id long, text string, lang string, source string"


def sentences(words, seed, n=60):
    shuffled = words.split() * 4
    return " ".join(shuffled[(seed * 7 + i * (seed % 5 + 1)) % len(shuffled)] + ("" if i % 9 else f" {seed}x{i}") for i in range(n))


def rows():
    texts = {i: (sentences(ENGLISH if i % 3 else GERMAN, i), "en" if i % 3 else "de") for i in range(60)}
    texts[100] = texts[1]
    texts[101] = f"{sentences(ENGLISH, 101)} {PASSAGE} {sentences(ENGLISH, 102)}", "en"
    texts[102] = f"yes {sentences(ENGLISH, 103)} write to ann@mail.example.com or call +1 (555) 010-9999", "en"
    texts[103] = "Съешь же ещё этих мягких французских булок", None
    texts[104] = None, "en"
    texts[105] = "", None
    return [(i, text, lang, "s") for i, (text, lang) in texts.items()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows(), DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    items = [(0, PASSAGE), (1, "yes"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_what_each_stage_keeps(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        kept.append({r.doc_id for r in docs.collect()})
    every = {r[0] for r in rows()}
    assert every - kept[0] == {103, 104, 105}
    assert kept[0] - kept[1] == {100}
    assert kept[1] - kept[2] == {101}
    assert kept[3] == kept[2]
    text = docs.where("doc_id = 102").first().text
    assert text.startswith("yes ") and text.endswith("write to [EMAIL] or call [PHONE]")


def test_ids_of_sequences_are_those_of_the_texts(spark, folder):
    from tokenizers import Tokenizer

    pieces = corpus_pipeline.run(spark, folder).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert (pieces.ids.map(len) == pieces.length).all()
    texts = {r[0]: r[1] for r in rows()}
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = [i for piece in own.ids for i in piece]
        if doc != 102:
            assert ids == [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 1]
    assert set(pieces.doc_id) == set(texts) - {100, 101, 103, 104, 105}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048


def test_short_items_tell_only_where_they_are_rare(spark):
    found = [(1, 0, 0, 12, 12), (2, 1, 0, 1, 1), (3, 2, 0, 6, 6), (4, 3, 0, 6, 6), (5, 3, 0, 6, 6)]
    overlaps = spark.createDataFrame(found, "doc_id long, item_id long, first_word long, words long, equal_words long")
    assert {r.doc_id for r in telling_overlaps(overlaps, 100).collect()} == {1, 3}
    assert {r.doc_id for r in telling_overlaps(overlaps, 5000).collect()} == {1, 3, 4, 5}


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
