"""Toxicity scores from words, held steady when a text names another group of people.

A logistic model over the words of labelled documents learns what marks toxicity.
Where a labelled document names a group (women, Muslims, ...), the same document
is made with another group of the same kind, and the fit penalises every change
of score between the two. Naming a group then says nothing by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram.llm.texts import FOLDED_BYTE_CODES, LETTERS_DIGITS, Block, blocks, id_texts, in_small_batches

#: Terms that can take each other's place, by kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "foreigners", "refugees", "natives", "locals"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)
#: Labelled documents that the model is fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
#: Words are counted by this many bits of their hash.
WORD_BITS = 18
#: A word is used if its share of toxic documents differs by this many standard errors.
LEAST_DEVIATION = 4.0
#: Weights of the penalties on size and on changes of score between identities.
SIZE_PENALTY, SWAP_PENALTY = 1e-4, 10.0
ROUNDS = 400


def word_marks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Document index and hashed word of each distinct word of a document."""
    edges = block.words[2]
    doc = np.repeat(np.arange(len(block.ids), dtype=np.int64), np.diff(edges))
    word = (block.word_hashes(FOLDED_BYTE_CODES) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    both = np.unique(doc << WORD_BITS | word)
    return both >> WORD_BITS, both & ((1 << WORD_BITS) - 1)


def _term_marks() -> list[np.ndarray]:
    """The hashed words of IDENTITY_TERMS."""
    marks = []
    for terms in IDENTITY_TERMS:
        data = [t.encode() for t in terms]
        edges = np.concatenate([[0], np.cumsum([len(t) for t in data])])
        marks.append(word_marks(Block(np.arange(len(data)), np.frombuffer(b"".join(data), np.uint8), edges, LETTERS_DIGITS))[1])
    return marks


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by hashed word
    offset: float

    def scores(self, block: Block) -> np.ndarray:
        doc, word = word_marks(block)
        total = np.bincount(doc, self.weights[word], minlength=len(block.ids))
        return 1 / (1 + np.exp(-np.clip(total + self.offset, -500, 500)))


def fit(doc: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """A model from the marks (document index, hashed word) of labelled documents."""
    size = 1 << WORD_BITS
    n = np.array([max(1, (toxic == y).sum()) for y in (0, 1)])
    held = [np.bincount(word[toxic[doc] == y], minlength=size) for y in (0, 1)]
    share = (held[0] + held[1] + 1) / n.sum()
    error = np.sqrt(share * np.maximum(1 - share, 1e-9) * (1 / n).sum())
    terms = _term_marks()
    used = np.abs(held[1] / n[1] - held[0] / n[0]) >= LEAST_DEVIATION * error
    for marks in terms:
        used[marks] = True
    column = np.cumsum(used) - 1
    keep = used[word]
    doc, word = doc[keep], column[word[keep]]

    # A swap takes one term's mark from a document and gives it another's.
    taken, given, weight = [], [], []
    for marks in terms:
        marks = column[marks]
        for i, mark in enumerate(marks):
            times = int((word == mark).sum())
            taken.append(mark)
            given.append(marks[(i + 1) % len(marks)])
            weight.append(times)
    taken, given, weight = map(np.array, (taken, given, weight))

    balance = np.where(toxic == 1, n.sum() / (2 * n[1]), n.sum() / (2 * n[0])) / n.sum()
    w = np.zeros(int(used.sum()) + 1)  # the last is the offset
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, ROUNDS + 1):
        total = np.bincount(doc, w[word], minlength=len(toxic)) + w[-1]
        error = (1 / (1 + np.exp(-total)) - toxic) * balance
        slope = np.append(np.bincount(word, error[doc], minlength=len(w) - 1), error.sum())
        slope[:-1] += 2 * SIZE_PENALTY * w[:-1]
        change = 2 * SWAP_PENALTY * weight / n.sum() * (w[taken] - w[given])
        slope += np.bincount(taken, change, minlength=len(w)) - np.bincount(given, change, minlength=len(w))
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(size)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model from (doc_id, text, toxic) rows, SAMPLE_DOCUMENTS of them at most, chosen
    by a hash of the id. Rows without a text or label are left out."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            at = 0
            for block in blocks(iter([batch]), LETTERS_DIGITS):
                doc, word = word_marks(block)
                lists = np.split(word.astype(np.int32), np.searchsorted(doc, np.arange(1, len(block.ids))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(toxic[at : at + len(lists)]), pa.array([x.tobytes() for x in lists], pa.binary())], ["toxic", "words"]
                )
                at += len(lists)

    rows = in_small_batches(labelled).mapInArrow(marks, "toxic int, words binary").toPandas()
    words = [np.frombuffer(x, np.int32) for x in rows["words"]]
    doc = np.repeat(np.arange(len(words)), [len(x) for x in words])
    return fit(doc, np.concatenate([np.zeros(0, np.int32), *words]), rows["toxic"].to_numpy(int))


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents that a model is fitted on."""
    known = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    return texts.join(F.broadcast(chosen), "doc_id")  # SAMPLE_DOCUMENTS rows at most


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of each document. A null or
    empty text has the score of a text without any telling word."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, LETTERS_DIGITS):
            yield pa.RecordBatch.from_arrays([pa.array(block.ids), pa.array(model.scores(block))], ["doc_id", "score"])

    rows = id_texts(documents)
    scored = rows.mapInArrow(predict, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out() -> Column:
    """Whether a document is kept from the fit: a fifth of them, chosen by id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the `labels` of four fifths."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(labelled_sample(documents, labels.where(~held_out())))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
