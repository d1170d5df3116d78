"""Language identification by n-gram filters that answer for all languages at once.

Each language keeps the letter trigrams that make up a fair share of its
labelled texts. A Bloom filter holds them bit-sliced: every slot is a bitmask
of languages, so the masks at a trigram's slots, joined by AND, name all
languages that hold it. A text gets the language with the most trigrams, after
the number that a filter of that fill reports by mistake is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram.llm.texts import give_back, id_texts, in_small_batches, mix

#: The language of texts without a letter.
UNDETERMINED = "und"
#: Least share of a text's trigrams that its language must hold to count as known.
LEAST_SHARE = 0.1
#: Characters read at a time.
SLICE_CHARS = 1 << 18

_letters: np.ndarray | None = None


def _letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or a space for other characters."""
    global _letters
    if _letters is None:
        codes = np.full(0x110000, 32, np.uint32)
        for i in range(0x110000):
            if (c := chr(i)).isalpha():
                codes[i] = ord(c.lower()[0])
        _letters = codes
    return _letters


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text index of each letter trigram, word edges included as spaces;
    and which texts have a letter."""
    joined = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in texts])
    codes = _letter_codes()[joined]
    space = codes == 32
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(space[1:] & space[:-1] & (owner[1:] == owner[:-1]))
    codes, owner = codes[keep].astype(np.uint64), owner[keep]
    lettered = np.bincount(owner[codes != 32], minlength=len(texts)) > 0
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    whole = b != 32
    grams = (a[whole] << np.uint64(42)) | (b[whole] << np.uint64(21)) | c[whole]
    return mix(grams), owner[1:-1][whole], lettered


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about SLICE_CHARS characters, with the index of the first."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= SLICE_CHARS:
            yield first, run
            first, size, run = i + 1, 0, []
    if run:
        yield first, run
    give_back()


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, texts in _slices(batch.column("text").to_pylist()):
            grams, owner, _ = _trigrams(texts)
            of = langs[first : first + len(texts)]
            for lang in set(of):
                found, n = np.unique(grams[(of == lang)[owner]], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(found), "gram": found.view(np.int64), "n": n}
                )


@dataclass
class LanguageFilters:
    """languages[i] owns bit i % 64 of word i // 64 of each slot's mask."""

    languages: list[str]
    slots: np.ndarray
    hashes: int = 2

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], slots: int = 1 << 18) -> LanguageFilters:
        languages = sorted(grams)
        own = cls(languages, np.zeros((slots, max(1, -(-len(languages) // 64))), np.uint64))
        for i, lang in enumerate(languages):
            for at in own._places(grams[lang]):
                own.slots[at, i // 64] |= np.uint64(1 << i % 64)
        return own

    def _places(self, grams: np.ndarray) -> list[np.ndarray]:
        size = np.uint64(len(self.slots))
        return [(grams >> np.uint64(21 * k)) % size for k in range(self.hashes)]

    def _counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The corrected counts of each language (rows) in each text, the number of the
        text's trigrams, and whether it has a letter."""
        grams, owner, lettered = _trigrams(texts)
        places = self._places(grams)
        total = np.bincount(owner, minlength=len(texts))
        counts = np.zeros((len(self.languages), len(texts)))
        for word in range(self.slots.shape[1]):
            masks = self.slots[places[0], word]
            for at in places[1:]:
                masks &= self.slots[at, word]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                bit = np.uint64(1 << i % 64)
                hits = np.bincount(owner[(masks & bit) != 0], minlength=len(texts))
                mistaken = np.mean((self.slots[:, word] & bit) != 0) ** self.hashes
                counts[i] = np.maximum(0, hits - mistaken * total) / max(1e-9, 1 - mistaken)
        return counts, total, lettered

    def known(self, texts: list[str]) -> np.ndarray:
        """Whether a language holds LEAST_SHARE of a text's trigrams or more."""
        counts, total, _ = self._counts(texts)
        return (total > 0) & (counts.max(axis=0, initial=0) >= LEAST_SHARE * total)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language and a score from 0 to 1 of each text: its language's share of
        the corrected counts of all languages."""
        counts, _, lettered = self._counts(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        best = counts.argmax(axis=0)
        score = counts.max(axis=0) / np.maximum(counts.sum(axis=0), 1e-9)
        langs = [self.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
        return langs, np.where(lettered, score, 0.0).tolist()


def fit_language_filters(labelled: DataFrame, min_share: float = 2e-4) -> LanguageFilters:
    """Filters from (text, lang) rows; rows without a language are left out.

    A language keeps the trigrams that make up `min_share` of its trigrams or
    more, so at most 1 / min_share of them reach the driver.
    """
    counts = (
        in_small_batches(labelled)
        .where("lang IS NOT NULL AND text IS NOT NULL")
        .select("text", "lang")
        .mapInArrow(_count_trigrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(totals, "lang").where(F.col("n") >= min_share * F.col("total"))
    grams = kept.select("lang", "gram").toPandas().groupby("lang")["gram"]
    return LanguageFilters.build({k: v.to_numpy().view(np.uint64) for k, v in grams})


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of each document (doc_id, text).

    A null text and one without a letter are `und`, with score 0; so is every
    text where the filters hold no language. Languages that are equally likely
    give the first by name.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in _slices(batch.column("text").to_pylist()):
                langs, scores = filters.predict(texts)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.array(langs, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"],
                )

    rows = id_texts(documents)
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_known_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The documents, with all their columns, in a language that the filters hold. Texts
    without a letter, and those in which hardly a trigram is known, are left out."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _slices(batch.column("text").to_pylist()):
                yield batch.slice(first, len(texts)).filter(pa.array(filters.known(texts)))

    return in_small_batches(documents).mapInArrow(keep, documents.schema)


def held_out() -> Column:
    """Whether a document is kept from the fit: a quarter of them, chosen by id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    filters = fit_language_filters(documents.where(~held_out()))
    found = identify_languages(documents, filters)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
