"""Packing documents' tokens into sequences of one length with little padding.

A document longer than a sequence fills whole sequences by itself. What is left
of each, cut once where it is longer than half a sequence, makes the pieces that
share sequences. They are packed as a cutting-stock problem: lengths
are rounded up to classes, and a linear program over patterns (how many pieces
of each class share a sequence) finds the fewest sequences for the histogram of
lengths. Patterns are generated as columns: a knapsack over the program's
prices proposes the best new one until none helps. The program sees only the
histogram, so its size is fixed; Spark ranks the pieces of each class and deals
them to the patterns' places by rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgram.llm.texts import FOLDED_BYTE_CODES, SPACES, Block, blocks, give_back, id_texts, span_hashes

#: Tokens in a sequence.
SEQUENCE_TOKENS = 2048
#: Id that ends each document.
END_ID = 1
#: Lengths are rounded up to a multiple of this for the patterns.
CLASS_TOKENS = 16
#: Most parts of words whose ids a worker remembers.
REMEMBERED = 2_000_000

# What the tokenizer always splits: letters, single digits and other signs.
_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_KIND = np.full(256, _LETTER, np.uint8)
_KIND[:128] = [_SPACE if b in SPACES else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN for b in range(128)]
# Bytes of words that may be split otherwise: apostrophes, special tokens, control
# characters, and all but the letters of Latin-1.
_UNSURE = np.array([b < 32 or b >= 0xC4 or b in b"'|\x7f\xc2" for b in range(256)])


def word_parts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of each part of a word, and the index of each document's first."""
    data, (start, stop, _) = block.data, block.words
    n = len(data)
    kind = _KIND[data]
    unsure = _UNSURE[data] & (kind != _SPACE)
    unsure[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # the signs x and :
    sums = np.append(0, np.cumsum(unsure))
    whole = sums[stop] > sums[start]
    uncut = np.cumsum(np.bincount(start[whole], minlength=n + 1) - np.bincount(stop[whole], minlength=n + 1))
    cut = np.zeros(n + 1, bool)
    cut[1:n] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    cut &= uncut == 0
    cut[start] = cut[stop] = True
    places = np.flatnonzero(cut)
    inside = kind[places[:-1]] != _SPACE
    first = places[:-1][inside]
    return first, places[1:][inside], np.searchsorted(first, block.edges)


class TokenIds:
    """Token ids of texts, remembered by parts of words.

    The tokenizer drops white space, ignores case, and never joins what it has split,
    so a text's ids are those of its parts in turn. Parts are known by their hashes,
    kept in order, with the place and number of their ids. The tokenizer is much larger
    than these, and is loaded when there are new parts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.path, self.tokenizer = path, None
        self._forget()

    def release(self) -> None:
        """Give the tokenizer's memory back, and keep what is remembered."""
        self.tokenizer = None
        give_back()

    def _forget(self) -> None:
        self.hashes, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.ids = np.zeros(0, np.int32), np.zeros(0, "<u4")

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_file(self.path)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        count = np.array([len(f) for f in found], np.int32)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), "<u4", int(count.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents, and the place of each document's first."""
        start, stop, edges = word_parts(block)
        hashes = span_hashes(FOLDED_BYTE_CODES[block.data], start, stop)
        different, example, of = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(different) > REMEMBERED:
            self._forget()
        new = ~np.isin(different, self.hashes, assume_unique=True) if len(self.hashes) < len(different) else None
        if new is None:
            place = np.minimum(np.searchsorted(self.hashes, different), len(self.hashes) - 1)
            new = self.hashes[place] != different
        if new.any():
            data = block.data.tobytes()
            some = example[new]
            self._learn(different[new], [data[a:b].decode() for a, b in zip(start[some].tolist(), stop[some].tolist())])
        place = np.searchsorted(self.hashes, different)
        count = self.count[place][of]
        total = np.append(0, np.cumsum(count))
        at = np.repeat(self.first[place][of] - total[:-1], count) + np.arange(total[-1])
        return self.ids[at], total[edges]


_tokens: dict[str, TokenIds] = {}


def token_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: whole sequences, then at most two of half a
    sequence or less.

    `start` counts the document's ids before the piece, `ids_crc32` is the CRC
    of the piece's ids as little-endian 32-bit numbers, and `doc_tokens` the
    number of the document's ids with the end id. A null or empty text has the
    end id alone. Rows without a doc_id are left out. ``with_ids`` adds the ids themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokens:
            _tokens[tokenizer] = TokenIds(tokenizer)
        end = np.array([END_ID], "<u4")
        for block in blocks(batches):
            tokens, edges = _tokens[tokenizer].encode(block)
            rows, held = [], []
            for doc, a, b in zip(block.ids.tolist(), edges.tolist(), edges[1:].tolist()):
                ids = np.concatenate([tokens[a:b], end])
                cuts = [*range(0, len(ids), size), len(ids)]
                if size // 2 < cuts[-1] - cuts[-2] < size:
                    cuts.insert(-1, cuts[-2] + size // 2)
                for start, stop in zip(cuts, cuts[1:]):
                    rows.append((doc, start, stop - start, zlib.crc32(ids[start:stop]), len(ids)))
                held.append(ids)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if with_ids:
                edges = np.append(0, np.cumsum(columns[2])).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(edges, np.concatenate(held).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, names)
        _tokens[tokenizer].release()

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]
    rows = id_texts(documents)
    return rows.mapInArrow(cut, schema)


def best_pattern(prices: np.ndarray, room: int) -> np.ndarray:
    """How many of each class (class i takes i + 1 units) are worth most in `room` units."""
    worth, last = np.zeros(room + 1), np.zeros(room + 1, int)
    for used in range(1, room + 1):
        n = min(used, len(prices))
        values = prices[:n] + worth[used - 1 :: -1][:n]
        last[used] = i = int(values.argmax())
        worth[used] = values[i]
    pattern = np.zeros(len(prices), int)
    while room > 0:
        pattern[last[room]] += 1
        room -= last[room] + 1
    return pattern


def cutting_patterns(demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is used, so that together they hold `demand`.

    The linear program is solved by column generation; its solution is rounded
    down and what remains is packed greedily, largest class first.
    """
    classes = len(demand)
    patterns = np.diag([float(room // (i + 1)) for i in range(classes)])  # a column each
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(50 * classes):
        prices = inverse.sum(axis=0)  # each sequence costs 1
        new = best_pattern(np.maximum(prices, 0), room)
        if prices @ new <= 1 + 1e-6:
            break
        step = inverse @ new
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        patterns[:, out] = new
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        used = np.maximum(inverse @ demand, 0)
    chosen, left = [], demand.astype(np.int64).copy()
    for j in np.argsort(-used, kind="stable"):
        pattern = patterns[:, j].astype(np.int64)
        times = min(int(used[j] + 1e-6), *(left[pattern > 0] // pattern[pattern > 0]).tolist())
        if times > 0:
            chosen.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern, free = np.zeros(classes, np.int64), room
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], free // (i + 1))
            free -= pattern[i] * (i + 1)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        chosen.append((pattern, times))
        left -= times * pattern
    return chosen


def _small_table(session: SparkSession, rows: list, types: dict[str, pa.DataType]) -> DataFrame:
    """Rows as a DataFrame. Spark reads Arrow by itself; for a list, executors would start
    more Python workers beside those that hold the tokenizer."""
    return session.createDataFrame(pa.table({k: pa.array(v, t) for (k, t), v in zip(types.items(), zip(*rows))}))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, unit: int = CLASS_TOKENS) -> DataFrame:
    """Adds to each piece its sequence_id and its offset there.

    Whole sequences come after the packed ones. Pieces of a class are ranked in
    shares dealt by a hash of the document, so that no task holds a whole class.
    """
    session, columns = pieces.sparkSession, pieces.columns
    shares = int(session.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumns(
        {
            "class": F.ceil(F.col("length") / unit).cast("int") - 1,
            "share": F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)).cast("int"),
        }
    ).checkpoint()
    whole = F.col("length") == size
    counts = pieces.groupBy(whole.alias("whole"), "class", "share").count().toPandas()
    counts = counts.sort_values(["whole", "class", "share"])
    counts["before"] = counts.groupby(["whole", "class"])["count"].cumsum() - counts["count"]

    classes = -(-size // unit)
    demand = np.zeros(classes)
    for i, n in counts[~counts["whole"]].groupby("class")["count"].sum().items():
        demand[i] = n
    places, sequences, taken = [], 0, np.zeros(classes, np.int64)
    for pattern, times in cutting_patterns(demand, classes) if demand.any() else []:
        order = 0
        for i in np.flatnonzero(pattern)[::-1]:
            places.append((int(i), int(taken[i]), int(taken[i] + times * pattern[i]), int(pattern[i]), sequences, order))
            taken[i] += times * pattern[i]
            order += int(pattern[i])
        sequences += times

    before = _small_table(
        session, counts[["whole", "class", "share", "before"]].values.tolist() or [(False, -1, -1, 0)],
        {"whole": pa.bool_(), "class": pa.int32(), "share": pa.int32(), "before": pa.int64()},
    )
    places = _small_table(
        session, places or [(-1, 0, 0, 1, 0, 0)],
        {"class": pa.int32()} | dict.fromkeys(("first", "stop", "each", "base", "place"), pa.int64()),
    )
    in_share = Window.partitionBy("whole", "class", "share").orderBy("doc_id", "start")
    ranked = (
        pieces.withColumn("whole", whole)
        .withColumn("number", F.row_number().over(in_share) - 1)
        .join(before, ["whole", "class", "share"])
        .withColumn("rank", F.col("number") + F.col("before"))
    )
    alone = ranked.where("whole").select(
        *columns, (F.col("rank") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    nth = F.col("rank") - F.col("first")
    in_sequence = Window.partitionBy("sequence_id").orderBy("place", "doc_id", "start")
    shared = (
        ranked.where("NOT whole")
        .join(F.broadcast(places), (ranked["class"] == places["class"]) & F.expr("rank >= first AND rank < stop"))
        .withColumn("sequence_id", F.col("base") + F.floor(nth / F.col("each")))
        .withColumn("place", F.col("place") + nth % F.col("each"))
        .withColumn("offset", F.sum("length").over(in_sequence) - F.col("length"))
        .select(*columns, "sequence_id", "offset")
    )
    return shared.unionByName(alone)


def pack_documents(documents: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their places in sequences of SEQUENCE_TOKENS, and with
    their token ids if asked. Rows without a doc_id are left out."""
    return pack(token_pieces(documents, tokenizer, with_ids=with_ids))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The `documents` table packed for training.

    `tokenizer` is a tokenizer file; by default word_bpe_49k.json in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
