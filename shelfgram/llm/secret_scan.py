"""Secrets in texts: fixed patterns, and a small convolutional network for the rest.

Patterns find assignments, access keys and long hexadecimal strings. They also
label the candidates (long unbroken runs of key characters) that the network is
trained on, half of them with their surroundings hidden, so that it learns what
a secret itself looks like. It then reads every candidate with its context and
adds those above a threshold. It lies above the other candidates kept from the
training, but never so high that it would miss more than a few secrets of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgram.llm.texts import id_texts, in_small_batches

#: Kinds of findings, in the order in which those at one place are listed.
KINDS = ("assign", "access", "hex", "learned")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
#: What the network reads: runs this long of characters that keys are made of.
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")

#: Bytes the network sees before a candidate, of it, and after it. A longer
#: candidate is read in several steps, and its best score counts.
BEFORE, INSIDE, AFTER = 16, 40, 8
_WIDTH = BEFORE + INSIDE + AFTER
#: Labelled candidates of either kind that the network is trained on, at most.
SAMPLE = 3000
#: Share of the held-out labelled secrets that the threshold must let pass.
RECALL = 0.98
#: Least calibrated probability of an added secret.
LEAST_PROBABILITY = 0.9


def _classes() -> np.ndarray:
    """A class from 1 on for each byte; 0 is for places without text."""
    groups = [b"0123456789", b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEF", b"GHIJKLMNOPQRSTUVWXYZ", b"+/", b"=:", b"_-", b"\"'`", b" \t\r\n"]
    table = np.full(256, len(groups) + 1, np.uint8)
    for i, group in enumerate(groups):
        table[list(group)] = i + 1
    return table


_CLASS = _classes()
CLASSES = int(_CLASS.max()) + 1


def base_findings(text: bytes) -> list[tuple[int, int, str]]:
    """(start, kind's place in KINDS, stop) of the patterns' findings, in bytes and in order."""
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def windows(text: np.ndarray, start: int, stop: int) -> list[np.ndarray]:
    """The classes of the bytes around a candidate, for each step over it."""
    out = []
    for at in range(start, stop, INSIDE):
        end = min(at + INSIDE, stop)
        row = np.zeros(_WIDTH, np.uint8)
        before, after = text[max(0, at - BEFORE) : at], text[end : end + AFTER]
        row[BEFORE - len(before) : BEFORE] = _CLASS[before]
        row[BEFORE : BEFORE + end - at] = _CLASS[text[at:end]]
        row[BEFORE + INSIDE : BEFORE + INSIDE + len(after)] = _CLASS[after]
        out.append(row)
    return out


@dataclass
class SecretNetwork:
    """A convolution over character classes, its greatest and mean outputs, and a
    logistic layer. Inputs are classes, so the convolution adds up table rows."""

    kernel: np.ndarray  # width x classes x filters
    bias: np.ndarray
    dense: np.ndarray
    offset: float = 0.0
    slope: float = 1.0  # calibration of the output
    threshold: float = LEAST_PROBABILITY

    def _convolve(self, rows: np.ndarray) -> np.ndarray:
        width = len(self.kernel)
        n = rows.shape[1] - width + 1
        out = np.repeat(self.bias[None, None], n, axis=1).repeat(len(rows), axis=0)
        for k in range(width):
            out += self.kernel[k][rows[:, k : k + n]]
        return np.maximum(out, 0)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        found = [np.zeros(0, np.float32)]
        for at in range(0, len(rows), 1024):
            out = self._convolve(rows[at : at + 1024])
            found.append(np.concatenate([out.max(axis=1), out.mean(axis=1)], axis=1) @ self.dense + self.offset)
        return np.concatenate(found)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows), -50, 50)))


def train(rows: np.ndarray, secret: np.ndarray, filters: int = 12, width: int = 5, epochs: int = 25) -> SecretNetwork:
    """A network fitted on four fifths of the labelled rows, and calibrated on the rest."""
    chance = np.random.default_rng(11)
    net = SecretNetwork(
        chance.normal(0, 0.3, (width, CLASSES, filters)).astype(np.float32),
        np.zeros(filters, np.float32), chance.normal(0, 0.3, 2 * filters).astype(np.float32),
    )
    held = np.arange(len(rows)) % 5 == 0
    hidden = rows.copy()
    hidden[:, :BEFORE] = hidden[:, BEFORE + INSIDE :] = 0
    x = np.concatenate([rows[~held], hidden[~held]])
    y = np.tile(secret[~held], 2).astype(np.float32)
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6)).astype(np.float32)
    values = [net.kernel, net.bias, net.dense]
    spread = [np.zeros_like(v) for v in values]
    for epoch in range(epochs):
        order = chance.permutation(len(x))
        for at in range(0, len(order), 128):
            some = order[at : at + 128]
            out = net._convolve(x[some])
            n, filters_ = out.shape[1], out.shape[2]
            top = out.argmax(axis=1)
            pooled = np.concatenate([out.max(axis=1), out.mean(axis=1)], axis=1)
            p = 1 / (1 + np.exp(-np.clip(pooled @ net.dense + net.offset, -50, 50)))
            error = (p - y[some]) * balance[some] / len(some)
            back = np.repeat((error[:, None] * net.dense[None, filters_:] / n)[:, None], n, axis=1)
            i, f = np.ogrid[: len(some), :filters_]
            back[i, top, f] += error[:, None] * net.dense[None, :filters_]
            back *= out > 0
            kernel = np.zeros_like(net.kernel)
            flat = back.reshape(-1, filters_)
            for k in range(width):
                one = np.eye(CLASSES, dtype=np.float32)[x[some][:, k : k + n].ravel()]
                kernel[k] = one.T @ flat
            for value, total, slope in zip(values, spread, (kernel, flat.sum(axis=0), pooled.T @ error)):
                total *= 0.95
                total += 0.05 * slope**2
                value -= 0.01 * slope / (np.sqrt(total) + 1e-6)
            net.offset -= 0.05 * float(error.sum())
    margins, truth = net.margins(rows[held]), secret[held]
    if truth.any() and not truth.all():
        steps = np.linspace(0.1, 3, 30)
        loss = [np.logaddexp(0, -np.where(truth, s, -s) * margins).mean() for s in steps]
        net.slope = float(steps[int(np.argmin(loss))])
        passed = np.quantile(net.probabilities(hidden[held][truth]), 1 - RECALL)
        mistaken = net.probabilities(rows[held][~truth]).max()
        net.threshold = min(float(passed), max(LEAST_PROBABILITY, float(mistaken)))
    return net


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    for batch in batches:
        yield batch.column("doc_id"), [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _candidates(text: bytes, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """Start and stop of each candidate, and whether it lies in a finding or holds one."""
    at = 0
    for m in _CANDIDATE.finditer(text):
        while at < len(base) and base[at][2] <= m.start():
            at += 1
        yield m.start(), m.end(), any(b[0] < m.end() and m.start() < b[2] for b in base[at : at + 3])


def train_on(documents: DataFrame) -> SecretNetwork | None:
    """A network trained on at most SAMPLE labelled candidates of either kind, chosen by a
    hash. None where the documents do not have both kinds."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _texts(batches):
            rows: dict[bool, dict[int, bytes]] = {True: {}, False: {}}
            for text in texts:
                data = np.frombuffer(text, np.uint8)
                for start, stop, secret in _candidates(text, base_findings(text)):
                    order = int.from_bytes(hashlib.blake2b(text[start:stop], digest_size=7).digest())
                    # Long words are many more than runs with a digit.
                    if secret or order % 64 == 0 or re.search(rb"[0-9]", text[start:stop]):
                        rows[secret][order] = windows(data, start, stop)[0].tobytes()
            for secret, found in rows.items():
                some = sorted(found.items())[:SAMPLE]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([secret] * len(some), pa.bool_()), pa.array([k for k, _ in some], pa.int64()), pa.array([v for _, v in some], pa.binary())],
                    ["secret", "place", "row"],
                )

    found = in_small_batches(documents).select("doc_id", "text").mapInArrow(sample, "secret boolean, place long, row binary")
    found = found.groupBy("secret", "place").agg(F.min("row").alias("row")).checkpoint()
    kinds = [found.where(F.col("secret") == s).orderBy("place").limit(SAMPLE).toPandas() for s in (True, False)]
    if not all(map(len, kinds)):
        return None
    rows = np.frombuffer(b"".join(r for k in kinds for r in k["row"]), np.uint8).reshape(-1, _WIDTH)
    return train(rows, np.repeat([True, False], [len(k) for k in kinds]))


def scan(documents: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """Counts and places of the secrets in each document (doc_id, text).

    A place is kind:start:stop in characters, in order. base_sha256 is the hash of
    those that the patterns found; `spans` has what the network adds, too. Null and
    empty texts have none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _texts(batches):
            base = [base_findings(t) for t in texts]
            added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            rows, places = [], []
            for i, text in enumerate(texts if network else ()):
                data = np.frombuffer(text, np.uint8)
                for start, stop, known in _candidates(text, base[i]):
                    if not known:
                        steps = windows(data, start, stop)
                        rows += steps
                        places += [(i, start, stop)] * len(steps)
            if rows:
                likely = network.probabilities(np.array(rows)) >= network.threshold
                for i, start, stop in sorted({places[j] for j in np.flatnonzero(likely)}):
                    added[i].append((start, 3, stop))
            out: list[tuple] = []
            for text, own, more in zip(texts, base, added):
                spans = own + more
                if spans and not text.isascii():
                    data = np.frombuffer(text, np.uint8)
                    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    own, more = ([(int(place[a]), k, int(place[b])) for a, k, b in x] for x in (own, more))
                listed = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(x)) for x in (own, [*own, *more])]
                counts = [sum(k == kind for _, k, _ in own) for kind in range(3)]
                out.append((*counts, hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, zip(*out))], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
                )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return id_texts(documents).mapInArrow(search, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document of the `documents` table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return scan(documents, train_on(documents))
