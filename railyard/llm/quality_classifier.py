"""A quality classifier over learned vectors of hashed words and character n-grams.

Every word, pair of neighbouring words and run of characters has a vector, found by
hash. A document is the mean of its vectors, and a softmax layer turns that into the
chance of each label. Vectors and layer are learned together by stochastic gradient
descent on a bounded sample of labelled documents. Scoring needs one number per hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.llm.batches import map_batches, schema_with, slices, texts, with_columns

#: Labelled documents that a fit reads, about.
FIT_DOCUMENTS = 6_000
BUCKETS = 1 << 16
DIMENSIONS = 8
#: Gradient steps of a fit, however many documents it reads, and documents per step.
STEPS = 2_000
BATCH = 16
RATE = 1.0
#: Characters taken apart at once. Words and n-grams end where a stretch ends.
STRETCH = 1 << 16

_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = []


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(32)) ^ np.uint64(kind * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * _MIX
    return (mixed >> np.uint64(48)).astype(np.int64)


def stretch_features(text: str) -> np.ndarray:
    """Buckets of all features of one stretch of text, repeats included."""
    if not _powers:  # once per process
        for base in (_BASE, _INVERSE):
            _powers.append(np.cumprod(np.concatenate([[np.uint64(1)], np.full(STRETCH, base)]), dtype=np.uint64))
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    inner = codes[1:-1] + np.uint64(1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(inner * _powers[0][:len(inner)], dtype=np.uint64)])
    words = (sums[ends - 1] - sums[starts - 1]) * _powers[1][starts - 1]
    # Equal neighbours cancel out, so that all repeated words share one bucket.
    pairs = words[1:] ^ words[:-1]
    three = (codes[:-2] * _BASE + codes[1:-1]) * _BASE + codes[2:]
    return np.concatenate([_bucket(words, 1), _bucket(pairs, 2), _bucket(three, 3)])


def _stretches(text: str) -> Iterator[np.ndarray]:
    for i in range(0, len(text), STRETCH):
        yield stretch_features(text[i:i + STRETCH])


@dataclass
class Classifier:
    """``values`` is what each bucket adds to the log odds of label 1, before the mean; ``prior`` the rest."""
    values: np.ndarray
    prior: float

    def score(self, text: str) -> float:
        total, n = 0.0, 0
        for found in _stretches(text):
            total += self.values[found].sum()
            n += len(found)
        return float(1 / (1 + np.exp(-(self.prior + total / max(n, 1)))))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], steps: int = STEPS, seed: int = 0) -> Classifier:
    """Learn from ``(buckets, shares, label)`` of each document, labels 0 and 1. Without rows every score is a half."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    ahead: list[int] = []
    for step in range(steps if rows else 0):
        while len(ahead) < BATCH:
            ahead += rng.permutation(len(rows)).tolist()
        batch, ahead = [rows[i] for i in ahead[:BATCH]], ahead[BATCH:]
        rate = RATE * (1 - step / steps)
        means = np.stack([shares @ vectors[found] for found, shares, _ in batch])
        chance = np.exp(means @ layer + bias)
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(BATCH), [label for *_, label in batch]] -= 1  # now the gradient of the loss
        back = chance @ layer.T
        layer -= rate * means.T @ chance / BATCH
        bias -= rate * chance.mean(axis=0)
        for (found, shares, _), gradient in zip(batch, back):
            vectors[found] -= rate * shares[:, None] * gradient
    return Classifier((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found, shares, labels = [], [], []
            for text, label in zip(texts(part, "text"), part.column("label").to_pylist()):
                n = np.zeros(BUCKETS, np.int64)
                for stretch in _stretches(text):
                    n += np.bincount(stretch, minlength=BUCKETS)
                held = np.flatnonzero(n)
                if len(held):
                    found.append(held.astype(np.uint16).tobytes())
                    shares.append((n[held] / n.sum()).astype(np.float32).tobytes())
                    labels.append(label)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array(shares, pa.binary()), pa.array(labels, pa.int32())],
                names=["buckets", "shares", "label"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        documents: int = FIT_DOCUMENTS) -> Classifier:
    """Learn from the texts of about ``documents`` labels, drawn at random with a fixed seed.

    Null labels and ids are skipped, as are texts without a character. Repeated rows
    count each time, up to twice the number of documents in all.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias("label")).dropna()
    share = min(1.0, documents / max(1, known.count()))
    chosen = F.broadcast(known if share == 1 else known.where(F.rand(7) < share))  # a bounded sample
    sample = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(chosen, id_col) \
        .where("text is not null").select("text", "label").limit(2 * documents)
    # Bounded as well: of each document one number per bucket at most.
    rows = map_batches(sample, _document_features, "buckets binary, shares binary, label int").collect()
    return train([(np.frombuffer(b, np.uint16), np.frombuffer(s, np.float32), label) for b, s, label in sorted(rows)])


def predict(docs: DataFrame, classifier: Classifier, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the chance, 0 to 1, that a text has label 1.

    Whole texts are read. Null and empty ones get the chance of a text about which
    nothing is known. A column of the same name is replaced; every row is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                scores = [shared.value.score(t) for t in texts(part, text_col)]
                yield with_columns(part, **{score_col: pa.array(scores, pa.float64())})

    return map_batches(docs, run, schema_with(docs.schema, **{score_col: T.DoubleType()}))
