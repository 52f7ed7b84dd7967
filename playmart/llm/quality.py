"""Document quality from hashed word n-grams.

A logistic regression over hashed single words and word pairs, trained with
follow-the-regularised-leader updates (per-coordinate learning rates and L1
shrinkage, so most weights stay exactly zero). A text's features are weighted
by one over the root of their number, so long and short texts compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.workers import utf8_texts

WORDS = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")
PAIR = np.uint32(0x9E3779B1)
REPEATED = np.uint32(0x85EBCA6B)  # all pairs of a word with itself count as one pair


def ngram_slots(text: bytes, bits: int) -> np.ndarray:
    """The hashed slots of a text's words and word pairs; slot 0 is always there and carries the bias."""
    words = np.fromiter(map(crc32, WORDS.findall(text.lower())), np.uint32)
    pairs = np.where(words[:-1] == words[1:], REPEATED, words[:-1] * PAIR ^ words[1:])
    return np.concatenate([np.zeros(1, np.uint32), words & np.uint32((1 << bits) - 1), pairs >> np.uint32(32 - bits)])


def score_slots(weights: np.ndarray, slots: np.ndarray) -> float:
    """Probability of label 1: the dot product of the weights with the text's features."""
    margin = weights[0] + weights[slots[1:]].sum() / max(1, len(slots) - 1) ** 0.5
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train_ftrl(rows: list[tuple[np.ndarray, int]], bits: int, epochs: int = 2, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-proximal updates over ``(slots, label)`` rows."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)

    def weight(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    features = []
    for slots, label in rows:
        at, counts = np.unique(slots[1:], return_counts=True)
        features.append((np.append(at, 0), np.append(counts / max(1, len(slots) - 1) ** 0.5, 1.0), label))
    for _ in range(epochs):
        for at, x, label in features:
            w = weight(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weight(np.arange(1 << bits)).astype("f4")


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", sample: int = 8_000, bits: int = 18) -> np.ndarray:
    """Learn weights from labelled documents.

    ``labels`` holds ids and 0/1 labels; rows with a null id or label are left
    out. At most ``sample`` of them are used, picked by a hash of the id, so
    one task trains on a bounded set however large the corpus is. The bias is
    all that is learned from empty texts or from no rows at all.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(ngram_slots(t, bits), y) for b in batches for t, y in zip(utf8_texts(b.column(0)), b.column(1).to_pylist())]
        yield pa.RecordBatch.from_pydict({"weights": [train_ftrl(rows, bits).tobytes()]})

    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label"))
    picked = known.orderBy(F.xxhash64(id_col), id_col).limit(sample)
    texts = docs.select(id_col, text_col).join(picked, id_col).select(text_col, "_label", F.xxhash64(id_col).alias("_order"))
    trained = texts.repartition(1).sortWithinPartitions("_order").mapInArrow(train, "weights binary").collect()
    return np.frombuffer(trained[0]["weights"], "f4") if trained else np.zeros(1 << bits, "f4")


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every whole text: ``(id, *keep, score)``, a null text counting as empty."""
    bits = len(weights).bit_length() - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_slots(weights, ngram_slots(t, bits)) for t in utf8_texts(batch.column("_text"))]
            yield batch.drop_columns("_text").append_column("score", pa.array(scores, pa.float64()))

    rows = docs.select(id_col, *keep, F.col(text_col).alias("_text"))
    return rows.mapInArrow(score, rows.drop("_text").withColumn("score", F.lit(0.0)).schema)
