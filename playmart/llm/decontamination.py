"""Benchmark passages in training texts by spaced seeds.

A seed hashes only the words at the marked places of a fixed mask, so a
replaced word elsewhere does not disturb it. Seeds of all benchmark items go
into a bit table of fixed size; training texts are slid over it, and what hits
is joined with the seeds themselves. Around each hit, text and item are laid
word against word, and the longest stretch that agrees well enough decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import shared_dir
from playmart.llm.shingles import FACTORS, mix
from playmart.llm.workers import utf8_texts

MASKS = ((0, 1, 2, 4, 7, 8), (0, 1, 3, 5, 6, 8), (0, 2, 3, 4, 6, 9), (0, 1, 2, 3, 4, 5))
TABLE_BITS = 24
TABLE = np.uint64((1 << TABLE_BITS) - 1)


def _words(text: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, text.lower().split()), np.uint32)


def spaced_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(places, hashes)``: for every mask, a hash of the marked words at each place."""
    places, hashes = [], []
    wide = words.astype(np.uint64)
    for m, mask in enumerate(MASKS):
        n = max(0, len(words) - mask[-1])
        total = np.full(n, m + 1, np.uint64)
        for i, at in enumerate(mask):
            total = total * FACTORS[i % len(FACTORS)] + wide[at : at + n]
        places.append(np.arange(n))
        hashes.append(mix(total))
    return np.concatenate(places), np.concatenate(hashes)


def longest_stretch(text: np.ndarray, item: np.ndarray, offset: int, share: float) -> tuple[int, int, int]:
    """The longest stretch of ``item``, laid at ``offset`` in ``text``, of which more than ``share`` equals the text.

    Returns its start and end in the text and its equal words. An equal word
    earns what makes a stretch with exactly ``share`` equal words sum up to
    zero; for every end, the earliest start with a lower sum is looked up.
    """
    first, last = max(0, -offset), min(len(item), len(text) - offset)
    same = text[first + offset : last + offset] == item[first:last]
    sums = np.append(0, np.cumsum(same - share)).round(9)
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums, "right")
    end = int(np.argmax(np.arange(len(sums)) - starts))
    start = min(int(starts[end]), end)
    return first + offset + start, first + offset + end, int(same[start:end].sum())


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", min_words: int = 13, share: float = 0.75
) -> DataFrame:
    """Where training texts repeat benchmark items, replaced words tolerated.

    Returns ``(id, item_id, start_word, end_word, n_equal)`` for every stretch
    of at least ``min_words`` words (or ``share`` of a shorter item) of
    which more than ``share`` equal the item's words at the same distance.
    Items of under six words are too short to be evidence and match nothing,
    as do null and empty texts. Clean documents have no row.

    A stretch is found if one seed survives its replaced words. With words
    replaced at random places, up to a quarter of a stretch, nearly all of 20
    words or more are found; of 13 words with three replaced, about one in five
    is not.
    """
    shared_dir(docs.sparkSession)

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                words = _words(text)
                places, hashes = spaced_seeds(words)
                rows.append({"item": item, "words": words.tobytes(), "places": places.tolist(), "seeds": hashes.view(np.int64).tolist()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("item", pa.int64()), ("words", pa.binary()), ("places", pa.list_(pa.int32())), ("seeds", pa.list_(pa.int64()))]))

    tests = items.select(F.col(item_col).cast("bigint"), F.col(text_col)).mapInArrow(of_items, "item bigint, words binary, places array<int>, seeds array<bigint>").checkpoint()
    seeds = tests.select("item", F.explode(F.arrays_zip("places", "seeds")).alias("s")).select("item", F.col("s.places").alias("item_place"), F.col("s.seeds").alias("seed"))
    # The bit table comes to the driver as its set words: at most 2^18, however many items there are.
    slots = seeds.select(F.explode(F.array("seed", F.shiftright("seed", 32))).alias("slot")).select(F.col("slot").bitwiseAND(int(TABLE)).alias("slot"))
    filled = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    packed = table.tobytes()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                words = _words(text)
                places, hashes = spaced_seeds(words)
                hit = np.flatnonzero(known[hashes & TABLE])
                hit = hit[known[(hashes[hit] >> np.uint64(32)) & TABLE]]
                if len(hit):
                    rows.append({"id": doc, "words": words.tobytes(), "places": places[hit].tolist(), "seeds": hashes[hit].view(np.int64).tolist()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("words", pa.binary()), ("places", pa.list_(pa.int32())), ("seeds", pa.list_(pa.int64()))]))

    hits = docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(scan, "id bigint, words binary, places array<int>, seeds array<bigint>").checkpoint()
    found = hits.select("id", F.explode(F.arrays_zip("places", "seeds")).alias("s")).select("id", F.col("s.places").alias("place"), F.col("s.seeds").alias("seed"))
    laid = found.join(seeds, "seed").select("id", "item", (F.col("place") - F.col("item_place")).alias("offset")).distinct()
    both = laid.join(hits.select("id", "words"), "id").join(tests.select("item", F.col("words").alias("item_words")), "item")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                item = np.frombuffer(r["item_words"], np.uint32)
                a, b, equal = longest_stretch(np.frombuffer(r["words"], np.uint32), item, r["offset"], share)
                if b - a >= min(min_words, share * len(item)):
                    rows.append({"id": r["id"], "item": r["item"], "start_word": a, "end_word": b, "n_equal": equal})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("item", pa.int64()), ("start_word", pa.int32()), ("end_word", pa.int32()), ("n_equal", pa.int32())]))

    leaks = both.mapInArrow(verify, "id bigint, item bigint, start_word int, end_word int, n_equal int")
    return leaks.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start_word", "end_word", "n_equal").distinct()
