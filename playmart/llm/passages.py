"""Repeated passages by shared seeds.

The seeds of a text are its shingles with the smallest hash of some run of a few
shingles. Texts that share such a run share its seed. Few words of a passage can
be changed before too little of it is left, so the unchanged stretches between
the changes hold a number of whole runs: texts whose shared seeds stand for
fewer runs have no passage in common, and no others are left out.

Each text is first compared with the first text that has the same seed. What
that text does not explain is then looked up in all other earlier texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import fresh_run_dir
from playmart.llm.disk import free_finished_shuffles
from playmart.llm.shingles import SIZE, mix, shingle_hashes, word_hashes
from playmart.llm.workers import small_batches, utf8_texts

LEAST_GAP = 4  # shingles that one changed place takes out of a text, at least
RUN = 6  # shingles; texts that share that many in a row share a seed
COMMON = 50  # places with the same seed, above which it may belong to a stock phrase
WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest value (``best`` is ``np.minimum`` or ``np.maximum``) in every run of ``width`` along the last axis, by doubling."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = best(values[..., :-step], values[..., step:]), span + step
    return values


def smallest_of_runs(values: np.ndarray, width: int) -> np.ndarray:
    """Which values are the smallest of some run of ``width`` along the last axis. Values must differ."""
    least = sliding(np.minimum, values, width)
    around = np.full((*values.shape[:-1], values.shape[-1] + width - 1), least.min())
    around[..., width - 1 : values.shape[-1]] = least
    return values == sliding(np.maximum, around, width)


def compact_windows(values: np.ndarray, places: np.ndarray) -> tuple[list[int], list[int]]:
    """Where the window of each of the ``places`` starts and ends: the widest interval around it with no smaller value at another place."""
    keys, at = values[places].tolist(), places.tolist()
    left, stack = [0] * len(at), []
    right = [len(values) - 1] * len(at)
    for i, key in enumerate(keys):
        while stack and keys[stack[-1]] > key:
            right[stack.pop()] = at[i] - 1
        left[i] = at[stack[-1]] + 1 if stack else 0
        stack.append(i)
    return left, right


def text_seeds(shingles: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of a text, their places, and for how many runs of ``run`` shingles each has the smallest hash."""
    values = mix(shingles)
    bits = np.uint64(len(shingles).bit_length())
    differing = (values >> bits << bits) | np.arange(len(shingles), dtype=np.uint64)  # of equal shingles the first counts as smallest
    places = np.flatnonzero(smallest_of_runs(differing, run))
    left, right = (np.array(ends) for ends in compact_windows(differing, places))
    return values[places], places, np.minimum(places, right - run + 1) - np.maximum(left, places - run + 1) + 1


def repeated_spans(shingles: np.ndarray, source: np.ndarray, min_words: int, share: float) -> list[tuple[int, int]]:
    """Word spans of a text in which every run of ``min_words`` has this share of its shingles in ``source``."""
    width = min_words - SIZE + 1
    if len(shingles) < width:
        return []
    known = np.isin(shingles, source)
    total = np.concatenate([[0], np.cumsum(known)])
    starts = np.flatnonzero(total[width:] - total[:-width] >= share * width)
    spans: list[tuple[int, int]] = []
    for group in np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1) if len(starts) else []:
        inside = np.flatnonzero(known[group[0] : group[-1] + width]) + group[0]
        if inside[-1] + SIZE - inside[0] >= min_words:
            spans.append((int(inside[0]), int(inside[-1]) + SIZE))
    return spans


def matching_passages(texts: DataFrame, pairs: DataFrame, min_words: int, share: float) -> DataFrame:
    """The passages of text ``id`` that text ``source`` has too, for the given pairs."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shingles = None, np.empty(0, np.uint64)
        for batch in small_batches(batches):
            rows = []
            ids, sources = (batch.column(c).to_pylist() for c in ("id", "source"))
            texts, source_texts = (batch.column(c).cast(pa.binary()) for c in ("text", "source_text"))
            for i, (doc, source) in enumerate(zip(ids, sources)):
                if source != last:  # the join leaves pairs of one source together
                    last, shingles = source, shingle_hashes(word_hashes(source_texts[i].as_py()))
                spans = repeated_spans(shingle_hashes(word_hashes(texts[i].as_py())), shingles, min_words, share)
                rows += [{"id": doc, "source_id": source, "start_word": a, "end_word": b} for a, b in spans]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("source_id", pa.int64()), ("start_word", pa.int32()), ("end_word", pa.int32())]))

    copy, first = texts.alias("copy"), texts.alias("first")  # alike, so that Spark shuffles the texts once for both joins
    pair = pairs.alias("pair")
    both = pair.join(copy, F.col("pair.id") == F.col("copy.id")).join(first, F.col("pair.source") == F.col("first.id")).select(
        "pair.id", "pair.source", "copy.text", F.col("first.text").alias("source_text")
    )
    return both.mapInArrow(verify, "id bigint, source_id bigint, start_word int, end_word int")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, share: float = 0.75) -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier document has too.

    Returns ``(id, source_id, start_word, end_word)``: words ``start_word`` up
    to, not including, ``end_word`` of document ``id`` also stand in document
    ``source_id``, the smallest id that shares the passage, with at least
    ``share`` of the five-word shingles of every 50-word run. A passage can be
    listed with more than one source; one that lies mostly within listed
    passages need not be listed itself. Documents without a repeated passage,
    and null, empty or short texts, have no row. Ids are unique and not null.
    """
    spark = docs.sparkSession
    width = min_words - SIZE + 1
    needed = math.ceil(share * width)
    stretches = (width - needed) // LEAST_GAP + 1
    run = max(1, min(RUN, needed // (stretches + 1)))
    runs_needed = needed - stretches * (run - 1)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, found = [], [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
            for doc, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                shingles = shingle_hashes(word_hashes(text))
                if len(shingles) >= width:
                    ids.append(doc)
                    found.append(text_seeds(shingles, run))
            owners = np.repeat(np.array(ids, np.int64), [len(f[0]) for f in found[1:]])
            key, at, runs = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (owners, key.view(np.int64), at.astype(np.int32), runs.astype(np.int32))], ["id", "key", "at", "runs"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    folder = fresh_run_dir(spark, "passages")
    free_finished_shuffles(spark)  # those of earlier jobs

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    same = Window.partitionBy("key")
    every = texts.mapInArrow(seeds, "id bigint, key bigint, at int, runs int")
    owned = every.select("*", F.min("id").over(same).alias("source"), F.max("id").over(same).alias("last"), (F.count("id").over(same) > COMMON).alias("common"))
    shared = stored(owned.where("source < last").drop("last"), "shared")
    firsts = stored(shared.where("source < id").groupBy("id", "source").agg(F.sum("runs").alias("runs")).where(F.col("runs") >= runs_needed), "firsts")
    found = stored(matching_passages(texts, firsts, min_words, share), "found")

    # What is left: seeds outside the passages found, where enough others are near.
    spans = found.groupBy("id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    explained = F.exists("spans", lambda s: (s["start_word"] <= F.col("at")) & (F.col("at") < s["end_word"]))
    places = Window.partitionBy("id").orderBy("at")
    ahead, behind, around = (places.rangeBetween(*ends) for ends in ((0, width), (-width, 0), (-width, width)))
    unexplained = shared.join(spans, "id", "left").where(~F.coalesce(explained, F.lit(False)))
    # A stock phrase too short to be a passage need not be looked up: texts that share one with it share rarer seeds beside it too.
    common = F.when(F.col("common"), F.col("runs")).otherwise(0)
    left = (
        unexplained.withColumn("most", F.sum("runs").over(ahead))
        .withColumn("near", F.max("most").over(behind))
        .withColumn("stock", F.col("common") & (F.sum(common).over(around) < runs_needed))
        .withColumn("beside", F.sum(F.when(F.col("stock"), F.col("runs")).otherwise(0)).over(around))
        .where((F.col("near") >= runs_needed) & ~F.col("stock"))
        .groupBy("id", "key").agg(F.sum("runs").alias("runs"), F.max("beside").alias("beside"))
    )
    owners = shared.select("key", F.col("id").alias("source")).distinct()
    met = stored(left, "left").join(owners, "key").where("source < id").groupBy("id", "source").agg((F.sum("runs") + F.max("beside")).alias("runs"))
    others = stored(met.where(F.col("runs") >= runs_needed).join(firsts, ["id", "source"], "left_anti"), "others")
    rest = matching_passages(texts, others, min_words, share)
    passages = found.union(rest).groupBy("id", "start_word", "end_word").agg(F.min("source_id").alias("source_id"))
    return passages.select(F.col("id").alias(id_col), "source_id", "start_word", "end_word")


def cut_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take the listed passages out of the texts; all other text and columns stay as they are.

    A document that consists of such passages only is left out; one that was
    empty before stays.
    """

    def cut(text: str, spans: list[dict]) -> str | None:
        data = text.encode()
        words = [m.span() for m in WORDS.finditer(data)]
        kept, at = [], 0
        for start, end in sorted((s["start_word"], s["end_word"]) for s in spans):
            if end > at:
                kept.append(data[words[at][0] if at else 0 : words[max(start, at)][0]])
                at = end
        kept.append(data[words[at][0] :] if at < len(words) else b"")
        left = b"".join(kept)
        return left.decode() if left.strip() else None

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts, spans = batch.column(at).to_pylist(), batch.column("_spans").to_pylist()
            left = pa.array([t if s is None else cut(t, s) for t, s in zip(texts, spans)], pa.string())
            gone = pa.array([t is None and s is not None for t, s in zip(left.to_pylist(), spans)])
            yield batch.set_column(at, text_col, left).drop_columns("_spans").filter(pc.invert(gone))

    spans = passages.groupBy(id_col).agg(F.collect_set(F.struct("start_word", "end_word")).alias("_spans"))
    return docs.join(spans, id_col, "left").select(*docs.columns, "_spans").mapInArrow(cut_all, docs.schema)
