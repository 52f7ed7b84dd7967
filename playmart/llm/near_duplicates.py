"""Near-duplicate documents by fast similarity sketching.

1. Texts with the same shingle set form a class; only one document of each
   class is compared further.
2. Every class gets a sketch: in rounds, all shingles are thrown into random
   bins, and each bin keeps its smallest hash of the earliest round that
   reached it. A last series of rounds aims at each bin in turn, so every
   coordinate fills even for a single shingle. The share of equal coordinates
   estimates the similarity with the same error bounds as full MinHash.
3. Classes that agree on a band of coordinates meet in a bucket, where whole
   sketches are compared. Classes far below the threshold part here; the rest
   join into clusters.
4. Within each cluster, all members are compared on their full shingle sets.

Buckets and clusters of any size are cut into blocks, and tasks return one
link per member rather than all pairs, so large groups of near copies neither
overload a task nor blow up the output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import shared_dir
from playmart.llm.blocks import block_pairs, smallest_linked
from playmart.llm.shingles import mix, shingle_hashes, word_hashes
from playmart.llm.workers import utf8_texts
from playmart.operators.graph import connected_components

COORDINATES = 128
BAND = 4
SLACK = 0.17  # 4.5 standard deviations of a 128-coordinate estimate at 0.75


def fast_sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """The sketch of a non-empty shingle set: one 64-bit value for each of ``size`` bins."""
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    done = 0
    while done < size:
        rounds = np.arange(done, min(size, done + 1 + 8 * size // len(shingles)), dtype=np.uint64)[:, None]
        thrown = mix(shingles[None, :] ^ mix(rounds + np.uint64(1)))
        values = (rounds << np.uint64(48)) | (thrown >> np.uint64(16))
        np.minimum.at(bins, (thrown % np.uint64(size)).ravel().astype(np.int64), values.ravel())
        done += len(rounds)
        if (bins < np.iinfo(np.uint64).max).all():
            return bins
    for b in np.flatnonzero(bins == np.iinfo(np.uint64).max):
        bins[b] = np.uint64((size + int(b)) << 48) | (mix(shingles ^ mix(np.uint64([size + b + 1]))) >> np.uint64(16)).min()
    return bins


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, prints, sketches, bands = [], [], [], []
        for text in utf8_texts(batch.column(1)):
            shingles = np.unique(shingle_hashes(word_hashes(text)))
            counts.append(len(shingles))
            prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            if not len(shingles):
                sketches.append(None)
                bands.append(None)
                continue
            bins = mix(fast_sketch(shingles))
            sketches.append(bins.astype(np.uint8).tobytes())
            places = np.arange(COORDINATES // BAND, dtype=np.uint64)
            folded = bins.reshape(-1, BAND) * np.array([1, 3, 5, 7], np.uint64)
            bands.append(mix(folded.sum(axis=1, dtype=np.uint64) ^ mix(places + np.uint64(1))).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "print", "sketch", "bands"],
        )


def _links(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    least = smallest_linked(ids, linked)
    return pd.DataFrame({"src": ids, "dst": least})[least != ids]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are parted by ASCII white space with A-Z lower-cased; a text with
    fewer than five words is one shingle. Returns one row per document:
    ``(id, n_shingles, component_id, kept)``, where ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document with that
    id. Null and empty texts link with nothing. Ids are 64-bit integers and
    not null; rows that repeat an id are one document to the links.
    """
    shared_dir(docs.sparkSession)
    every = docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        _sketches, "id bigint, n_shingles bigint, print binary, sketch binary, bands array<bigint>"
    ).checkpoint()
    classes = every.where("n_shingles > 0").groupBy("print").agg(F.min("id").alias("class")).checkpoint()
    first = every.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    def alike(group: pa.Table) -> pa.Table:
        """Walk from member to member over similar sketches, so copies that are reached are not compared again."""
        order = np.argsort(group["id"].to_numpy())
        ids, sketches = group["id"].to_numpy()[order], np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(order), -1)[order]
        enough = (percent / 100 - SLACK) * COORDINATES
        rest, roots = np.arange(len(ids)), np.arange(len(ids))
        others = sketches
        while len(rest):
            root, rest, others = rest[0], rest[1:], others[1:]
            reached = [root]
            while reached and len(rest):
                near = np.count_nonzero(others == sketches[reached.pop()], axis=1) >= enough
                if near.any():
                    reached += rest[near].tolist()
                    roots[rest[near]] = root
                    rest, others = rest[~near], others[~near]
        linked = roots != np.arange(len(ids))
        return pa.table({"src": ids[linked], "dst": ids[roots[linked]]})

    # Near copies share many bands; of the buckets with the same members, one is enough.
    banded = first.select("id", F.explode("bands").alias("band"))
    members = banded.groupBy("band").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("set")).where("n > 1")
    buckets = banded.join(members.groupBy("n", "set").agg(F.min("band").alias("band")).select("band").checkpoint(), "band", "left_semi")
    met = block_pairs(buckets, ["band"], "id", F.lit(1), 1000).join(first.select("id", "sketch"), "id")
    candidates = met.groupBy("band", "_left", "_right").applyInArrow(alike, "src bigint, dst bigint").distinct().checkpoint()
    ends = candidates.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    clusters = connected_components(ends, candidates).withColumnRenamed("component", "cluster")

    def same(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.unique(shingle_hashes(word_hashes(t.encode()))) for t in group["text"]]
        sizes = np.array([len(s) for s in sets])
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = counts > 1
        row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(shared.sum()), 2048):
            a, b = np.searchsorted(column, [start, start + 2048])
            part = np.zeros((len(sets), 2048), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
        return _links(group["id"].to_numpy(), 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))

    sized = clusters.join(first.select("id", "n_shingles"), "id")
    dealt = block_pairs(sized, ["cluster"], "id", F.col("n_shingles") + 300, 300_000)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).dropDuplicates(["id"])
    links = dealt.join(texts, "id").groupBy("cluster", "_left", "_right").applyInPandas(same, "src bigint, dst bigint").distinct().checkpoint()
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links)

    joined = every.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("print")).alias("print")).join(classes, "print", "left")
    found = joined.join(linked.select(F.col("id").alias("class"), "component"), "class", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "class", "id").alias("component_id")
    )
    return found.withColumn("kept", F.col(id_col) == F.col("component_id"))
