"""Near-duplicate vectors by iterative quantisation.

Rotations learned on a bounded sample turn vectors into balanced bits, in which
close vectors seldom differ. Every table indexes all vectors by 16 bits of its
own, so the chance that two close vectors meet in some table is the same for
any number of vectors. All members of a bucket are compared by a longer code,
in blocks of bounded size, which joins close vectors into clusters. Within a
cluster all original vectors are compared by cosine, in blocks as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import shared_dir
from playmart.llm.blocks import block_pairs, smallest_linked
from playmart.operators.graph import connected_components

BITS = 64
ROTATIONS = 6
TABLES = ROTATIONS * BITS // 16
COMPARED = 2 * BITS  # bits of the code that bucket members are compared by


def learn_codes(sample: np.ndarray, iterations: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the projection whose signs are the code bits, from a sample of unit vectors."""
    mean = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    axes = axes[:BITS].T
    flat = (sample - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((BITS, BITS)))[0][: flat.shape[1]]
    for _ in range(iterations):  # the nearest codes for this rotation, then the nearest rotation for these codes
        u, _, v = np.linalg.svd(flat.T @ np.where(flat @ turn >= 0, 1.0, -1.0), full_matrices=False)
        turn = u @ v
    return mean, axes @ turn


def near_in_buckets(buckets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that join all rows of a bucket with similar codes, for rows sorted by bucket.

    Pairs of rows that earlier pairs join already are left out, so many similar codes do not give all their pairs.
    """
    rows = np.arange(len(buckets))
    after = np.searchsorted(buckets, buckets, side="right") - rows - 1
    roots, pairs = rows.copy(), [np.empty((2, 0), np.int64)]
    at, step = rows[after > 0], 1
    while len(at):
        near = at[np.bitwise_count(codes[at] ^ codes[at + step]).sum(axis=1) <= COMPARED // 5]
        near = near[roots[near] != roots[near + step]]
        if len(near):
            pairs.append(np.stack([near, near + step]))
            roots[near + step] = roots[near]
            roots = roots[roots]
        step += 1
        at = at[after[at] >= step]
    left, right = np.concatenate(pairs, axis=1)
    return left, right


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, sample: int = 10_000) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine``, in double precision.

    Returns one row per vector: ``(id, n_links, component_id, kept)``: the
    other vectors linked directly, the smallest id reachable over links, and
    whether that is the vector itself. Vectors that are null, empty or zero,
    hold null or non-finite components, or differ in length from the most
    common length link with nothing. Equal vectors count one by one. The
    codes are learned from at most ``sample`` vectors, picked by a hash of the
    id; all vectors are indexed. Ids are 64-bit integers and not null.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = rows.where("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(v, x -> x != 0)")
    length = sound.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sound = sound.where(F.size("v") == (length["n"] if length else 0))
    classes = sound.groupBy("v").agg(F.min("id").alias("class"), F.count("*").alias("copies")).checkpoint()
    total = classes.count()
    picked = np.array([r["v"] for r in classes.orderBy(F.xxhash64("class"), "class").limit(sample).select("v").collect()])
    if not total:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sampled = _unit(picked)
    learned = [learn_codes(sampled, seed=seed) for seed in range(ROTATIONS)]
    mean, projection = learned[0][0], np.concatenate([turned for _, turned in learned], axis=1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1))
                bits = np.packbits((unit - mean) @ projection >= 0, axis=1)
                keys = bits.view(np.uint16).astype(np.int64) | np.arange(TABLES) << 16
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), TABLES).cast(pa.list_(pa.int64()))
                codes = np.ascontiguousarray(bits[:, : COMPARED // 8]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes[:, 0]), pa.array(codes[:, 1]), keys], ["id", "code", "more", "keys"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links inside the buckets of a sorted partition. The last bucket of a batch may go on in the next one."""
        held = np.empty((4, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            left, right = near_in_buckets(rows[0], rows[2:].T.view(np.uint64))
            return pa.RecordBatch.from_arrays([pa.array(rows[1][left]), pa.array(rows[1][right])], ["src", "dst"])

        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = np.searchsorted(held[0], held[0, -1:]).sum()
            yield links(held[:, :last])
            held = held[:, last:]
        yield links(held)

    coded = classes.select("class", "v").mapInArrow(encode, "id bigint, code bigint, more bigint, keys array<bigint>").checkpoint()
    dealt = block_pairs(coded.select("id", "code", "more", F.explode("keys").alias("key")), ["key"], "id", F.lit(1), 1000)
    buckets = dealt.select(F.xxhash64("key", "_left", "_right").alias("bucket"), "id", "code", "more").repartition("bucket").sortWithinPartitions("bucket")
    candidates = buckets.mapInArrow(meet, "src bigint, dst bigint").distinct().checkpoint()
    clusters = connected_components(candidates.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), candidates)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(np.stack(group["v"].to_numpy()))
        linked = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "_block"))
        counted = linked if group["_left"].iloc[0] == group["_right"].iloc[0] else linked & (block[:, None] != block[None, :])
        return pd.DataFrame({"id": ids, "others": counted @ copies, "root": smallest_linked(ids, linked)})

    named = clusters.withColumnRenamed("component", "cluster").join(classes.withColumnRenamed("class", "id"), "id")
    dealt = block_pairs(named, ["cluster"], "id", F.lit(1), 1000)
    links = dealt.groupBy("cluster", "_left", "_right").applyInPandas(compare, "id bigint, others bigint, root bigint").checkpoint()
    linked = connected_components(links.select("id").distinct(), links.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    found = linked.join(links.groupBy("id").agg(F.sum("others").alias("others")), "id").withColumnRenamed("id", "class")
    per_class = classes.join(found, "class", "left").select(
        "v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id")
    )
    members = sound.join(per_class, "v").drop("v")
    every = rows.select("id").join(members, "id", "left")
    return every.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col(id_col) == F.col("component_id"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
