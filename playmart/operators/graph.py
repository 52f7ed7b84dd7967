"""Graph algorithms: PageRank and connected components as iterated joins, and sets linked by common members.

PageRank keeps the edge table hash-partitioned by its source vertex and
cached, and the vertex table partitioned the same way, so each iteration's
join needs no shuffle of the edges; only the per-vertex aggregate moves. Its
joins are hash joins inside partitions: a broadcast would bring all ranks to
the driver in every iteration. Both
algorithms checkpoint to the shared folder, so the plan stays short and a lost
executor costs one stretch of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import shared_dir
from playmart.operators import graph_tasks

CHECKPOINT_EVERY = 5
BLOCKS = 16
MEMBERS_PER_BLOCK = 5_000_000


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
) -> DataFrame:
    """PageRank with weighted edges and dangling mass spread evenly.

    ``vertices`` has ``id``; ``edges`` has ``src``, ``dst``, ``weight``.
    rank(v) = (1-d)/N + d * (sum over a->v of rank(a) w(a,v)/W(a) + sum over
    dangling a of rank(a)/N). Iterates from the uniform vector until the L1
    change falls below ``tolerance``. Returns ``(id, rank)``.
    """
    spark = vertices.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    norm = (
        edges.join(out_weight.hint("shuffle_hash"), "src")
        .select("src", "dst", (F.col("weight") / F.col("_w")).alias("_p"))
        .repartition(parts, "src")
        .cache()
    )
    has_out = out_weight.select(F.col("src").alias("id"), F.lit(True).alias("_has_out"))
    base = (
        vertices.select("id")
        .join(has_out.hint("shuffle_hash"), "id", "left")
        .select("id", F.coalesce("_has_out", F.lit(False)).alias("_has_out"))
        .repartition(parts, "id")
        .cache()
    )
    ranks = _checkpoint(base.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.where(~F.col("_has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for i in range(1, max_iterations + 1):
        contrib = (
            norm.join(ranks.select(F.col("id").alias("src"), "rank").hint("shuffle_hash"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        )
        new = base.join(contrib.withColumnRenamed("dst", "id").hint("shuffle_hash"), "id", "left").select(
            "id", "_has_out",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
        )
        new = _checkpoint(new) if i % CHECKPOINT_EVERY == 0 else new.cache()
        # One job per iteration: the change since the last iteration and the next dangling mass.
        stats = new.join(ranks.select("id", F.col("rank").alias("_old")).hint("shuffle_hash"), "id").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(~F.col("_has_out"), F.col("rank"))).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tolerance:
            norm.unpersist()
            return ranks.select("id", "rank")
    raise RuntimeError(f"PageRank still changes by {stats['delta']:.3g} after {max_iterations} iterations")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest id of its connected component.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    Alternates two steps until the edges no longer change: every vertex links
    its larger neighbours to its smallest one, then its smaller neighbours.
    Both keep the components and shorten the paths, so the number of rounds
    grows with the logarithm of the longest path. Returns ``(id, component)``.
    """
    src, dst = F.col("src"), F.col("dst")
    links = edges.where(src != dst).select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")).distinct()
    links, before = _checkpoint(links), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.unionByName(links.select(dst.alias("src"), src.alias("dst")))
        smallest = both.groupBy("src").agg(F.min("dst").alias("_min")).select("src", F.least("src", "_min").alias("_min"))
        larger = both.join(smallest, "src").where(dst > src).select(dst.alias("src"), F.col("_min").alias("dst")).distinct()
        smallest = larger.groupBy("src").agg(F.min("dst").alias("_min"))
        smaller = larger.join(smallest, "src").where(dst != F.col("_min")).select(dst.alias("src"), F.col("_min").alias("dst"))
        links = _checkpoint(smaller.unionByName(smallest.withColumnRenamed("_min", "dst")).distinct())
    roots = links.select(src.alias("id"), dst.alias("component"))
    return vertices.select("id").join(roots, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components: ``(src, dst)`` without those that close a circle in their partition."""
    ends = edges.select("src", "dst")
    return ends.mapInArrow(graph_tasks.without_circles, ends.schema)


def shared_members(sets: DataFrame, least: int, per_row: int) -> DataFrame:
    """Pairs of sets with at least ``least`` common members, each pair once.

    ``sets`` has distinct rows of ``id`` and a whole-number ``member``. The sets are
    dealt into blocks, and each task gets two blocks and counts all pairs
    between them. So every count is final where it is made, and only the sets
    travel, once for every block and in rows of about ``per_row`` members,
    however many pairs they form. Returns ``(a, b, shared, size_a, size_b)``.
    """
    blocks = max(BLOCKS, -(-sets.count() // MEMBERS_PER_BLOCK))
    sizes = sets.groupBy("id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least)
    part = F.pmod(F.xxhash64("member"), F.ceil(F.col("size") / per_row))
    rows = sets.join(sizes, "id").groupBy("id", "size", part.alias("part")).agg(F.collect_list("member").alias("members"))
    block, other = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    dealt = rows.select("id", "size", "members", block.alias("block"), other.alias("other"))
    both = dealt.select("id", "size", "members", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return graph_tasks.count_shared(batches, least)

    kind = sets.schema["id"].dataType.simpleString()
    return both.groupBy("low", "high").applyInArrow(count, f"a {kind}, b {kind}, shared bigint, size_a bigint, size_b bigint")
