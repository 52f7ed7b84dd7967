"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. Up to 16 neighbouring nodes form a run, whose digest is
the node above. Each source has a tree of its own, so a source can be checked
or replaced alone, and the tops of the sources form the tree of the dataset.

A window over each run gives every node its siblings by ``lag`` and ``lead``
at fixed offsets, and the run's first node hashes the parent. No window holds
more than one run, so a source with a third of all rows is no different from
others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import materialized
from playmart.llm.places import POSITION, stretches

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over values as text, each after its length in bytes; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds to each node the digests ``before`` and ``after`` it in its run, and the run's number."""
    run = Window.partitionBy("_tree", "_run").orderBy("_at")
    slot, length = F.col("_at") % RUN, F.least(F.lit(RUN), F.col("_members") - F.col("_run") * RUN)
    before = [F.when(slot >= k, F.lag("node", k).over(run)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("node", k).over(run)) for k in range(1, RUN)]
    numbered = nodes.withColumn("_run", F.floor(F.col("_at") / RUN))
    return numbered.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of each tree from the leaves up, with siblings, and the top of each tree."""
    levels = []
    while not nodes.where("_members > 1").isEmpty():
        levels.append(_with_siblings(nodes))
        joined = F.when(F.col("_members") > 1, F.sha2(F.concat("node", "after"), 256)).otherwise(F.col("node"))  # a lone node is its tree's top
        parents = levels[-1].where(F.col("_at") % RUN == 0)
        nodes = materialized(parents.select("_tree", F.col("_run").alias("_at"), F.ceil(F.col("_members") / RUN).alias("_members"), joined.alias("node")), "nodes")
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with each node's proof; ``tops`` holds ``_tree``, ``proof`` and columns to pass down."""

    def below(above: DataFrame, level: DataFrame) -> DataFrame:
        step = F.array(F.struct("before", "after"))
        joined = level.join(above.select("_tree", F.col("_at").alias("_run"), "proof", *passed), ["_tree", "_run"])
        return joined.withColumn("proof", F.when(F.col("_members") > 1, F.concat(step, "proof")).otherwise(F.col("proof"))).drop("_run", "before", "after")

    passed = [c for c in tops.columns if c not in ("_tree", "proof")]
    return reduce(below, reversed(levels), tops.withColumn("_at", F.lit(0).cast("bigint")))


def _leaves(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    placed, found = stretches(rows, ["_tree"], [*map(F.col, order), F.col("node")])
    return placed.join(found, ["_part", "_tree"]).withColumn("_at", F.expr(POSITION)).drop("_part", "_row", "_first", "_before")


def build_manifest(rows: DataFrame, leaf: Column, source: str = "source", order: Sequence[str] = ("doc_id",), keep: Mapping[str, Column] | None = None) -> DataFrame:
    """The Merkle tree of a dataset, as one row per row with its proof.

    ``leaf`` is a row's digest. Leaves ascend by ``order`` (nulls first) within
    their source, and sources by name, null first; equal rows are leaves of
    their own. Returns ``(*order, *keep, leaf, subroot, root, proof)``:
    ``subroot`` is the source's digest, ``root`` that of the dataset, and
    ``proof`` lists, from the leaf up, the digests before and after the row's
    node in each run. An empty table has no rows.
    """
    kept = {f"_keep{i}": c for i, c in enumerate([*map(F.col, order), *(keep or {}).values()])}
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = _leaves(rows.select(tree.alias("_tree"), leaf.alias("node"), *[c.alias(k) for k, c in kept.items()]), list(kept)[: len(order)])
    levels, subroots = _grow(leaves)
    of_sources, root = _grow(_leaves(subroots.select(F.lit("").alias("_tree"), "node", F.col("_tree").alias("_source")), ["_source"]))
    none = F.array().cast("array<struct<before:string,after:string>>")
    if not of_sources:  # one source or none: its top is the dataset's
        tops = root.select(F.col("_source").alias("_tree"), none.alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    else:
        proven = _descend(of_sources, root.select("_tree", none.alias("proof"), F.col("node").alias("root")))
        tops = proven.select(F.col("_source").alias("_tree"), "proof", F.col("node").alias("subroot"), "root")
    proven = _descend(levels, tops) if levels else leaves.join(tops, "_tree")
    names = [*order, *(keep or {})]
    return proven.select(*[F.col(k).alias(n) for k, n in zip(kept, names)], F.col("node").alias("leaf"), "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verify_copy(rows: DataFrame, received: Mapping[str, str], fields: Sequence[str] = FIELDS, source: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Check a received copy of a dataset, row by row, against the original's manifest.

    ``received`` names, for fields that may have changed on the way, the
    column with the value that arrived. Returns ``(id, leaf, subroot, root,
    proof_sha256, folded_root, verified)``: the original's digests, the digest
    of the row's proof, the root to which the received row leads, and whether
    that is the original's.
    """
    arrived = row_digest([F.col(received.get(f, f)) for f in fields])
    manifest = build_manifest(rows, row_digest([F.col(f) for f in fields]), source, (id_col,), {"_arrived": arrived})
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = manifest.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": fold(F.col("_arrived"), F.col("proof"))})
    return folded.select(id_col, "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
