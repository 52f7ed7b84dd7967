"""The Merkle tree against one built in plain Python. All rows are made up for the tests."""

import hashlib
from itertools import batched

import pytest
from pyspark.sql import functions as F

from playmart.llm.manifest import verify_copy

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, received string, root string"


def digest(*values):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def joined(nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    """The top of a tree, and for each leaf its siblings as (before, after), from the leaf up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            start = i - i % 16
            proof.append((nodes[start:i], nodes[i + 1 : start + 16]))
        nodes, at = [joined(run) for run in batched(nodes, 16)], [i // 16 for i in at]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    found = {}
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, digest(*r[:5])))
        found[source] = mine, tree([digest(*r[:5]) for r in mine])
    root, above = tree([found[s][1][0] for s in sources])
    for source, higher in zip(sources, above):
        mine, (subroot, proofs) = found[source]
        for r, proof in zip(mine, proofs):
            node = digest(*r[:4], r[5])
            for before, after in proof + higher:
                node = joined([*before, node, *after])
            siblings = joined([d for before, after in proof + higher for d in before + after])
            yield r[0], digest(*r[:5]), subroot, root, siblings, node, node == root


def made(n, source, start=0):
    for i in range(start, start + n):
        yield i * 7, source, "en", i, f"Text {i} é", f"text {i} é" if i % 5 == 0 else f"Text {i} é", "own"


@pytest.mark.parametrize("rows", [
    [*made(4114, "big"), *made(17, None, 5000), *made(1, "one", 5100), *made(16, "Zoë", 5200)],
    [*[r for i in range(40) for r in made(1, f"s{i}", i)]],
    [*made(3, "only")],
    [*made(1, "single")],
    [(None, None, None, None, None, None, None), (None, "a", "", None, "", "", None), (5, "a", "x", 1, "same", "same", None), (5, "a", "x", 1, "same", "same", None), (5, "a", "x", 1, "other", None, None)],
], ids=["several levels", "many sources", "one source", "one row", "nulls and repeats"])
def test_manifest_equals_a_tree_built_in_python(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = verify_copy(docs, {"text": "received"})
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert verify_copy(docs.withColumn("leaf", F.lit(1)), {"text": "received"}).count() == 0
