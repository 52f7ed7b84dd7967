"""Near duplicates, passages and leaks against brute force. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm.decontamination import benchmark_leaks
from playmart.llm.embedding_duplicates import near_duplicate_vectors
from playmart.llm.near_duplicates import near_duplicates
from playmart.llm.passages import compact_windows, cut_passages, repeated_passages, smallest_of_runs
from playmart.operators.graph import connected_components


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def components(ids, linked):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.fixture(scope="module")
def copies():
    """Copies with more and more words replaced, so many pairs lie near the threshold."""
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: "One two", 3: "one  TWO", 4: "one two three"}
    for _ in range(12):
        base = words(rng, rng.choice([30, 200]))
        for _ in range(12):
            copy = [f"x{rng.randrange(10**6)}" if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            texts[len(texts)] = " ".join(copy)
    return texts


def test_near_duplicates_equal_brute_force(spark, copies):
    sets = {i: shingles(t) for i, t in copies.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    docs = spark.createDataFrame([(i, t, "x") for i, t in copies.items()], "doc_id bigint, text string, id string")
    found = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(sets, linked)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_repeated_rows_do_not_hide_near_duplicates(spark, copies):
    docs = spark.createDataFrame(list(copies.items()), "doc_id bigint, text string")
    once, twice = ({(r["doc_id"], r["component_id"]) for r in near_duplicates(d).collect()} for d in (docs, docs.union(docs)))
    assert once == twice


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 64))
    vectors = np.concatenate([centres + rng.standard_normal(centres.shape) * s for s in (0, 0.15, 0.2, 0.25)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist())]
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert all((found[1000 + i]["n_links"], found[1000 + i]["kept"]) == (0, True) for i in range(len(odd)))
    assert found[2000]["component_id"] == found[0]["component_id"] == 0
    wanted = linked.sum(axis=1) - 1 + linked[0]
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= wanted).all() and got.sum() >= 0.9 * wanted.sum()


def test_close_vectors_are_found_in_a_large_table_with_a_common_topic(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((70_000, 64))
    vectors[::3] = vectors[0] + 0.8 * vectors[::3]
    near = vectors[:3000] / np.linalg.norm(vectors[:3000], axis=1, keepdims=True)
    aside = rng.standard_normal(near.shape)
    aside -= (aside * near).sum(axis=1, keepdims=True) * near
    near = 0.952 * near + (1 - 0.952**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    every = np.concatenate([vectors, near])
    pq.write_table(pa.table({"vec_id": np.arange(len(every)), "embedding": list(every)}), tmp_path / "vectors.parquet")
    found = near_duplicate_vectors(spark.read.parquet(str(tmp_path / "vectors.parquet"))).toPandas().set_index("vec_id")["component_id"].sort_index()
    together = found.loc[:2999].to_numpy() == found.loc[70_000:].to_numpy()
    assert together[::3].mean() >= 0.95 and together.mean() >= 0.95


def test_compact_windows_cover_every_run_once():
    values = np.random.default_rng(4).permutation(60)
    places = np.flatnonzero(smallest_of_runs(values, 10))
    windows = list(zip(places, *compact_windows(values, places)))
    for i in range(51):
        for j in range(i + 9, 60):
            assert [p for p, a, b in windows if a <= i <= p <= j <= b] == [i + int(values[i : j + 1].argmin())]


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(8)
    passage = words(rng, 60)
    near = [*passage[:30], "changed", *passage[31:]]
    texts = [words(rng, 80) + passage, passage + words(rng, 40), words(rng, 90) + near + words(rng, 5), words(rng, 200), words(rng, 10) + passage[:30], passage]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(6, None, "x"), (7, "", "x")], "doc_id bigint, text string, source string")
    found = repeated_passages(docs)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert {i: (r["source_id"], r["start_word"], r["end_word"]) for i, r in rows.items()} == {1: (0, 0, 60), 2: (0, 90, 150), 5: (0, 0, 60)}
    left = {r["doc_id"]: r["text"] for r in cut_passages(docs, found).collect()}
    assert {i: t.split() for i, t in left.items() if t} == {0: texts[0], 1: texts[1][60:], 2: texts[2][:90] + texts[2][150:], 3: texts[3], 4: texts[4]}
    assert left[6] is None and left[7] == "" and 5 not in left
    assert repeated_passages(docs.where("doc_id = 3")).count() == repeated_passages(docs.where("doc_id < 0")).count() == 0


def test_exact_repeats_are_found_behind_a_reworded_first_text(spark):
    rng = random.Random(21)
    texts = []
    for _ in range(60):
        passage = words(rng, 50)
        texts += [words(rng, 30) + passage[:32] + words(rng, 40), words(rng, 40) + passage + words(rng, 30), words(rng, 20) + passage + words(rng, 50)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {(r["doc_id"], r["source_id"], r["start_word"], r["end_word"]) for r in repeated_passages(docs).collect()}
    assert found == {(i, i - 1, 20, 70) for i in range(2, len(texts), 3)}


def test_reworded_repeats_are_found_behind_another_first_text(spark):
    rng = random.Random(22)
    stock = words(rng, 14)
    texts = []
    for _ in range(60):
        passage = words(rng, 50)
        reworded = [w if i not in (16, 33) else "other" for i, w in enumerate(passage)]
        texts += [stock + words(rng, 16) + passage[:32] + words(rng, 40), stock + words(rng, 26) + passage + words(rng, 30), stock + words(rng, 6) + reworded + words(rng, 50)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {(r["doc_id"], r["source_id"], r["start_word"], r["end_word"]) for r in repeated_passages(docs).collect()}
    assert found == {(i, i - 1, 20, 70) for i in range(2, len(texts), 3)}


def test_a_passage_beside_an_endless_phrase_is_found(spark):
    rng = random.Random(12)
    passage = words(rng, 60)
    chant = ["again", "and"] * 400
    docs = spark.createDataFrame([(0, " ".join(passage + chant)), (1, " ".join(words(rng, 90) + passage)), (2, " ".join(words(rng, 70) + chant))], "doc_id bigint, text string")
    found = {(r["doc_id"], r["source_id"], r["start_word"], r["end_word"]) for r in repeated_passages(docs).collect()}
    assert found == {(1, 0, 90, 150), (2, 0, 70, 870)}


def test_leaks_tolerate_replaced_words(spark):
    rng = random.Random(9)
    item, short = words(rng, 30), words(rng, 4)
    replaced = [w if i % 8 else "other" for i, w in enumerate(item)]
    texts = [words(rng, 50) + item + words(rng, 20), words(rng, 20) + replaced, words(rng, 300), item[:8] + words(rng, 30), short + words(rng, 9)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, " ".join(short)), (3, None)], "item_id bigint, text string")
    found = benchmark_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1)}
    assert benchmark_leaks(docs, items.where("item_id > 3")).count() == 0


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(300), 300)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    found = connected_components(spark.range(301), edges).collect()
    assert {r["id"]: r["component"] for r in found} == {**dict.fromkeys(range(300), 0), 300: 300}
