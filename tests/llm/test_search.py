"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from playmart.config import fresh_run_dir
from playmart.llm import search as module
from playmart.llm.search import pack, search, unpack, write_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k=20):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    for item, text in items:
        scores = []
        for i, c in counted:
            norm = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            points = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t in terms(text) if t in c)
            scores.append((-points, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "É", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 3, " ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 40, 300])))) for i in range(1500)]
    docs += [(9001, None), (9002, "W3, w3;W399\x1cthe"), (9003, "..!"), (9004, docs[7][1]), (9005, docs[7][1])]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 10, 60])))) for i in range(30)]
    return docs, [*items, (30, None), (31, "unheard of"), (32, "the the w0 w1 w2 w3 w4 w5")]


@pytest.mark.parametrize(("shard", "queries"), [(10_000, 1_000), (300, 7)])
def test_best_documents_equal_a_full_scoring(spark, tables, monkeypatch, shard, queries):
    monkeypatch.setattr(module, "SHARD", shard)
    monkeypatch.setattr(module, "QUERIES", queries)
    docs, items = tables
    folder = fresh_run_dir(spark, "index")
    write_index(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, term string").repartition(2), folder)
    found = search(spark, folder, spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items))


def test_unneeded_blocks_stay_compressed():
    rare = module.Postings([{"first": 0, "top": 900, "postings": pack(np.array([0, 1, 9, 9]))[0].tobytes()}])
    common = module.Postings([{"first": i * 100, "top": 5, "postings": pack(np.array([0, 1, 1, 1]))[0].tobytes()} for i in range(10)])
    module.best_of_shard([(1000, rare), (1, common)], np.full(1000, 100), 1)
    assert list(common.open) == [0]


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 127, 128, 16_383, 16_384, 2**40, 5])
    data, size = pack(numbers)
    assert unpack(data.tobytes()).tolist() == numbers.tolist()
    assert size.tolist() == [1, 1, 1, 2, 2, 3, 6, 1]


def test_empty_tables(spark, tables):
    folder = fresh_run_dir(spark, "index")
    write_index(spark.createDataFrame([], "doc_id bigint, text string"), folder)
    queries = spark.createDataFrame(tables[1], "item_id int, text string")
    assert search(spark, folder, queries).count() == 0
    assert search(spark, folder, queries.limit(0)).count() == 0
