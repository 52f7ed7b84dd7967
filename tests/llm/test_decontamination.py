"""Benchmark passages with replaced words. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from playmart.llm.decontamination import benchmark_leaks, longest_stretch


def test_longest_stretch_equals_trying_all():
    rng = random.Random(4)
    for _ in range(400):
        item = np.array([rng.randrange(3) for _ in range(rng.randint(1, 25))])
        text = np.array([x if rng.random() < 0.75 else 9 for x in item] + [7] * rng.randint(0, 5))
        offset = rng.choice([0, 0, 0, 1, -2])
        pairs = [(i + offset, i) for i in range(len(item)) if 0 <= i + offset < len(text)]
        longest = max((b - a for a in range(len(pairs)) for b in range(a + 1, len(pairs) + 1) if sum(text[t] == item[i] for t, i in pairs[a:b]) > 0.75 * (b - a)), default=0)
        a, b, equal = longest_stretch(text, item, offset, 0.75)
        assert b - a == longest
        assert equal == sum(text[t] == item[t - offset] for t in range(a, b))


@pytest.fixture(scope="module")
def words():
    return [f"w{i}" for i in range(5000)]


def test_replaced_words_are_tolerated(spark, words):
    rng = random.Random(6)
    items, docs, least = [], [(0, None), (1, ""), (2, " ".join(rng.choices(words, k=3000)))], {}
    for case, (length, replaced, share) in enumerate([(13, 0, 1), (13, 1, 1), (13, 2, 0.95), (20, 4, 0.9), (30, 6, 0.97), (60, 14, 0.97)]):
        for i in range(100):
            key = 1000 * (case + 1) + i
            item = rng.choices(words, k=length)
            leak = list(item)
            for j in rng.sample(range(length), replaced):
                leak[j] = f"x{j}"
            items.append((key, " ".join(item)))
            docs.append((key, " ".join([*rng.choices(words, k=50), *leak, *rng.choices(words, k=50)])))
        least[case + 1] = share
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([*items, (1, None), (2, "w1 w2")], "item_id bigint, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert all(d == i for d, i in pairs)
    shares = {case: sum(d // 1000 == case for d, _ in pairs) / 100 for case in least}
    assert all(shares[case] >= share for case, share in least.items()), shares
