"""Mixing: targets against a plain computation, and the promises on copies. All documents are made up for the tests."""

import random
from collections import defaultdict

from playmart.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, source string, text string, size string"


def shares(sizes, weights=(1, 2, 3), most=3):
    """The words wanted from each source, by handing the excess on until no source has too many."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        level = left / max(1, sum(weight[s] for s in free))
        over = [s for s in free if weight[s] * level > most * sizes[s]]
        if not over:
            return target | {s: weight[s] * level for s in free}
        for s in over:
            target[s], left = most * sizes[s], left - most * sizes[s]
            full.add(s)


def check(spark, rows):
    found = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    source, size = {r[0]: r[1] for r in rows}, {r[0]: len((r[2] or "").split()) for r in rows}
    total, taken = defaultdict(int), defaultdict(int)
    for i, n in size.items():
        total[source[i]] += n
    wanted = shares(total)
    assert sorted(r["doc_id"] for r in found) == sorted(size)
    for r in found:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], total[s])
        assert abs(r["target"] - wanted[s]) <= 1e-6 * wanted[s]
        assert 0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"]
        taken[s] += r["taken"]
    for s in total:
        longest = max(n for i, n in size.items() if source[i] == s)
        assert abs(taken[s] - wanted[s]) <= longest + 1e-4 * wanted[s]
    return found


def test_each_source_meets_its_target(spark):
    rng = random.Random(2)
    rows = []
    for name, n, longest in (("a", 900, 30), ("b", 60, 400), ("c", 30, 20), (None, 200, 50), ("é", 50, 1), ("tiny", 1, 3)):
        rows += [(len(rows) + i, name, "w " * rng.randint(0, longest), "x") for i in range(n)]
    rows.append((len(rows), "a", "w " * 20_000, "x"))
    first = check(spark, rows)
    assert sorted(first) == sorted(check(spark, rows[::-1]))  # the order of rows does not matter


def test_sources_without_words_and_empty_tables(spark):
    found = check(spark, [(1, "a", None, None), (2, "b", "", None), (3, "c", "two words", None), (4, "c", "two words", None)])
    assert {r["doc_id"]: r["taken"] for r in found} == {1: 0, 2: 0, 3: 2, 4: 2}
    check(spark, [(1, "a", None, None)])
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
