"""Small operators: key filters, distinct keys, numeric quantizing (rows made up for the test)."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from playmart import config
from playmart.functions.numeric import decimal_text, quantize, truncate_whole
from playmart.jobs import inputs
from playmart.operators import graph_tasks
from playmart.operators.graph import connected_components, shared_members, spanning_edges
from playmart.operators.keys import distinct_keys, join_distinct_keys
from playmart.plans import graphs
from playmart.plans.audits import EVENT_IDENTITY, dedupe_event_log, first_deliveries
from support import normalized


def test_key_filter_equals_the_literal_distinct_key_join(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (2, "d"), (None, "e"), (3, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    literal = distinct_keys(df, "k").join(df, "k")
    assert normalized(join_distinct_keys(df, "k").select("k", "v").collect()) == normalized(literal.select("k", "v").collect())
    assert sorted(r.k for r in distinct_keys(df, "k").collect() if r.k is not None) == [1, 2, 3]
    assert distinct_keys(df, "k").where(F.col("k").isNull()).count() == 1


def test_quantize_rounds_half_up_or_truncates(spark):
    df = spark.createDataFrame([("200.123455",), ("-200.123455",), ("1.5",), ("-1.5",), (None,)], "x string")
    got = df.select(
        quantize("x", 5).alias("q5"),
        quantize("x", 0).alias("q0"),
        quantize("x", 0, rounding="down").alias("t0"),
        truncate_whole(F.col("x").cast("decimal(18,6)")).alias("w"),
    ).collect()
    assert [r.q5 for r in got] == [Decimal("200.12346"), Decimal("-200.12346"), Decimal("1.50000"), Decimal("-1.50000"), None]
    assert [r.q0 for r in got] == [Decimal("200"), Decimal("-200"), Decimal("2"), Decimal("-2"), None]
    assert [r.t0 for r in got] == [Decimal("200"), Decimal("-200"), Decimal("1"), Decimal("-1"), None]
    assert [r.w for r in got] == [200, -200, 1, -1, None]


def test_decimal_text_keeps_five_places(spark):
    df = spark.createDataFrame([(Decimal("59.91"),), (Decimal("-0.5"),), (Decimal("0"),), (None,)], "x decimal(18,5)")
    assert [r.t for r in df.select(decimal_text("x").alias("t")).collect()] == ["59.91000", "-0.50000", "0.00000", None]


def test_larger_logs_get_more_shuffle_partitions(spark, tmp_path, monkeypatch):
    before = {c: spark.conf.get(c, None) for c in (config.PARTITIONS_CONF, *config.SIZE_CONFS)}
    spark.range(50_000).select(F.rand(1)).write.parquet(f"{tmp_path}/event_log.parquet")  # about 400 kB
    try:
        inputs.event_log(spark, str(tmp_path))
        assert spark.conf.get(config.PARTITIONS_CONF) == before[config.PARTITIONS_CONF]
        monkeypatch.setattr(config, "INPUT_PER_PARTITION", 10_000)
        inputs.event_log(spark, str(tmp_path))
        assert 40 <= int(spark.conf.get(config.PARTITIONS_CONF)) <= 60
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_first_deliveries_are_the_rows_that_deduplication_keeps(spark):
    rows = spark.range(60).select(
        F.col("id").alias("songplay_id"), F.lit("file").alias("log_file"),
        *[F.when(F.col("id") % 7 != i % 7, (F.col("id") % 20).cast("string")).alias(c) for i, c in enumerate(EVENT_IDENTITY)],
    )
    rows = rows.unionByName(rows.withColumn("songplay_id", F.col("songplay_id") + 100)).unionByName(rows)
    kept = sorted(r[0] for r in dedupe_event_log(rows).select("songplay_id").collect())
    assert sorted(r[0] for r in first_deliveries(rows).collect()) == kept
    assert len(kept) == 60


def test_shared_members_are_counted_without_moving_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(graph_tasks, "PAIRS_AT_ONCE", 40)
    rng = random.Random(2)
    sets = {f"s{i:02d}": set(rng.sample(range(-20, 20), rng.randint(1, 30))) for i in range(60)}
    rows = spark.createDataFrame([(k, m) for k, members in sets.items() for m in members], "id string, member long")
    found = shared_members(rows, 4, per_row=7)
    got = sorted((*sorted([(r.a, r.size_a), (r.b, r.size_b)]), r.shared) for r in found.collect())
    pairs = itertools.combinations(sorted(sets), 2)
    assert got == [((a, len(sets[a])), (b, len(sets[b])), len(sets[a] & sets[b])) for a, b in pairs if len(sets[a] & sets[b]) >= 4]


def test_co_listening_moves_no_pairs_of_artists(spark):
    fact = spark.createDataFrame([(f"AR{a}", u) for a in range(4) for u in range(6)], "artist_id string, user_id long")
    plan = graphs.artist_co_listening(fact)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(artist_a" not in plan and "hashpartitioning(artist_b" not in plan


def test_spanning_edges_keep_the_components_with_few_edges(spark):
    edges = spark.createDataFrame([(a, b) for k in (0, 100) for a in range(k, k + 30) for b in range(k, k + 30)], "src long, dst long")
    few = spanning_edges(edges.coalesce(1))
    assert few.count() == 2 * 29
    labels = {r.id: r.component for r in connected_components(edges.select(F.col("src").alias("id")).distinct(), few).collect()}
    assert labels == {k + i: k for k in (0, 100) for i in range(30)}
