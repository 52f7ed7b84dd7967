"""Mixing sources to target weights by entropy balancing.

Each source has a number of words that the mix should take from it. Among all
ways to repeat or leave out documents that meet it, the closest in entropy to
taking every document once gives a document of ``size`` words the rate
``exp(tilt * size)``, at most ``most``. The source's tilt solves a convex dual
problem of one unknown; Newton steps for all sources at once need only the
number of documents of each size. Rates are then rounded to whole copies along
the documents sorted by size, so a source misses its target by no more than
its longest document.

Sums are exact integers, so neither the order of rows nor a lost executor
changes a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import materialized
from playmart.llm.places import POSITION, stretches

WORD = r"[^\x20\x09-\x0D]+"
BITS = 20
ONE = 1 << BITS  # a rate of one copy


def _shares(sources: DataFrame, most: int) -> DataFrame:
    """Adds each source's ``target``: all words shared by weight, none above ``most`` times its size."""
    limit = most * F.col("source_size")
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) > limit
        row = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        raised = ((row["all"] or 0) - (row["full"] or 0)) / (row["weights"] or 1)
        if raised <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit.cast("double")))
        level = raised


def _tilts(classes: DataFrame, sources: DataFrame, most: int, tolerance: float = 1e-7, steps: int = 60) -> DataFrame:
    """Solve for each source's ``tilt`` by Newton steps, kept inside a bracket that halves when a step leaves it."""
    target, total = F.col("target"), F.col("source_size").cast("double")
    bound = F.log(F.least(F.greatest(target / total, F.lit(1e-300)), F.lit(float(most)))) / F.col("shortest")
    full = target >= most * total
    state = sources.where("source_size > 0").select(
        "_source", "target", F.when(target < total, bound).otherwise(0.0).alias("low"),
        F.when(target < total, 0.0).otherwise(F.log(F.lit(float(most))) / F.col("shortest")).alias("high"), full.alias("done"),
    ).withColumn("tilt", F.when(F.col("done"), F.col("high")).otherwise(0.0)).checkpoint()
    for _ in range(steps):
        if state.where("not done").isEmpty():
            break
        rate = F.floor(F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most))) * (1 << 30))  # whole numbers, so sums don't depend on their order
        words = (F.col("n") * F.col("size")).cast("decimal(20,0)")
        free = F.col("tilt") * F.col("size") < F.log(F.lit(float(most)))
        sums = classes.where("size > 0").join(state.where("not done").select("_source", "tilt"), "_source").groupBy("_source").agg(
            F.sum(words * rate.cast("decimal(18,0)")).alias("_taken"),
            F.sum(F.when(free, words * (rate * F.col("size")).cast("decimal(20,0)"))).alias("_slope"),
        )
        taken, slope = (F.col(c).cast("double") / (1 << 30) for c in ("_taken", "_slope"))
        tilt = F.col("tilt")
        state = state.join(sums, "_source", "left").withColumns({
            "low": F.when(taken <= target, tilt).otherwise(F.col("low")), "high": F.when(taken >= target, tilt).otherwise(F.col("high")),
            "_newton": tilt + (target - taken) / slope, "done": F.col("done") | (F.abs(taken - target) <= tolerance * target),
        })
        inside = (F.col("_newton") > F.col("low")) & (F.col("_newton") < F.col("high"))
        step = F.when(inside, F.col("_newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = state.withColumn("tilt", F.when(F.col("done"), tilt).otherwise(step)).select("_source", "target", "low", "high", "done", "tilt").checkpoint()
    return state.select("_source", "tilt")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, source: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often a training mix takes each document.

    Sources in code-point order, null last, get ``weights`` in turn. The mix
    has as many words as the corpus, shared by weight; a source gives at most
    ``most`` times its words, and what it can't give goes to the others.
    Returns ``(id, size, source_size, target, copies, taken)``: words of the
    document and of its source, the words wanted from the source, how often
    the document is taken, 0 to ``most``, and the words this makes. A null
    text has no words. Equal rows are documents of their own.
    """
    named = F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))  # null comes last
    sized = docs.select(F.col(id_col).alias("_id"), named.alias("_source"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    placed, found = stretches(sized, ["_source", "size"], [F.col("_id")])
    classes = materialized(found.groupBy("_source", "size").agg(F.first("_members").alias("n")), "sizes")

    totals = classes.groupBy("_source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"))
    ranked, ranks = stretches(totals.withColumn("_all", F.lit(0)), ["_all"], [F.col("_source")])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.expr(POSITION) % len(weights) + 1).cast("int"))
    sources = materialized(_shares(materialized(ranked.join(ranks, ["_part", "_all"]).select("_source", "source_size", "shortest", weight.alias("weight")), "sources"), most), "targets")

    tilted = classes.join(sources.select("_source", "source_size", "target"), "_source").join(_tilts(classes, sources, most), "_source", "left")
    rate = F.least(F.round(F.exp(F.coalesce("tilt", F.lit(0.0)) * F.col("size")) * ONE), F.lit(float(most * ONE))).cast("bigint")
    shorter = Window.partitionBy("_source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rates = tilted.withColumn("_rate", rate).withColumn("_sum", F.coalesce(F.sum(F.col("n") * F.col("_rate")).over(shorter), F.lit(0)))

    # Copies so far are the rates so far, rounded; a document gets what it adds.
    so_far = F.col("_sum") + F.expr(POSITION) * F.col("_rate") + ONE // 2
    copies = F.shiftright(so_far + F.col("_rate"), BITS) - F.shiftright(so_far, BITS)
    each = placed.join(found.join(rates, ["_source", "size"]), ["_part", "_source", "size"])
    return each.select(F.col("_id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
