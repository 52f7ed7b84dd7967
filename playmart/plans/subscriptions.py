"""How the number of paying users moves from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.time import utc_date

CANCELLED_PAGE = "Cancellation Confirmation"
MOVES = ("joined", "upgraded", "cancelled", "downgraded")


def subscriber_movements(events: DataFrame) -> DataFrame:
    """Opening and closing subscribers of every UTC month, and what changed between them.

    A user subscribes from an event at level 'paid' until one at another level
    or a cancellation. Events are reduced to each user's last one per month
    before anything is ordered, so a heavy account costs no more than others.
    Months without events are listed too; events without user, time or level
    are left out.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
    cancels = F.coalesce(F.col("page") == CANCELLED_PAGE, F.lit(False))
    last = F.max(F.struct("ts", "songplay_id", ((F.col("level") == "paid") & ~cancels).alias("pays"), cancels.alias("cancels")))
    monthly = known.groupBy("user_id", F.trunc(utc_date("ts"), "month").alias("month")).agg(last.alias("last"))
    before = F.lag("last.pays").over(Window.partitionBy("user_id").orderBy("month"))
    states = monthly.select("month", "last.pays", "last.cancels", before.alias("paid"))
    starts, stops = F.col("pays") & ~F.coalesce("paid", F.lit(False)), ~F.col("pays") & F.col("paid")
    moves = states.groupBy("month").agg(
        F.count_if(starts & F.col("paid").isNull()).alias("joined"), F.count_if(starts & F.col("paid").isNotNull()).alias("upgraded"),
        F.count_if(stops & F.col("cancels")).alias("cancelled"), F.count_if(stops & ~F.col("cancels")).alias("downgraded"),
    )
    calendar = Window.orderBy("month")  # one row per month
    until = F.coalesce(F.add_months(F.lead("month").over(calendar), -1), "month")
    months = moves.withColumn("_until", until).select("*", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    every = months.select(F.col("_month").alias("month"), *[F.when(F.col("_month") == F.col("month"), F.col(m)).otherwise(0).alias(m) for m in MOVES])
    change = F.col("joined") + F.col("upgraded") - F.col("cancelled") - F.col("downgraded")
    closing = every.withColumn("closing", F.sum(change).over(calendar))
    return closing.select("month", (F.col("closing") - change).alias("opening"), *MOVES, "closing")
