"""App-activity reports over the staged log (any page, matched or not).

All are grouped aggregates with map-side partial aggregation; distinct counts
use Spark's two-phase distinct aggregation, so a heavy account adds rows to
one group's partial counts, not to a single task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.columns import ascending_key, order_key
from playmart.functions.time import iso_week_start, utc_date, utc_hour_start
from playmart.plans.star import PLAY_PAGE, plays


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts").isNotNull())


def page_views_daily(events: DataFrame) -> DataFrame:
    return (
        _timed(events)
        .groupBy(utc_date("ts").alias("day"), "page")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
    )


def error_rate_daily(events: DataFrame) -> DataFrame:
    agg = _timed(events).groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 404).alias("errors")
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


def ad_impressions_daily(events: DataFrame) -> DataFrame:
    ads = _timed(events).where(F.col("page") == "Roll Advert")
    agg = ads.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("adverts"),
        F.count_if(F.col("level") == "free").alias("free_adverts"),
        F.countDistinct("user_id").alias("users_reached"),
    )
    per_user = F.when(F.col("users_reached") > 0, F.col("adverts") / F.col("users_reached"))
    return agg.withColumn("adverts_per_user", per_user)


def daily_active_users(events: DataFrame) -> DataFrame:
    rows = _timed(events).where(F.col("user_id").isNotNull())
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
        F.count(F.lit(1)).alias("events"),
    )


def weekly_active_users(events: DataFrame) -> DataFrame:
    rows = _timed(events).where(F.col("user_id").isNotNull())
    return rows.groupBy(iso_week_start(utc_date("ts")).alias("week_start")).agg(
        F.countDistinct("user_id").alias("active_users"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
    )


def plays_by_level_daily(events: DataFrame) -> DataFrame:
    return (
        _timed(plays(events))
        .groupBy(utc_date("ts").alias("day"), "level")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def top_locations(events: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        plays(events)
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )
    order = [F.desc("plays"), F.asc("location")]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "location", "plays", "listeners")


def plays_by_user_agent(events: DataFrame) -> DataFrame:
    return plays(events).groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def suspicious_play_rates(events: DataFrame, threshold: int = 60) -> DataFrame:
    rows = plays(events).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    agg = rows.groupBy("user_id", utc_hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("session_id").alias("sessions")
    )
    return agg.where(F.col("plays") > threshold)


def listening_seconds_per_user_day(events: DataFrame) -> DataFrame:
    rows = plays(events).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("user_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("decimal(28,5)").alias("listened_seconds"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    is_play = F.col("page") == PLAY_PAGE
    agg = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.countDistinct(F.when(is_play, F.col("song"))).alias("distinct_songs"),
    )
    return agg.select(
        "session_id", "user_id", "start_ts", "end_ts",
        (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
        "events", "plays", "distinct_songs",
    )


def user_listening_summary(events: DataFrame, fact: DataFrame) -> DataFrame:
    is_play = F.col("page") == PLAY_PAGE
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(is_play).alias("plays"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0)).cast("decimal(28,5)").alias("listening_seconds"),
    )
    matched = fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("matched_plays"),
        F.countDistinct("song_id").alias("distinct_songs"),
        F.countDistinct("artist_id").alias("distinct_artists"),
    )
    joined = per_user.join(matched, "user_id", "left").fillna(
        0, subset=["matched_plays", "distinct_songs", "distinct_artists"]
    )
    return joined.select(
        "user_id", "plays", "matched_plays", "distinct_songs", "distinct_artists",
        "sessions", "first_ts", "last_ts", "listening_seconds",
    )


def churned_users(events: DataFrame) -> DataFrame:
    users = events.where(F.col("user_id").isNotNull())
    cancel = F.col("page") == "Cancellation Confirmation"
    first_cancel = order_key(ascending_key("ts"), ascending_key("songplay_id"))
    agg = users.groupBy("user_id").agg(
        F.count_if(cancel).alias("_cancels"),
        F.min(F.when(cancel, F.col("ts"))).alias("churn_ts"),
        F.min_by(F.when(cancel, F.col("level")), F.when(cancel, first_cancel)).alias("level"),
        F.countDistinct(utc_date("ts")).alias("active_days"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
    )
    return agg.where(F.col("_cancels") > 0).select("user_id", "churn_ts", "level", "active_days", "plays")


def upgrade_funnel(events: DataFrame) -> DataFrame:
    users = events.where(F.col("user_id").isNotNull())
    per_user = users.groupBy("user_id").agg(
        F.max((F.col("level") == "free").cast("int")).alias("free"),
        F.max((F.col("page") == "Upgrade").cast("int")).alias("visited"),
        F.max((F.col("page") == "Submit Upgrade").cast("int")).alias("submitted"),
        F.min(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("first_submit"),
    ).where(F.col("free") == 1)
    submit_times = per_user.where(F.col("first_submit").isNotNull()).select("user_id", "first_submit")
    paid_later = (
        users.where(F.col("level") == "paid")
        .select("user_id", "ts")
        .join(submit_times, "user_id")
        .where(F.col("ts") > F.col("first_submit"))
        .select("user_id")
        .distinct()
        .withColumn("paid_after", F.lit(1))
    )
    joined = per_user.join(paid_later, "user_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("free_users"),
        F.count_if(F.col("visited") == 1).alias("visited_upgrade"),
        F.count_if(F.col("submitted") == 1).alias("submitted_upgrade"),
        F.count_if(F.col("paid_after") == 1).alias("paid_after"),
    )


def _active_user_days(events: DataFrame) -> DataFrame:
    rows = _timed(events).where(F.col("user_id").isNotNull())
    return rows.select("user_id", utc_date("ts").alias("day")).distinct()


def new_vs_returning_users_daily(events: DataFrame) -> DataFrame:
    days = _active_user_days(events)
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    joined = days.join(first, "user_id")
    return joined.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_users"),
    )


def first_week_cohort_retention(events: DataFrame) -> DataFrame:
    weeks = _active_user_days(events).select("user_id", iso_week_start("day").alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(cohort, "user_id")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    joined = active.join(sizes, "cohort_week")
    return joined.select(
        "cohort_week", "week_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def user_location_changes(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("user_id").isNotNull() & F.col("location").isNotNull())
    order = order_key(ascending_key("ts"), ascending_key("songplay_id"))
    agg = rows.groupBy("user_id").agg(
        F.countDistinct("location").alias("locations"),
        F.min_by("location", order).alias("first_location"),
        F.max_by("location", order).alias("last_location"),
    )
    return agg.where(F.col("locations") >= 2)


def user_listening_streaks(events: DataFrame) -> DataFrame:
    """Per listener: the longest run of consecutive UTC days with a play, and how many runs there were.

    Distinct (user, day) pairs are numbered per user in day order; days of
    one run share ``day - number``. The window spans one user's distinct
    days, never their events. Ties between equally long runs go to the
    earliest.
    """
    days = (
        plays(events)
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
    )
    island = F.date_sub("day", F.row_number().over(Window.partitionBy("user_id").orderBy("day")))
    runs_ = days.withColumn("_island", island).groupBy("user_id", "_island").agg(
        F.min("day").alias("_from"), F.max("day").alias("_to"), F.count(F.lit(1)).alias("_len")
    )
    best = runs_.groupBy("user_id").agg(
        F.min_by(F.struct("_len", "_from", "_to"), F.struct(-F.col("_len"), F.col("_from"))).alias("_b"),
        F.count(F.lit(1)).alias("streaks"),
    )
    return best.select(
        "user_id",
        F.col("_b._len").cast("int").alias("longest_days"),
        F.col("_b._from").alias("longest_from"),
        F.col("_b._to").alias("longest_to"),
        "streaks",
    )
