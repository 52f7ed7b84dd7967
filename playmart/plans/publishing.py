"""Plays for readers outside the company: nobody can be named or singled out."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import materialized
from playmart.plans.star import fact_rows


def _published_places(users: DataFrame, least: int) -> DataFrame:
    """For each gender and location of ``users``, the location that may be published with it; no row if none may."""
    region = F.when(F.contains("location", F.lit(",")), F.trim(F.substring_index("location", ",", -1)))
    places = users.groupBy("gender", "location").agg(F.count("*").alias("n")).withColumn("region", region)
    few = F.col("n") < least
    places = places.withColumn("in_region", F.sum(F.when(few, F.col("n"))).over(Window.partitionBy("gender", "region")))
    fewer = few & (F.col("in_region") < least)
    places = places.withColumn("in_gender", F.sum(F.when(fewer, F.col("n"))).over(Window.partitionBy("gender")))
    shown = F.when(~few, F.col("location")).when(~fewer, F.col("region"))
    return places.where(~fewer | (F.col("in_gender") >= least)).select("gender", "location", shown.alias("shown"))


def anonymous_plays(events: DataFrame, catalog: DataFrame, secret: bytes, least: int = 5) -> DataFrame:
    """Matched plays by day, with a pseudonym for the user and no place that fewer than ``least`` users share.

    ``listener`` is a keyed hash of the user id: the same for the same
    ``secret``, and not to be found by trying out ids without it. It is
    worked out in Python workers, so the secret shows in no query plan.
    Gender and location are those of a user's last play. Where too few users
    share both, the location becomes its region, the text after the last
    comma; where too few share that, it is null; and if too few are left of a
    gender then, their plays are left out. Plays without a user are left out.
    """

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, str(i).encode(), "sha256").hexdigest())

    plays = materialized(fact_rows(events, catalog, extra=("gender",)).where(F.col("user_id").isNotNull()), "plays")
    last = F.max_by(F.struct("gender", "location"), F.struct("start_time", "songplay_id")).alias("last")
    users = plays.groupBy("user_id").agg(last).select("user_id", "last.*")
    places = _published_places(users, least).alias("place")
    same = F.col("user.gender").eqNullSafe(F.col("place.gender")) & F.col("user.location").eqNullSafe(F.col("place.location"))
    shown = users.alias("user").join(places, same).select(
        "user_id", pseudonym("user_id").alias("listener"), "user.gender", F.col("place.shown").alias("location")
    )
    return plays.drop("gender", "location").join(shown, "user_id").select(
        "listener", F.to_date("start_time").alias("day"), "song_id", "artist_id", "level", "gender", "location"
    )
