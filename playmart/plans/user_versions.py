"""Users with all their versions, and the version that each play belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart import schemas
from playmart.config import materialized
from playmart.functions.time import epoch_ms_to_timestamp
from playmart.operators.quality import enforce
from playmart.operators.sessions import chunked_last_before, chunked_runs
from playmart.plans import star
from playmart.sources.table_store import TableStore

HOUR_MS = 3_600_000
ATTRIBUTES = ("user_first_name", "user_last_name", "gender", "level")


def user_versions(events: DataFrame) -> DataFrame:
    """One row per version of a user: a run of events with equal names, gender and level.

    Runs are found hour by hour and joined at the borders, so no task sees all
    events of a heavy account. Returns ``(user_id, version, *attributes,
    valid_from_ms, valid_from, valid_to)``; ``valid_to`` is null for the last.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    whole = F.to_json(F.struct(*ATTRIBUTES))  # never null, and different whenever an attribute is
    runs = chunked_runs(rows.select("user_id", "ts", "songplay_id", whole.alias("_whole")), "user_id", "ts", "songplay_id", "_whole", HOUR_MS)
    along = Window.partitionBy("user_id").orderBy("_from", "_from_key")
    values = F.from_json("_whole", ", ".join(f"{a} string" for a in ATTRIBUTES))
    return runs.withColumns({"version": F.row_number().over(along), "_to": F.lead("_from").over(along), "_values": values}).select(
        "user_id", "version", *[F.col(f"_values.{a}").alias(a) for a in ATTRIBUTES], F.col("_from").alias("valid_from_ms"),
        epoch_ms_to_timestamp("_from").alias("valid_from"), epoch_ms_to_timestamp("_to").alias("valid_to"),
    )


def version_of_plays(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Add to each play its user's version at that time: the last one whose ``valid_from`` is not after the play.

    ``plays`` are fact rows with ``ts``. ``versions`` are sorted in among the plays, and each play takes the last
    one before it. Adds ``version``, ``valid_from``, ``level_then`` and
    ``level_now``, the level of the user's last version.
    """
    order = "struct<late:boolean,number:bigint>"
    starts = versions.select(
        "user_id", F.col("valid_from_ms").alias("_ms"), F.struct(F.lit(False), F.col("version").cast("bigint")).cast(order).alias("_order"),
        F.struct("version", "valid_from", F.col("level").alias("level_then")).alias("_version"), F.lit(None).cast("bigint").alias("songplay_id"),
    )
    timed = plays.select(
        "user_id", F.col("ts").alias("_ms"), F.struct(F.lit(True), F.col("songplay_id")).cast(order).alias("_order"),
        F.lit(None).cast(starts.schema["_version"].dataType).alias("_version"), "songplay_id",
    )
    mixed = starts.unionByName(timed)
    found = chunked_last_before(mixed, "user_id", "_ms", "_order", F.col("_version").isNotNull(), F.col("_version"), "_then", HOUR_MS)
    now = versions.groupBy("user_id").agg(F.max_by("level", "version").alias("level_now"))
    then = found.where(F.col("songplay_id").isNotNull()).select("songplay_id", "_then.*")
    return plays.join(then, "songplay_id").join(now, "user_id")


def build_star_with_versions(store: TableStore, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Write the star with all versions of each user, and return each play with its version.

    ``users`` is keyed by ``user_id`` and ``version``, and ``songplays`` names
    the version of its user. Keys and required columns are checked before a
    table is published.
    """
    versions = materialized(user_versions(events), "user_versions")
    plays = materialized(version_of_plays(star.fact_rows(events, catalog, extra=("ts",)), versions), "plays")
    fact, users = schemas.SONGPLAYS, schemas.USERS

    def check_users(rows: DataFrame) -> int:
        return enforce(rows.withColumn("user_version", F.struct("user_id", "version")), users.name, "user_version", [*users.required, "version"])

    store.write(users.name, versions.drop("valid_from_ms"), users.layout_key, check=check_users)
    tables = (
        (fact, plays.select(*fact.columns, "version")), (schemas.SONGS, star.songs_rows(catalog)),
        (schemas.ARTISTS, star.artists_rows(catalog)), (schemas.TIME, star.time_rows(plays)),
    )
    for spec, rows in tables:
        store.write(spec.name, rows, spec.layout_key, check=lambda written, spec=spec: enforce(written, spec.name, spec.key, spec.required))
    return plays.select("songplay_id", "user_id", "version", "valid_from", "level_then", "level_now")
