"""Jobs that build the star's tables or read them, one per question.

Each takes ``(spark, source_dir)``, reads the staged inputs of that folder and
returns a DataFrame. The ``fact_*`` and ``dim_*`` builders write their table,
checked before it is published, and return the written rows; they raise
``ConstraintError`` when a required column would be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import inputs
from playmart.plans import audits, listening, star

TOP_SONGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INT) AS rank, song_id, title, plays
FROM (
    SELECT f.song_id, first(s.title) AS title, count(*) AS plays
    FROM songplays f LEFT JOIN songs s ON f.song_id = s.song_id
    GROUP BY f.song_id
    ORDER BY plays DESC, f.song_id
    LIMIT 10
)
"""

GROUP_FAVOURITES_SQL = """
SELECT s.song_id, s.title, a.name AS artist, COUNT(*) AS plays, COUNT(DISTINCT p.user_id) AS listeners
FROM songplays p
JOIN songs s ON s.song_id = p.song_id
JOIN artists a ON a.artist_id = p.artist_id
JOIN users u ON u.user_id = p.user_id
JOIN time t ON t.start_time = p.start_time
WHERE u.gender = :gender AND t.weekday = :weekday AND t.start_time >= :since
GROUP BY s.song_id, s.title, a.name
"""


def fact_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_songplays(inputs.staging_events(spark, source_dir), inputs.song_catalog(spark, source_dir))


def fact_songplays_all_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_songplays(
        inputs.staging_events(spark, source_dir), inputs.song_catalog(spark, source_dir), all_matches=True
    )


def fact_songplays_whole_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_songplays(
        inputs.staging_events(spark, source_dir), inputs.song_catalog(spark, source_dir), whole_seconds=True
    )


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_users(inputs.staging_events(spark, source_dir))


def dim_users_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.users_rows(inputs.staging_events(spark, source_dir), dedupe=False)


def dim_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_songs(inputs.song_catalog(spark, source_dir))


def dim_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_artists(inputs.song_catalog(spark, source_dir))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_time(fact_songplays(spark, source_dir))


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = inputs.song_catalog(spark, source_dir)
    return listening.top_songs(inputs.fact(spark, source_dir), star.songs_rows(catalog))


def star_sql(spark: SparkSession, source_dir: str, sql: str = TOP_SONGS_SQL, args: dict[str, object] | None = None) -> DataFrame:
    """Register the star as temporary views and run an analyst's SQL over them.

    ``args`` gives the values of the text's named parameters (``:name``); they
    are only ever values. The views ``songplays``, ``users``, ``songs``,
    ``artists`` and ``time`` replace temporary views of these names.
    """
    for name, df in inputs.star_tables(spark, source_dir).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args)


def group_favourites(spark: SparkSession, source_dir: str, gender: str = "F", weekday: int = 6, since: str = "2020-12-01 00:00:00") -> DataFrame:
    """Which songs one group of users plays on one weekday (0 = Sunday), from the zoneless time ``since`` on."""
    return star_sql(spark, source_dir, GROUP_FAVOURITES_SQL, {"gender": gender, "weekday": weekday, "since": since})


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_not_null(inputs.star_tables_once(spark, source_dir))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_primary_keys(
        inputs.staging_events(spark, source_dir),
        inputs.song_catalog(spark, source_dir),
        inputs.star_tables_once(spark, source_dir),
    )


def star_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.star_orphan_keys(inputs.star_tables_once(spark, source_dir))
