"""Readers for the input tables of a source folder.

A source folder holds one Parquet table per input: ``event_log`` (the staged
activity log plus the file each row arrived in), ``song_catalog`` (the staged
catalog), ``log_lines`` and ``song_docs`` (the raw JSON) and
``log_jsonpaths`` (the log's path list).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.config import fit_partitions, materialized, read_input
from playmart.plans import audits, star


def event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_partitions(read_input(spark, source_dir, "event_log"))


def staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged log in the staging schema (event_log without its file column)."""
    return event_log(spark, source_dir).select(*schemas.STAGING_EVENTS.columns)


def song_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "song_catalog").select(*schemas.STAGING_SONGS.columns)


def log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_partitions(read_input(spark, source_dir, "log_lines"))


def song_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "song_docs")


def log_jsonpaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "log_jsonpaths")


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unchecked fact rows over the staged inputs."""
    return star.fact_rows(staging_events(spark, source_dir), song_catalog(spark, source_dir))


def star_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return star.star_rows(staging_events(spark, source_dir), song_catalog(spark, source_dir))


def distinct_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows without those of repeated deliveries."""
    kept = audits.first_deliveries(star.plays(event_log(spark, source_dir)))
    return fact(spark, source_dir).join(kept, "songplay_id", "left_semi")


def star_tables_once(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The star's rows for jobs that read the fact several times: plays are joined to the catalog once."""
    events, catalog = staging_events(spark, source_dir), song_catalog(spark, source_dir)
    return star.star_rows(events, catalog, materialized(star.fact_rows(events, catalog), "fact"))
