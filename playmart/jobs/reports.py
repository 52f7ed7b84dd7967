"""Report jobs: ``(spark, source_dir) -> DataFrame`` over the staged log and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import inputs
from playmart.plans import activity, audits, estimates, graphs, listening, matching, models, sequences, star, subscriptions


def _ev(spark, d):
    return inputs.staging_events(spark, d)


def _cat(spark, d):
    return inputs.song_catalog(spark, d)


# Listening, from the fact.

def top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.top_artists(inputs.fact(spark, source_dir), star.artists_rows(_cat(spark, source_dir)))


def plays_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.plays_by_hour(inputs.fact(spark, source_dir))


def plays_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.plays_by_weekday(inputs.fact(spark, source_dir))


def top_songs_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.top_songs_per_location(inputs.fact(spark, source_dir))


def plays_by_song_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.plays_by_song_decade(inputs.fact(spark, source_dir), star.songs_rows(_cat(spark, source_dir)))


def repeat_listens(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.repeat_listens(inputs.fact(spark, source_dir))


def song_first_play(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.song_first_play(inputs.fact(spark, source_dir))


def artist_geo_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.artist_geo_plays(inputs.fact(spark, source_dir), star.artists_rows(_cat(spark, source_dir)))


def artist_catalog_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = _cat(spark, source_dir)
    return listening.artist_catalog_summary(star.songs_rows(cat), star.artists_rows(cat))


def artist_payout_shares_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    distinct_events = audits.dedupe_event_log(inputs.event_log(spark, source_dir))
    return listening.artist_payout_shares_monthly(inputs.fact(spark, source_dir), distinct_events)


def artist_rolling_7day_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.artist_rolling_7day_plays(inputs.fact(spark, source_dir))


def trending_songs_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.trending_songs_weekly(inputs.fact(spark, source_dir))


# App activity, from the whole log.

def page_views_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.page_views_daily(_ev(spark, source_dir))


def error_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.error_rate_daily(_ev(spark, source_dir))


def ad_impressions_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.ad_impressions_daily(_ev(spark, source_dir))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_active_users(_ev(spark, source_dir))


def weekly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.weekly_active_users(_ev(spark, source_dir))


def plays_by_level_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.plays_by_level_daily(_ev(spark, source_dir))


def top_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.top_locations(_ev(spark, source_dir))


def plays_by_user_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.plays_by_user_agent(_ev(spark, source_dir))


def suspicious_play_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.suspicious_play_rates(_ev(spark, source_dir))


def listening_seconds_per_user_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.listening_seconds_per_user_day(_ev(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.session_summary(_ev(spark, source_dir))


def user_listening_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_listening_summary(_ev(spark, source_dir), inputs.fact(spark, source_dir))


def churned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.churned_users(_ev(spark, source_dir))


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.upgrade_funnel(_ev(spark, source_dir))


def subscriber_movements_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return subscriptions.subscriber_movements(_ev(spark, source_dir))


def new_vs_returning_users_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.new_vs_returning_users_daily(_ev(spark, source_dir))


def first_week_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.first_week_cohort_retention(_ev(spark, source_dir))


def user_location_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_location_changes(_ev(spark, source_dir))


# Order-dependent reports.

def skipped_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.skipped_plays(_ev(spark, source_dir), _cat(spark, source_dir))


def thumbs_per_song(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.thumbs_per_song(_ev(spark, source_dir))


def playlist_adds_per_song(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.playlist_adds_per_song(_ev(spark, source_dir))


def song_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.song_transitions(inputs.fact(spark, source_dir))


def sessionize_by_inactivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.sessionize_by_inactivity(_ev(spark, source_dir))


def peak_concurrent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.peak_concurrent_plays(_ev(spark, source_dir), _cat(spark, source_dir))


# Audits of the inputs.

def duplicate_events_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_events_report(inputs.event_log(spark, source_dir))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_rows_report(inputs.event_log(spark, source_dir))


def catalog_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.catalog_conflicts(_cat(spark, source_dir))


def artist_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.artist_conflicts(_cat(spark, source_dir))


def catalog_match_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.catalog_match_rate_daily(_ev(spark, source_dir), _cat(spark, source_dir))


def unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unmatched_plays(_ev(spark, source_dir), _cat(spark, source_dir))


def unplayed_catalog_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    ev, cat = _ev(spark, source_dir), _cat(spark, source_dir)
    return audits.unplayed_catalog_songs(ev, star.songs_rows(cat), star.artists_rows(cat), star.fact_rows(ev, cat))


# Estimates, matching, graphs and models.

def approx_distinct_listeners_per_song(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_listeners_per_song(inputs.fact(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_daily_active_users(_ev(spark, source_dir))


def approx_play_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_play_length_quantiles(_ev(spark, source_dir))


def approx_heavy_hitter_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_heavy_hitter_songs(_ev(spark, source_dir))


def fuzzy_catalog_match(spark: SparkSession, source_dir: str) -> DataFrame:
    ev, cat = _ev(spark, source_dir), _cat(spark, source_dir)
    return matching.fuzzy_catalog_match(ev, cat, star.fact_rows(ev, cat))


def artist_co_listening(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.artist_co_listening(inputs.fact(spark, source_dir))


def artist_co_listen_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.artist_co_listen_components(inputs.fact(spark, source_dir))


def song_transition_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.song_transition_pagerank(inputs.fact(spark, source_dir))


def churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.churn_prediction(_ev(spark, source_dir))


def upgrade_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.upgrade_propensity(_ev(spark, source_dir))


def song_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.song_recommendations(inputs.fact(spark, source_dir))


def user_taste_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.user_taste_segments(inputs.fact(spark, source_dir))


def user_listening_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_listening_streaks(_ev(spark, source_dir))


def song_discoveries_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.song_discoveries_daily(inputs.fact(spark, source_dir))
