"""Every query with reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import os

import pytest

from playmart.jobs import pipeline, reports
from playmart.jobs import star as star_jobs
from playmart.plans import activity_reference as act
from playmart.plans import audits_reference as aud
from playmart.plans import listening_reference as lis
from playmart.plans import sequences_reference as seq
from playmart.plans import star_reference as st
from support import assert_same_rows, data_dir

CASES = {
    "fact_songplays": (star_jobs.fact_songplays, st.FACT_SONGPLAYS_SQL),
    "fact_songplays_all_matches": (star_jobs.fact_songplays_all_matches, st.FACT_SONGPLAYS_ALL_MATCHES_SQL),
    "fact_songplays_whole_seconds": (star_jobs.fact_songplays_whole_seconds, st.FACT_SONGPLAYS_WHOLE_SECONDS_SQL),
    "dim_users": (star_jobs.dim_users, st.DIM_USERS_SQL),
    "dim_users_literal": (star_jobs.dim_users_literal, st.DIM_USERS_LITERAL_SQL),
    "dim_songs": (star_jobs.dim_songs, st.DIM_SONGS_SQL),
    "dim_artists": (star_jobs.dim_artists, st.DIM_ARTISTS_SQL),
    "dim_time": (star_jobs.dim_time, st.DIM_TIME_SQL),
    "top_songs": (star_jobs.top_songs, st.TOP_SONGS_SQL),
    "star_sql": (star_jobs.star_sql, st.TOP_SONGS_SQL),
    "group_favourites": (star_jobs.group_favourites, st.GROUP_FAVOURITES_SQL),
    "check_not_null": (star_jobs.check_not_null, st.CHECK_NOT_NULL_SQL),
    "check_primary_keys": (star_jobs.check_primary_keys, st.CHECK_PRIMARY_KEYS_SQL),
    "star_orphan_keys": (star_jobs.star_orphan_keys, st.STAR_ORPHAN_KEYS_SQL),
    "top_artists": (reports.top_artists, lis.TOP_ARTISTS_SQL),
    "plays_by_hour": (reports.plays_by_hour, lis.PLAYS_BY_HOUR_SQL),
    "plays_by_weekday": (reports.plays_by_weekday, lis.PLAYS_BY_WEEKDAY_SQL),
    "top_songs_per_location": (reports.top_songs_per_location, lis.TOP_SONGS_PER_LOCATION_SQL),
    "plays_by_song_decade": (reports.plays_by_song_decade, lis.PLAYS_BY_SONG_DECADE_SQL),
    "repeat_listens": (reports.repeat_listens, lis.REPEAT_LISTENS_SQL),
    "song_first_play": (reports.song_first_play, lis.SONG_FIRST_PLAY_SQL),
    "artist_geo_plays": (reports.artist_geo_plays, lis.ARTIST_GEO_PLAYS_SQL),
    "artist_catalog_summary": (reports.artist_catalog_summary, lis.ARTIST_CATALOG_SUMMARY_SQL),
    "artist_payout_shares_monthly": (reports.artist_payout_shares_monthly, lis.ARTIST_PAYOUT_SHARES_MONTHLY_SQL),
    "artist_rolling_7day_plays": (reports.artist_rolling_7day_plays, lis.ARTIST_ROLLING_7DAY_PLAYS_SQL),
    "trending_songs_weekly": (reports.trending_songs_weekly, lis.TRENDING_SONGS_WEEKLY_SQL),
    "song_transitions": (reports.song_transitions, lis.SONG_TRANSITIONS_SQL),
    "song_discoveries_daily": (reports.song_discoveries_daily, lis.SONG_DISCOVERIES_DAILY_SQL),
    "artist_co_listening": (reports.artist_co_listening, lis.ARTIST_CO_LISTENING_SQL),
    "page_views_daily": (reports.page_views_daily, act.PAGE_VIEWS_DAILY_SQL),
    "error_rate_daily": (reports.error_rate_daily, act.ERROR_RATE_DAILY_SQL),
    "ad_impressions_daily": (reports.ad_impressions_daily, act.AD_IMPRESSIONS_DAILY_SQL),
    "daily_active_users": (reports.daily_active_users, act.DAILY_ACTIVE_USERS_SQL),
    "weekly_active_users": (reports.weekly_active_users, act.WEEKLY_ACTIVE_USERS_SQL),
    "plays_by_level_daily": (reports.plays_by_level_daily, act.PLAYS_BY_LEVEL_DAILY_SQL),
    "top_locations": (reports.top_locations, act.TOP_LOCATIONS_SQL),
    "plays_by_user_agent": (reports.plays_by_user_agent, act.PLAYS_BY_USER_AGENT_SQL),
    "suspicious_play_rates": (reports.suspicious_play_rates, act.SUSPICIOUS_PLAY_RATES_SQL),
    "listening_seconds_per_user_day": (reports.listening_seconds_per_user_day, act.LISTENING_SECONDS_PER_USER_DAY_SQL),
    "session_summary": (reports.session_summary, act.SESSION_SUMMARY_SQL),
    "user_listening_summary": (reports.user_listening_summary, act.USER_LISTENING_SUMMARY_SQL),
    "churned_users": (reports.churned_users, act.CHURNED_USERS_SQL),
    "upgrade_funnel": (reports.upgrade_funnel, act.UPGRADE_FUNNEL_SQL),
    "first_week_cohort_retention": (reports.first_week_cohort_retention, act.FIRST_WEEK_COHORT_RETENTION_SQL),
    "new_vs_returning_users_daily": (reports.new_vs_returning_users_daily, act.NEW_VS_RETURNING_USERS_DAILY_SQL),
    "user_location_changes": (reports.user_location_changes, act.USER_LOCATION_CHANGES_SQL),
    "user_listening_streaks": (reports.user_listening_streaks, act.USER_LISTENING_STREAKS_SQL),
    "duplicate_events_report": (reports.duplicate_events_report, aud.DUPLICATE_EVENTS_REPORT_SQL),
    "dedupe_event_log": (pipeline.dedupe_event_log, aud.DEDUPE_EVENT_LOG_SQL),
    "late_rows_report": (reports.late_rows_report, aud.LATE_ROWS_REPORT_SQL),
    "catalog_conflicts": (reports.catalog_conflicts, aud.CATALOG_CONFLICTS_SQL),
    "artist_conflicts": (reports.artist_conflicts, aud.ARTIST_CONFLICTS_SQL),
    "catalog_match_rate_daily": (reports.catalog_match_rate_daily, aud.CATALOG_MATCH_RATE_DAILY_SQL),
    "unmatched_plays": (reports.unmatched_plays, aud.UNMATCHED_PLAYS_SQL),
    "unplayed_catalog_songs": (reports.unplayed_catalog_songs, aud.UNPLAYED_CATALOG_SONGS_SQL),
    "skipped_plays": (reports.skipped_plays, seq.SKIPPED_PLAYS_SQL),
    "thumbs_per_song": (reports.thumbs_per_song, seq.THUMBS_PER_SONG_SQL),
    "playlist_adds_per_song": (reports.playlist_adds_per_song, seq.PLAYLIST_ADDS_PER_SONG_SQL),
    "sessionize_by_inactivity": (reports.sessionize_by_inactivity, seq.SESSIONIZE_BY_INACTIVITY_SQL),
    "user_level_history": (pipeline.user_level_history, seq.USER_LEVEL_HISTORY_SQL),
    "next_songs": (pipeline.song_recommendations_per_session, seq.NEXT_SONGS_SQL),
    "star_with_user_history": (pipeline.star_with_user_history, seq.USER_VERSIONS_OF_PLAYS_SQL),
    "subscriber_movements_monthly": (reports.subscriber_movements_monthly, act.SUBSCRIBER_MOVEMENTS_MONTHLY_SQL),
    "discover_log_keys": (pipeline.discover_log_keys, aud.DISCOVER_LOG_KEYS_SQL),
    "merge_duplicate_songs": (pipeline.merge_duplicate_songs, st.MERGED_SONGS_SQL),
    "peak_concurrent_plays": (reports.peak_concurrent_plays, seq.PEAK_CONCURRENT_PLAYS_SQL),
}

# Builders that refuse input breaking their required columns; the copy of the
# tables with nulls and repeats does break them, which another test covers.
CHECKED_BUILDERS = {
    "fact_songplays", "fact_songplays_all_matches", "fact_songplays_whole_seconds", "dim_users", "dim_songs", "dim_time",
    "star_with_user_history", "merge_duplicate_songs",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(set(CASES) - CHECKED_BUILDERS))
def test_matches_reference_sql_on_odd_rows(spark, name):
    odd = data_dir("odd")
    if not os.path.isdir(odd):
        pytest.skip("no copy of the tables with odd rows")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql)
