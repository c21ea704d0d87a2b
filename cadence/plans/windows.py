"""Batch window statistics over the whole stored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import windows as W
from cadence.plans.common import PLAY_EVENTS_SQL, half_up_sql, load_events, mean_rate_sql


def artist_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-artist 5-minute window statistics: the flagship query."""
    return W.artist_window_stats(load_events(spark, tables_dir))


def track_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-track 5-minute window statistics."""
    return W.track_window_stats(load_events(spark, tables_dir))


def device_country_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct users per device and country per 5-minute window."""
    return W.device_country_window_stats(load_events(spark, tables_dir))


def track_skip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-track window skip rates."""
    return W.track_skip_rate(load_events(spark, tables_dir))


def hourly_artist_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-artist hourly statistics with listeners distinct over the hour."""
    return W.hourly_artist_rollup(load_events(spark, tables_dir))


def daily_country_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily plays, listeners and listening time per country."""
    return W.daily_country_listeners(load_events(spark, tables_dir))


ARTIST_WINDOW_STATS_SQL = PLAY_EVENTS_SQL + f"""
SELECT window_start, window_end, artist_id, artist_name,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       {mean_rate_sql()} AS avg_completion_rate,
       count(*) FILTER (WHERE skipped) AS skip_count,
       {half_up_sql("count(*) FILTER (WHERE skipped)", "count(*)")} AS skip_rate
FROM windowed GROUP BY ALL
"""

TRACK_WINDOW_STATS_SQL = PLAY_EVENTS_SQL + f"""
SELECT window_start, window_end, track_id, track_name, artist_name,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       {mean_rate_sql()} AS avg_completion_rate,
       count(*) FILTER (WHERE skipped) AS skip_count
FROM windowed GROUP BY ALL
"""

DEVICE_COUNTRY_WINDOW_STATS_SQL = PLAY_EVENTS_SQL + """
SELECT window_start, window_end, device, country,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_users
FROM windowed GROUP BY ALL
"""

TRACK_SKIP_RATE_SQL = PLAY_EVENTS_SQL + f"""
SELECT window_start, window_end, track_id, track_name, artist_name,
       count(*) AS play_count, count(*) FILTER (WHERE skipped) AS skip_count,
       {half_up_sql("count(*) FILTER (WHERE skipped)", "count(*)")} AS skip_rate
FROM windowed GROUP BY ALL
"""

HOURLY_ARTIST_ROLLUP_SQL = PLAY_EVENTS_SQL + f"""
SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS hour_start,
       artist_id, artist_name,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       {mean_rate_sql()} AS avg_completion_rate,
       count(*) FILTER (WHERE skipped) AS skip_count,
       {half_up_sql("count(*) FILTER (WHERE skipped)", "count(*)")} AS skip_rate
FROM windowed GROUP BY ALL
"""

DAILY_COUNTRY_LISTENERS_SQL = PLAY_EVENTS_SQL + """
SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day, country,
       count(*) AS plays, count(DISTINCT user_id) AS listeners,
       CAST(coalesce(sum(played_ms), 0) AS BIGINT) AS listened_ms
FROM windowed GROUP BY ALL
"""
