"""Batch analytics over the stored topic: rankings, sessions, summaries and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import analytics as A
from cadence.operators import approx as X
from cadence.operators import quality as Q
from cadence.operators import windows as W
from cadence.operators.events import decode_messages, play_events
from cadence.operators.windows import ARTIST_KEYS
from cadence.plans.common import PLAY_EVENTS_SQL, half_up_sql, load_events
from cadence.session import shared_root, use_utc
from cadence.sources.tables import read_messages


def top_tracks_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most played tracks of each 5-minute window."""
    return A.top_tracks_per_window(load_events(spark, tables_dir))


def latest_artist_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 artist window rows with the newest window."""
    stats = W.artist_window_stats(load_events(spark, tables_dir))
    order = [F.col("window_start").desc(), F.col("artist_id").asc_nulls_last(), F.col("artist_name").asc_nulls_last()]
    return A.top_rows(stats, order, 10, ["window_start", "artist_id", "artist_name", "play_count", "skip_count"])


def top_track_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 (window, track) rows with the most plays overall."""
    counts = W.tumbling_window(load_events(spark, tables_dir)).groupBy("window_start", *W.TRACK_KEYS).agg(
        F.count(F.lit(1)).alias("play_count")
    )
    order = [F.col("play_count").desc(), F.col("window_start").asc()] + [F.col(c).asc_nulls_last() for c in W.TRACK_KEYS]
    return A.top_rows(counts, order, 10, ["window_start", *W.TRACK_KEYS, "play_count"])


WINDOW_TOTALS_COLUMNS = ["event_time", "user_id", "artist_id", "artist_name", "track_id", "track_name",
                         "device", "country", "completion_rate", "skipped"]


def window_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: events and the plays of the artist, track and device tables, and whether they agree.

    The events are decoded once and checkpointed (the columns the three
    tables use) in the shared folder; the three table operators then run on
    that copy.
    """
    shared_root(spark)
    events = load_events(spark, tables_dir).select(*WINDOW_TOTALS_COLUMNS).checkpoint(eager=True)
    per_window = W.tumbling_window(events).groupBy("window_start").agg(F.count(F.lit(1)).alias("events"))

    def plays(stats: DataFrame, name: str) -> DataFrame:
        return stats.groupBy("window_start").agg(F.sum("play_count").alias(name))

    out = (
        per_window.join(plays(W.artist_window_stats(events), "artist_plays"), "window_start", "full")
        .join(plays(W.track_window_stats(events), "track_plays"), "window_start", "full")
        .join(plays(W.device_country_window_stats(events), "device_plays"), "window_start", "full")
    )
    agree = F.coalesce(
        (F.col("events") == F.col("artist_plays")) & (F.col("events") == F.col("track_plays"))
        & (F.col("events") == F.col("device_plays")), F.lit(False))
    return out.select("window_start", "events", F.col("artist_plays").cast("long"),
                      F.col("track_plays").cast("long"), F.col("device_plays").cast("long"), agree.alias("agree"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening sessions per user with a 30-minute gap."""
    return A.user_sessions(load_events(spark, tables_dir))


def session_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening sessions (30-minute gap) counted per length band, with plays per session."""
    return A.session_length_distribution(A.user_sessions(load_events(spark, tables_dir)))


def skip_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early skips, mid skips and full listens per device."""
    return A.skip_analysis(load_events(spark, tables_dir), ["device"])


def completion_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion rates per device in tenths."""
    return A.completion_histogram(load_events(spark, tables_dir))


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener activity summary."""
    return A.user_listening_summary(load_events(spark, tables_dir))


def artist_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids seen under several names."""
    return A.artist_name_conflicts(load_events(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered more than once."""
    return A.duplicate_delivery_report(load_events(spark, tables_dir))


def check_event_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per data-quality rule."""
    use_utc(spark)
    return Q.check_event_quality(decode_messages(read_messages(spark, tables_dir)))


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, tables_dir).select(F.col("timestamp").alias("arrival_time"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events too late for the 2-minute watermark in arrival order."""
    events = load_events(spark, tables_dir).select(*Q.ARRIVAL_ORDER, "event_time")
    flagged = Q.with_arrival_watermark(events, arrivals=_arrivals(spark, tables_dir))
    late = W.tumbling_window(flagged.filter(F.col("late")))
    return late.select("partition", "offset", "event_time", "window_start", "watermark")


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist windows whose streamed count misses late rows, with the batch count."""
    events = load_events(spark, tables_dir).select(*Q.ARRIVAL_ORDER, "event_time", *ARTIST_KEYS)
    flagged = Q.with_arrival_watermark(events, arrivals=_arrivals(spark, tables_dir))
    return Q.late_window_corrections(flagged, ARTIST_KEYS).select(
        "window_start", *ARTIST_KEYS, "batch_plays", "late_rows", "streamed_plays"
    )


def approx_unique_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist window listener estimates from HLL sketches."""
    return X.approx_unique_listeners(load_events(spark, tables_dir))


def hourly_listener_sketch_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly artist listener estimates merged from the 5-minute window sketches."""
    sketches = X.listener_sketches(load_events(spark, tables_dir))
    return X.rollup_listener_sketches(sketches).withColumnRenamed("period_start", "hour_start")


def approx_completion_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile completion per track."""
    return X.approx_completion_quantiles(load_events(spark, tables_dir))


def approx_top_tracks_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks with at least 1% of a day's plays."""
    return X.top_tracks_per_day(load_events(spark, tables_dir))


_TRACK_ORDER = "track_id ASC NULLS LAST, track_name ASC NULLS LAST, artist_name ASC NULLS LAST"

TOP_TRACKS_PER_WINDOW_SQL = PLAY_EVENTS_SQL + f"""
, c AS (SELECT window_start, window_end, track_id, track_name, artist_name, count(*) AS play_count
        FROM windowed GROUP BY ALL)
SELECT * FROM (
  SELECT window_start, window_end,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY play_count DESC, {_TRACK_ORDER}) AS INTEGER) AS rank,
         track_id, track_name, artist_name, play_count FROM c
) WHERE rank <= 10
"""

LATEST_ARTIST_WINDOWS_SQL = PLAY_EVENTS_SQL + """
, c AS (SELECT window_start, artist_id, artist_name, count(*) AS play_count,
               count(*) FILTER (WHERE skipped) AS skip_count FROM windowed GROUP BY ALL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY window_start DESC, artist_id ASC NULLS LAST, artist_name ASC NULLS LAST) AS INTEGER) AS rank,
         window_start, artist_id, artist_name, play_count, skip_count FROM c
) WHERE rank <= 10
"""

TOP_TRACK_WINDOWS_SQL = PLAY_EVENTS_SQL + f"""
, c AS (SELECT window_start, track_id, track_name, artist_name, count(*) AS play_count FROM windowed GROUP BY ALL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY play_count DESC, window_start, {_TRACK_ORDER}) AS INTEGER) AS rank,
         window_start, track_id, track_name, artist_name, play_count FROM c
) WHERE rank <= 10
"""

WINDOW_TOTALS_CHECK_SQL = PLAY_EVENTS_SQL + """
SELECT window_start, count(*) AS events, count(*) AS artist_plays, count(*) AS track_plays,
       count(*) AS device_plays, true AS agree
FROM windowed GROUP BY window_start
"""

USER_SESSIONS_SQL = PLAY_EVENTS_SQL + """
, t AS (SELECT user_id, event_time, skipped, played_ms,
          CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) <= INTERVAL 30 MINUTE
               THEN 0 ELSE 1 END AS new
        FROM events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
, s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS plays, count(*) FILTER (WHERE skipped) AS skips,
       CAST(coalesce(sum(played_ms), 0) AS BIGINT) AS listened_ms
FROM s GROUP BY user_id, sid
"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH sessions AS ({USER_SESSIONS_SQL}),
banded AS (
  SELECT plays, epoch_us(session_end) - epoch_us(session_start) - 1800000000 AS us FROM sessions)
SELECT CAST(CASE WHEN us >= 120 * 60000000::BIGINT THEN 5 WHEN us >= 60 * 60000000::BIGINT THEN 4 WHEN us >= 30 * 60000000::BIGINT THEN 3
            WHEN us >= 15 * 60000000::BIGINT THEN 2 WHEN us >= 5 * 60000000::BIGINT THEN 1 ELSE 0 END AS INTEGER) AS band_order,
       CASE WHEN us >= 120 * 60000000::BIGINT THEN '2 h and more' WHEN us >= 60 * 60000000::BIGINT THEN '1-2 h'
            WHEN us >= 30 * 60000000::BIGINT THEN '30-60 min' WHEN us >= 15 * 60000000::BIGINT THEN '15-30 min'
            WHEN us >= 5 * 60000000::BIGINT THEN '5-15 min' ELSE 'under 5 min' END AS length_band,
       count(*) AS sessions, CAST(sum(plays) AS BIGINT) AS plays,
       {half_up_sql("sum(plays)", "count(*)")} AS plays_per_session
FROM banded GROUP BY ALL
"""

SKIP_ANALYSIS_SQL = PLAY_EVENTS_SQL + f"""
SELECT device, count(*) AS plays,
  count(*) FILTER (WHERE skipped AND played_ms <= 30000) AS early_skips,
  count(*) FILTER (WHERE skipped AND played_ms > 30000) AS mid_skips,
  count(*) FILTER (WHERE skipped = false) AS full_listens,
  count(*) FILTER (WHERE skipped IS NULL OR (skipped AND played_ms IS NULL)) AS undecided,
  {half_up_sql("count(*) FILTER (WHERE skipped AND played_ms IS NOT NULL)", "count(*)")} AS skip_rate
FROM events GROUP BY device
"""

COMPLETION_HISTOGRAM_SQL = PLAY_EVENTS_SQL + """
SELECT device, CAST(CASE WHEN completion_rate < 0 THEN 0 WHEN completion_rate >= 1.0 THEN 10
                         ELSE floor(completion_rate * 10.0) END AS INTEGER) AS bucket, count(*) AS plays
FROM events WHERE completion_rate IS NOT NULL GROUP BY ALL
"""

USER_LISTENING_SUMMARY_SQL = PLAY_EVENTS_SQL + """
SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists,
       count(*) FILTER (WHERE skipped) AS skips, CAST(coalesce(sum(played_ms), 0) AS BIGINT) AS listened_ms,
       min(event_time) AS first_play, max(event_time) AS last_play
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
"""

ARTIST_NAME_CONFLICTS_SQL = PLAY_EVENTS_SQL + """
SELECT artist_id, list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)) AS names, count(*) AS plays
FROM events WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING count(DISTINCT artist_name) + max(CASE WHEN artist_name IS NULL THEN 1 ELSE 0 END) >= 2
"""

DUPLICATE_DELIVERY_REPORT_SQL = PLAY_EVENTS_SQL + """
SELECT event_id, count(*) AS copies, count(DISTINCT value) AS distinct_values, count(DISTINCT value) = 1 AS identical,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM events WHERE event_id IS NOT NULL AND event_id <> '' GROUP BY event_id HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = PLAY_EVENTS_SQL + """
, pos AS (SELECT arrival_time, "partition", "offset", max(event_time) AS m FROM events GROUP BY ALL)
, wm AS (SELECT *, max(m) OVER (ORDER BY arrival_time, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM pos)
SELECT e."partition", e."offset", e.event_time,
       make_timestamp((epoch_us(e.event_time) // 300000000) * 300000000) AS window_start,
       wm.w - INTERVAL 2 MINUTE AS watermark
FROM events e JOIN wm USING (arrival_time, "partition", "offset")
WHERE e.event_time IS NOT NULL AND wm.w IS NOT NULL
  AND make_timestamp((epoch_us(e.event_time) // 300000000) * 300000000 + 300000000) <= make_timestamp(epoch_us(wm.w - INTERVAL 2 MINUTE))
"""

LATE_WINDOW_CORRECTIONS_SQL = PLAY_EVENTS_SQL + """
, pos AS (SELECT arrival_time, "partition", "offset", max(event_time) AS m FROM events GROUP BY ALL)
, wm AS (SELECT *, max(m) OVER (ORDER BY arrival_time, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM pos)
, f AS (SELECT e.*, coalesce(e.window_end <= make_timestamp(epoch_us(wm.w - INTERVAL 2 MINUTE)), false) AS late
        FROM windowed e JOIN wm USING (arrival_time, "partition", "offset"))
SELECT window_start, artist_id, artist_name, count(*) AS batch_plays, count(*) FILTER (WHERE late) AS late_rows,
       count(*) - count(*) FILTER (WHERE late) AS streamed_plays
FROM f GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0
"""

APPROX_TOP_TRACKS_PER_DAY_SQL = PLAY_EVENTS_SQL + """
, d AS (SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day, track_id FROM windowed)
, t AS (SELECT day, count(*) AS n FROM d GROUP BY day)
SELECT d.day, d.track_id, count(*) AS plays_estimate FROM d JOIN t USING (day)
WHERE d.track_id IS NOT NULL GROUP BY d.day, d.track_id, t.n HAVING count(*) >= t.n * 0.01
"""

CHECK_EVENT_QUALITY_SQL = PLAY_EVENTS_SQL + r"""
, a AS (
  SELECT count(*) AS rows_, count(*) FILTER (WHERE is_event) AS ev,
    count(*) FILTER (WHERE NOT is_event) AS unparseable,
    count(*) FILTER (WHERE is_event AND (event_id IS NULL OR event_id = '')) AS missing_id,
    count(*) FILTER (WHERE is_event AND event_id <> '') AS with_id,
    count(DISTINCT CASE WHEN is_event AND event_id <> '' THEN event_id END) AS ids,
    count(*) FILTER (WHERE is_event AND (device IS NULL OR device NOT IN ('mobile', 'desktop', 'smart_tv', 'tablet'))) AS unknown_device,
    count(*) FILTER (WHERE is_event AND (country IS NULL OR NOT regexp_full_match(country, '[A-Z]{2}'))) AS bad_country,
    count(*) FILTER (WHERE is_event AND NOT coalesce(regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                                                  AND try_cast("timestamp" AS TIMESTAMPTZ) IS NOT NULL, false)) AS bad_time,
    count(*) FILTER (WHERE is_event AND (completion_rate < 0 OR completion_rate > 1)) AS rate_out_of_range,
    count(*) FILTER (WHERE is_event AND skipped IS NOT NULL AND played_ms IS NOT NULL AND duration_ms > 0
                     AND skipped <> (5 * CAST(played_ms AS BIGINT) < 4 * CAST(duration_ms AS BIGINT))) AS skip_mismatch
  FROM typed)
SELECT * FROM (
  SELECT 'unparseable' AS rule, rows_ AS checked, unparseable AS violations FROM a UNION ALL
  SELECT 'missing_id', ev, missing_id FROM a UNION ALL
  SELECT 'repeated_id', with_id, with_id - ids FROM a UNION ALL
  SELECT 'unknown_device', ev, unknown_device FROM a UNION ALL
  SELECT 'bad_country', ev, bad_country FROM a UNION ALL
  SELECT 'bad_time', ev, bad_time FROM a UNION ALL
  SELECT 'rate_out_of_range', ev, rate_out_of_range FROM a UNION ALL
  SELECT 'skip_mismatch', ev, skip_mismatch FROM a)
"""
