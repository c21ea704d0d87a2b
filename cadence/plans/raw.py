"""Raw-layer and topic jobs: landing, counting, replay, lookup, reconciliation, backfill and re-publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import raw as R
from cadence.operators.events import dedupe_events, encoded_value, play_events, route_events
from cadence.operators.windows import artist_window_stats, tumbling_window
from cadence.plans.common import PLAY_EVENTS_SQL, half_up_sql, mean_rate_sql
from cadence.schema import PLAY_FIELD_NAMES, PLAY_TOPIC
from cadence.session import new_run_dir, use_utc
from cadence.sources.sinks import read_upserted, read_written, read_written_batches, upsert_table, write_micro_batch, write_topic_files
from cadence.sources.tables import read_landed, read_messages

REPLAY_START = dt.datetime(2024, 3, 3, 0, 0, tzinfo=dt.timezone.utc)
REPLAY_END = dt.datetime(2024, 3, 4, 3, 0, tzinfo=dt.timezone.utc)
RECONCILE_BEFORE = dt.datetime(2024, 3, 4, 3, 0, tzinfo=dt.timezone.utc)


def land_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play-events message landed in the raw layer as raw text, JSON document and load time."""
    use_utc(spark)
    table = f"{new_run_dir(spark, 'raw_layer')}/play_events"
    return land_batch(read_messages(spark, tables_dir), table, batch_id=0).select(
        "topic", "partition", "offset", "raw_text", "raw_json", "consumed_at"
    )


def land_batch(messages: DataFrame, table_path: str, batch_id: int, source: str = PLAY_TOPIC) -> DataFrame:
    """Appends a batch of messages to a raw table and returns the table.

    Landing the same batch id of a source again, whether the first attempt
    ended or not, leaves one copy.
    """
    write_micro_batch(R.raw_documents(messages), batch_id, table_path, source)
    return read_written_batches(messages.sparkSession, table_path, R.raw_documents(messages))


def raw_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows, JSON documents and the load-time span of the raw layer."""
    use_utc(spark)
    return R.raw_event_count(read_landed(spark, tables_dir))


def replay_window_stats(landed: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Artist window statistics re-derived from raw documents for [start, end).

    Windows that reach outside the range are left out.
    """
    events = R.landed_events(landed)
    ranged = events.filter((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    stats = artist_window_stats(ranged)
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return stats.filter((F.col("window_start") >= lo) & (F.col("window_end") <= hi))


def replay_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist window statistics from the raw layer for 2024-03-03 to 2024-03-04 03:00 UTC."""
    use_utc(spark)
    return replay_window_stats(read_landed(spark, tables_dir), REPLAY_START, REPLAY_END)


def query_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events carrying app_version or skip_reason, fields outside the play schema."""
    use_utc(spark)
    return R.query_raw_events(read_landed(spark, tables_dir))


def raw_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the raw layer really holds: every JSON field with its types, frequency and first and last load."""
    use_utc(spark)
    return R.raw_field_inventory(read_landed(spark, tables_dir))


def raw_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the topic before 03:00 on 2024-03-04: ids never landed and landed twice."""
    use_utc(spark)
    topic = play_events(read_messages(spark, tables_dir))
    raw = R.landed_events(read_landed(spark, tables_dir))
    return R.landing_reconciliation(topic, raw, F.lit(RECONCILE_BEFORE))


def merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the raw layer and the topic, one per non-empty event_id; id-less events all kept."""
    cols = ["event_id", "user_id", "artist_id", "artist_name", "skipped", "completion_rate", "event_time"]
    raw = R.landed_events(read_landed(spark, tables_dir)).select(
        *cols, F.lit(None).cast("timestamp").alias("arrival_time"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))
    topic = play_events(read_messages(spark, tables_dir)).select(*cols, "arrival_time", "partition", "offset")
    return dedupe_events(raw.unionByName(topic), cols)


def backfill_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist window statistics over the deduplicated union of raw history and the topic."""
    use_utc(spark)
    return artist_window_stats(merged_history(spark, tables_dir))


def backfill_artist_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upserts the merged artist history into an artist table and returns the table.

    The table is partitioned by window date and upserted by (window_start,
    artist_id, artist_name): every write appends a version, and the table read
    back holds each key's latest row, so re-running leaves it unchanged.
    Without a `table_path` a fresh table is made under the shared folder.
    """
    stats = backfill_history_stats(spark, tables_dir)
    path = table_path or f"{new_run_dir(spark, 'backfill')}/artist_history"
    keys = ["window_start", "artist_id", "artist_name"]
    upsert_table(spark, stats.withColumn("window_date", F.to_date("window_start")), path, keys, "window_date")
    return read_upserted(spark, path, keys).drop("window_date")


def publish_events_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events published to the play and skip topics, each user's in the order they were landed in."""
    use_utc(spark)
    topics = f"{new_run_dir(spark, 'republished')}/topics"
    events = R.landed_events(read_landed(spark, tables_dir))
    routed = route_events(events, encoded_value(), keep=("consumed_at", "raw_data"))
    write_topic_files(routed, topics, order_by=("consumed_at", "raw_data"))
    return read_written(spark, topics, routed).select("topic", "key", "value")


def peek_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five messages of the play topic."""
    use_utc(spark)
    return R.peek(read_messages(spark, tables_dir))


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets held, gaps and time span per topic partition."""
    use_utc(spark)
    return R.offset_ranges(read_messages(spark, tables_dir))


RAW_EVENT_COUNT_SQL = """
SELECT count(*) AS events, count(*) FILTER (WHERE json_valid(raw_data)) AS documents,
       min(consumed_at) AS first_consumed, max(consumed_at) AS last_consumed
FROM landed_events
"""

_LANDED_EVENTS_SQL = PLAY_EVENTS_SQL.replace(
    """  SELECT "partition", "offset", "timestamp" AS arrival_time, key, value,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s
  FROM play_messages""",
    """  SELECT NULL::INTEGER AS "partition", NULL::BIGINT AS "offset", NULL::TIMESTAMPTZ AS arrival_time,
         NULL::BLOB AS key, NULL::BLOB AS value, raw_data AS s
  FROM landed_events""")

REPLAY_FROM_RAW_SQL = _LANDED_EVENTS_SQL + f"""
SELECT window_start, window_end, artist_id, artist_name,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       {mean_rate_sql()} AS avg_completion_rate,
       count(*) FILTER (WHERE skipped) AS skip_count,
       {half_up_sql("count(*) FILTER (WHERE skipped)", "count(*)")} AS skip_rate
FROM windowed
WHERE event_time >= TIMESTAMPTZ '2024-03-03 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-04 03:00:00+00'
GROUP BY ALL
"""

RAW_LANDING_RECONCILIATION_SQL = PLAY_EVENTS_SQL + """
, raw AS (SELECT json_extract_string(raw_data, '$.event_id') AS event_id, count(*) AS n FROM landed_events
          WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT' AND json_type(raw_data, '$.event_id') = 'VARCHAR'
          GROUP BY 1)
, t AS (SELECT DISTINCT date_trunc('hour', arrival_time) AS hour_start, event_id FROM events
        WHERE event_id <> '' AND arrival_time < TIMESTAMPTZ '2024-03-04 03:00:00+00')
SELECT hour_start, count(*) AS topic_ids, count(*) FILTER (WHERE raw.n IS NULL) AS missing,
       count(*) FILTER (WHERE raw.n > 1) AS repeated
FROM t LEFT JOIN raw USING (event_id) GROUP BY hour_start
"""

QUERY_RAW_EVENTS_SQL = """
SELECT json_extract_string(raw_data, '$.event_id') AS event_id, json_extract_string(raw_data, '$.user_id') AS user_id,
       json_extract_string(raw_data, '$.app_version') AS app_version, consumed_at
FROM landed_events
WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
  AND (json_exists(raw_data, '$.app_version') OR json_exists(raw_data, '$.skip_reason'))
"""

PEEK_TOPIC_SQL = """
SELECT "partition", "offset", "timestamp", try(decode(key)) AS key, try(decode(value)) AS value
FROM play_messages ORDER BY "offset", "partition" LIMIT 5
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM play_messages GROUP BY topic, "partition"
"""

BACKFILL_ARTIST_HISTORY_SQL = PLAY_EVENTS_SQL + f"""
, lt AS (SELECT json_extract_string(raw_data, '$.event_id') AS raw_id, raw_data FROM landed_events)
, raw_typed AS (
  SELECT CASE WHEN json_type(s, '$.event_id') = 'VARCHAR' THEN json_extract_string(s, '$.event_id') END AS event_id,
    CASE WHEN json_type(s, '$.user_id') = 'VARCHAR' THEN json_extract_string(s, '$.user_id') END AS user_id,
    CASE WHEN json_type(s, '$.artist_id') = 'VARCHAR' THEN json_extract_string(s, '$.artist_id') END AS artist_id,
    CASE WHEN json_type(s, '$.artist_name') = 'VARCHAR' THEN json_extract_string(s, '$.artist_name') END AS artist_name,
    CASE WHEN json_type(s, '$.skipped') = 'BOOLEAN' THEN json_extract_string(s, '$.skipped') = 'true' END AS skipped,
    CASE WHEN json_type(s, '$.completion_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(s, '$.completion_rate') AS DOUBLE) END AS completion_rate,
    CASE WHEN json_type(s, '$.timestamp') = 'VARCHAR' THEN json_extract_string(s, '$.timestamp') END AS ts
  FROM (SELECT raw_data AS s FROM landed_events) WHERE json_valid(s) AND json_type(s) = 'OBJECT')
, raw_ev AS (SELECT event_id, user_id, artist_id, artist_name, skipped, completion_rate,
    CASE WHEN regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
         THEN try_cast(CASE WHEN regexp_matches(ts, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ) END AS event_time
  FROM raw_typed)
, allev AS (SELECT event_id, user_id, artist_id, artist_name, skipped, completion_rate, event_time, 0 AS src FROM raw_ev
            UNION ALL SELECT event_id, user_id, artist_id, artist_name, skipped, completion_rate, event_time, 1 FROM events)
, uniq AS (SELECT * FROM allev WHERE coalesce(event_id, '') = ''
           UNION ALL SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_time NULLS LAST, src) AS rn
             FROM allev WHERE event_id <> '') WHERE rn = 1)
, w AS (SELECT *, make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start,
               make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + 300000000) AS window_end,
               CAST(round(completion_rate * 1000000) AS HUGEINT) AS rate_units
        FROM uniq WHERE event_time IS NOT NULL)
SELECT window_start, window_end, artist_id, artist_name,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       {mean_rate_sql()} AS avg_completion_rate,
       count(*) FILTER (WHERE skipped) AS skip_count,
       {half_up_sql("count(*) FILTER (WHERE skipped)", "count(*)")} AS skip_rate
FROM w GROUP BY ALL
"""
