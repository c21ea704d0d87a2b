"""Event-level jobs over the stored topic: decoding, derived fields, encoding and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import events as E
from cadence.operators.windows import tumbling_window
from cadence.plans.common import PLAY_EVENTS_SQL, half_up_sql, load_events
from cadence.schema import PLAY_FIELD_NAMES, STORED_FIELD_NAMES
from cadence.session import new_run_dir, use_utc
from cadence.sources.sinks import read_written
from cadence.sources.tables import read_messages


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded permissively into the 14 typed play columns."""
    use_utc(spark)
    return E.parse_events(read_messages(spark, tables_dir))


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's timestamp text and its UTC instant."""
    use_utc(spark)
    parsed = E.parse_events(read_messages(spark, tables_dir))
    return E.with_event_time(parsed).select("partition", "offset", "timestamp", "event_time")


def with_completion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's completion rate recomputed from played and duration, beside the sent one."""
    events = E.with_completion_rate(load_events(spark, tables_dir))
    return events.select("partition", "offset", "played_ms", "duration_ms",
                         F.col("completion_rate").alias("sent_rate"), "rate")


def window_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed event with its 5-minute window bounds."""
    events = tumbling_window(load_events(spark, tables_dir))
    return events.select("partition", "offset", "event_time", "window_start", "window_end")


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events serialised back to message key and JSON value."""
    return E.encode_events(load_events(spark, tables_dir))


def decode_with_quarantine(messages: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Decodes messages strictly once and writes both outcomes: the accepted events and the quarantine table.

    They lie in the folders `outcome=accepted` and `outcome=quarantined` of
    `root`. Returns both tables; quarantined messages keep their value as it
    came, their raw text if it is text, and the first reason.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    kept = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("value", "raw")]
    decoded = E.strict_decode(messages).select("topic", "partition", "offset", "arrival_time", *STORED_FIELD_NAMES, "reason", *kept, outcome.alias("outcome"))
    decoded.write.mode("errorifexists").partitionBy("outcome").parquet(root)
    written = read_written(messages.sparkSession, root, decoded)
    accepted = written.where(F.col("outcome") == "accepted").select("partition", "offset", *STORED_FIELD_NAMES)
    return accepted, written.where(F.col("outcome") == "quarantined").select("topic", "partition", "offset", "arrival_time", "reason", "value", "raw")


def decode_events_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the strict decoder accepts, with their 13 stored fields; the others go to a quarantine table."""
    use_utc(spark)
    return decode_with_quarantine(read_messages(spark, tables_dir), f"{new_run_dir(spark, 'strict')}/events")[0]


def reject_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: messages the strict decoder refuses, each with its first reason and raw text."""
    use_utc(spark)
    refused = decode_with_quarantine(read_messages(spark, tables_dir), f"{new_run_dir(spark, 'strict')}/events")[1]
    return refused.select("partition", "offset", "reason", "raw")


def skip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped plays: the content of the skip topic."""
    events = E.skip_events(load_events(spark, tables_dir))
    return events.select("partition", "offset", "event_id", "user_id", "track_id", "played_ms", "duration_ms")


def with_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with an id, missing ones filled stably."""
    events = E.with_event_id(load_events(spark, tables_dir))
    return events.select("partition", "offset", "event_id", "filled")


def classify_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event labelled early_skip, mid_skip or full_listen."""
    events = E.classify_plays(load_events(spark, tables_dir))
    return events.select("partition", "offset", "event_id", "outcome")


DEDUPED_COLUMNS = ["partition", "offset", "event_id", "user_id", "track_id", "artist_id", "event_time"]


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id, the earliest copy; id-less events all kept."""
    events = load_events(spark, tables_dir).select(*DEDUPED_COLUMNS, "arrival_time")
    return E.dedupe_events(events, DEDUPED_COLUMNS)


PARSE_EVENTS_SQL = PLAY_EVENTS_SQL + f"""
SELECT "partition", "offset", {", ".join(f'"{n}"' for n in PLAY_FIELD_NAMES)} FROM typed
"""

WITH_EVENT_TIME_SQL = PLAY_EVENTS_SQL + r"""
SELECT "partition", "offset", "timestamp",
  CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
  END AS event_time
FROM typed
"""

WITH_COMPLETION_RATE_SQL = PLAY_EVENTS_SQL + f"""
SELECT "partition", "offset", played_ms, duration_ms, completion_rate AS sent_rate,
  CASE WHEN played_ms IS NULL OR duration_ms IS NULL THEN NULL
       WHEN duration_ms = 0 THEN 0.0
       WHEN duration_ms > 0 THEN {half_up_sql("CAST(played_ms AS HUGEINT)", "CAST(duration_ms AS HUGEINT)")}
       ELSE {half_up_sql("-CAST(played_ms AS HUGEINT)", "-CAST(duration_ms AS HUGEINT)")} END AS rate
FROM events
"""

WINDOW_EVENTS_SQL = PLAY_EVENTS_SQL + """
SELECT "partition", "offset", event_time, window_start, window_end FROM windowed
"""

DECODE_EVENTS_STRICT_SQL = PLAY_EVENTS_SQL + f"""
, keyed AS (
  SELECT *, json_keys(s) AS ks FROM typed WHERE is_event
)
SELECT "partition", "offset", {", ".join(f'"{n}"' for n in STORED_FIELD_NAMES[:-1])},
  CASE WHEN list_contains(ks, 'source') THEN source ELSE 'simulator' END AS source
FROM keyed
WHERE len(list_filter(ks, lambda k: NOT list_contains({list(STORED_FIELD_NAMES + ['completion_rate'])}, k))) = 0
  AND len(list_filter({list(STORED_FIELD_NAMES[:-1])}, lambda k: NOT list_contains(ks, k))) = 0
"""

SKIP_EVENTS_SQL = PLAY_EVENTS_SQL + """
SELECT "partition", "offset", event_id, user_id, track_id, played_ms, duration_ms FROM events WHERE skipped
"""

CLASSIFY_PLAYS_SQL = PLAY_EVENTS_SQL + """
SELECT "partition", "offset", event_id,
  CASE WHEN skipped = false THEN 'full_listen'
       WHEN skipped AND played_ms <= 30000 THEN 'early_skip'
       WHEN skipped AND played_ms > 30000 THEN 'mid_skip' END AS outcome
FROM events
"""

DEDUPE_EVENTS_SQL = PLAY_EVENTS_SQL + """
SELECT "partition", "offset", event_id, user_id, track_id, artist_id, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_time NULLS LAST, arrival_time, "partition", "offset") AS rn
  FROM events WHERE event_id IS NOT NULL AND event_id <> ''
) WHERE rn = 1
UNION ALL
SELECT "partition", "offset", event_id, user_id, track_id, artist_id, event_time FROM events
WHERE event_id IS NULL OR event_id = ''
"""

REJECT_EVENTS_SQL = PLAY_EVENTS_SQL + f"""
, keyed AS (SELECT *, CASE WHEN is_event THEN json_keys(s) END AS ks FROM typed)
, judged AS (
  SELECT "partition", "offset", s AS raw,
    CASE WHEN NOT is_event THEN 'not_json'
         WHEN len(list_filter(ks, lambda k: NOT list_contains({list(STORED_FIELD_NAMES + ['completion_rate'])}, k))) > 0 THEN 'unknown_field'
         WHEN len(list_filter({list(STORED_FIELD_NAMES[:-1])}, lambda k: NOT list_contains(ks, k))) > 0 THEN 'missing_field'
    END AS reason
  FROM keyed)
SELECT "partition", "offset", reason, raw FROM judged WHERE reason IS NOT NULL
"""
