"""Loading steps shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.events import play_events
from cadence.session import use_utc
from cadence.sources.tables import read_messages


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed play events of the stored topic, with event_time."""
    use_utc(spark)
    return play_events(read_messages(spark, tables_dir))


# Reference SQL (DuckDB) for the typed events of `play_messages`: values that
# are UTF-8 JSON objects, each field kept only when its JSON type fits, and
# event_time from strict ISO 8601 text. Query reference SQL builds on it.
PLAY_EVENTS_SQL = r"""
WITH msg AS (
  SELECT "partition", "offset", "timestamp" AS arrival_time, key, value,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s
  FROM play_messages
), obj AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS is_event
  FROM msg
), typed AS (
  SELECT "partition", "offset", arrival_time, key, value, s, is_event,
    CASE WHEN is_event AND json_type(s, '$.event_id') = 'VARCHAR' THEN json_extract_string(s, '$.event_id') END AS event_id,
    CASE WHEN is_event AND json_type(s, '$.user_id') = 'VARCHAR' THEN json_extract_string(s, '$.user_id') END AS user_id,
    CASE WHEN is_event AND json_type(s, '$.track_id') = 'VARCHAR' THEN json_extract_string(s, '$.track_id') END AS track_id,
    CASE WHEN is_event AND json_type(s, '$.track_name') = 'VARCHAR' THEN json_extract_string(s, '$.track_name') END AS track_name,
    CASE WHEN is_event AND json_type(s, '$.artist_id') = 'VARCHAR' THEN json_extract_string(s, '$.artist_id') END AS artist_id,
    CASE WHEN is_event AND json_type(s, '$.artist_name') = 'VARCHAR' THEN json_extract_string(s, '$.artist_name') END AS artist_name,
    CASE WHEN is_event AND json_type(s, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(s, '$.duration_ms') AS INTEGER) END AS duration_ms,
    CASE WHEN is_event AND json_type(s, '$.played_ms') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(s, '$.played_ms') AS INTEGER) END AS played_ms,
    CASE WHEN is_event AND json_type(s, '$.skipped') = 'BOOLEAN' THEN json_extract_string(s, '$.skipped') = 'true' END AS skipped,
    CASE WHEN is_event AND json_type(s, '$.device') = 'VARCHAR' THEN json_extract_string(s, '$.device') END AS device,
    CASE WHEN is_event AND json_type(s, '$.country') = 'VARCHAR' THEN json_extract_string(s, '$.country') END AS country,
    CASE WHEN is_event AND json_type(s, '$.timestamp') = 'VARCHAR' THEN json_extract_string(s, '$.timestamp') END AS "timestamp",
    CASE WHEN is_event AND json_type(s, '$.source') = 'VARCHAR' THEN json_extract_string(s, '$.source') END AS source,
    CASE WHEN is_event AND json_type(s, '$.completion_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(s, '$.completion_rate') AS DOUBLE) END AS completion_rate
  FROM obj
), events AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
    END AS event_time
  FROM typed WHERE is_event
), windowed AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start,
         make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + 300000000) AS window_end,
         CAST(round(completion_rate * 1000000) AS HUGEINT) AS rate_units
  FROM events WHERE event_time IS NOT NULL
)
"""


def half_up_sql(num: str, den: str) -> str:
    """DuckDB text of num / den rounded half up to 3 places (integers, den > 0)."""
    return (f"(CASE WHEN ({num}) >= 0 THEN (2000 * ({num}) + ({den})) // (2 * ({den})) "
            f"ELSE -((-2000 * ({num}) + ({den})) // (2 * ({den}))) END) / 1000.0")


def mean_rate_sql(units: str = "rate_units") -> str:
    """DuckDB text of the half-up mean of rates held in millionths."""
    s, n = f"sum({units})", f"count({units})"
    return (f"CASE WHEN {n} > 0 THEN (CASE WHEN {s} >= 0 THEN (2 * {s} + 1000 * {n}) // (2000 * {n}) "
            f"ELSE -((-2 * {s} + 1000 * {n}) // (2000 * {n})) END) / 1000.0 END")
