"""Schemas and fixed vocabularies of the play-event data model.

A play event is one flat JSON object per message. The message envelope has the
columns of Spark's Kafka source, so a Kafka stream, a file stream or a batch
table of messages all feed the same operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of a play event on the wire, in the producer's order.
PLAY_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("user_id", T.StringType()),
    ("track_id", T.StringType()),
    ("track_name", T.StringType()),
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("duration_ms", T.IntegerType()),
    ("played_ms", T.IntegerType()),
    ("skipped", T.BooleanType()),
    ("device", T.StringType()),
    ("country", T.StringType()),
    ("timestamp", T.StringType()),
    ("source", T.StringType()),
    ("completion_rate", T.DoubleType()),
]

PLAY_FIELD_NAMES: list[str] = [name for name, _ in PLAY_FIELDS]

# The 13 stored fields; completion_rate is derived from played and duration.
STORED_FIELD_NAMES: list[str] = PLAY_FIELD_NAMES[:13]

PLAY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PLAY_FIELDS])

# Columns of a message as Spark's Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Raw landing table as stored: the whole event as JSON text and its load time.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("raw_data", T.StringType(), True),
        T.StructField("consumed_at", T.TimestampNTZType(), True),
    ]
)

PLAY_TOPIC = "play-events"
SKIP_TOPIC = "skip-events"

# Devices the simulator emits; anything else is a data-quality violation.
KNOWN_DEVICES = ("mobile", "desktop", "smart_tv", "tablet")

# Default window length and allowed lateness of the window jobs.
WINDOW = "5 minutes"
WINDOW_SECONDS = 300
LATENESS = "2 minutes"
LATENESS_SECONDS = 120
SESSION_GAP = "30 minutes"
SESSION_GAP_SECONDS = 1800

# Defaults the event generator applies to catalog entries.
UNKNOWN_TRACK = "Unknown Track"
UNKNOWN_ARTIST = "Unknown Artist"
DEFAULT_DURATION_MS = 210000

# Columns of the three window tables, without loaded_at.
ARTIST_STATS_COLUMNS = [
    "window_start", "window_end", "artist_id", "artist_name", "play_count",
    "unique_listeners", "avg_completion_rate", "skip_count", "skip_rate",
]
TRACK_STATS_COLUMNS = [
    "window_start", "window_end", "track_id", "track_name", "artist_name",
    "play_count", "unique_listeners", "avg_completion_rate", "skip_count",
]
DEVICE_STATS_COLUMNS = [
    "window_start", "window_end", "device", "country", "play_count", "unique_users",
]
