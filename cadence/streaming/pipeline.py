"""The live window pipeline: artist, track and device tables from one topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadence.operators.events import play_events
from cadence.operators.raw import raw_documents
from cadence.session import use_utc
from cadence.sources.sinks import create_tables, with_loaded_at
from cadence.streaming import jobs as J

# Decoded events landed once for the window queries: the columns they use.
DECODED_COLUMNS = ["event_time", "user_id", "artist_id", "artist_name", "track_id", "track_name",
                   "device", "country", "completion_rate", "skipped"]

WINDOW_TABLE_NAMES = {"artist": "agg_artist_plays", "track": "agg_track_plays", "device": "agg_device_stats"}


def start_decoded_landing(spark: SparkSession, messages: Callable[[], DataFrame], root: str,
                          trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Decodes the topic once into `root/decoded_events` with the exactly-once file sink."""
    decoded = play_events(messages()).select(*DECODED_COLUMNS)
    return J.start_file_stream(decoded, "decoded_events", f"{root}/decoded_events", f"{root}/_checkpoints/decoded_events",
                               trigger=trigger or J.LIVE, state_partitions=state_partitions)


def decoded_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed decoded events as a stream, read through the file sink's log."""
    schema = play_events(spark.createDataFrame([], "value binary, timestamp timestamp, partition int, offset long")) \
        .select(*DECODED_COLUMNS).schema
    return spark.readStream.schema(schema).parquet(f"{root}/decoded_events")


def start_window_pipeline(spark: SparkSession, messages: Callable[[], DataFrame], root: str,
                          trigger: dict | None = None, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Starts the three window queries, each on its own read of the topic and its own checkpoint.

    `messages` returns a fresh streaming DataFrame of message envelopes (a
    Kafka subscription from `read_kafka_stream` in production). Tables go to
    `root/<table>`, checkpoints to `root/_checkpoints/<table>`; starting again
    with the same root resumes every query where it stopped. `state_partitions`
    sizes the state of a first start (the session's shuffle width otherwise).
    """
    use_utc(spark)
    queries = []
    for kind, table in WINDOW_TABLE_NAMES.items():
        stats = J.stream_window_stats(play_events(messages()), kind)
        queries.append(J.start_table_stream(stats, table, f"{root}/{table}", f"{root}/_checkpoints/{table}",
                                            trigger=trigger or J.LIVE, state_partitions=state_partitions))
    return queries


def start_window_tables(spark: SparkSession, events: Callable[[], DataFrame], root: str,
                        trigger: dict | None = None, state_partitions: int | None = None,
                        tables: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Starts the three window queries on decoded event streams that `events` returns.

    They fill folders under `root`, or else the catalog tables named in `tables`.
    """
    queries = []
    for kind, table in WINDOW_TABLE_NAMES.items():
        stats = J.stream_window_stats(events(), kind)
        if tables:
            queries.append(J.start_catalog_stream(with_loaded_at(stats), tables[table], f"{root}/_checkpoints/{table}",
                                                  trigger=trigger or J.LIVE, state_partitions=state_partitions))
            continue
        queries.append(J.start_table_stream(stats, table, f"{root}/{table}", f"{root}/_checkpoints/{table}",
                                            trigger=trigger or J.LIVE, state_partitions=state_partitions))
    return queries


def run_window_pipeline(spark: SparkSession, messages: Callable[[], DataFrame], root: str,
                        trigger: dict | None = None, state_partitions: int | None = None,
                        decode_once: bool = True, tables: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Runs the pipeline until every query ends; any failure stops them all and is raised.

    With `decode_once`, the topic is decoded by one query into a landed table
    of typed events, and the three window queries stream from that table, so
    the JSON is parsed once instead of three times. A bounded run lands all
    events first; a live run keeps the four queries running together. With
    `tables` (names from `create_tables`), the windows go to catalog tables.
    """
    use_utc(spark)
    bounded = bool(trigger) and "availableNow" in trigger
    if not decode_once:
        queries = start_window_pipeline(spark, messages, root, trigger, state_partitions)
        J.await_all(queries, live=not bounded)
        return queries
    landing = start_decoded_landing(spark, messages, root, trigger, state_partitions)
    if bounded:
        J.await_all([landing])
    tables = start_window_tables(spark, lambda: decoded_events_stream(spark, root), root, trigger, state_partitions, tables)
    queries = tables if bounded else [landing, *tables]
    J.await_all(queries, live=not bounded)
    return [landing, *tables]


def start_raw_landing(messages: DataFrame, table: str, root: str, trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Appends whole messages to the raw catalog table, from its own checkpoint under `root`."""
    return J.start_catalog_stream(raw_documents(messages), table, f"{root}/_checkpoints/{table.split('.')[-1]}",
                                  trigger=trigger or J.LIVE, state_partitions=state_partitions)


def fill_layers(spark: SparkSession, messages: Callable[[], DataFrame], root: str, prefix: str = "music",
                trigger: dict | None = None, state_partitions: int | None = None) -> dict[str, str]:
    """Creates the layers and their tables, then lands raw messages and runs the window streams into them.

    Everything lies under `root`; started again with it, all streams go on from
    their own checkpoints. Returns the tables' full names by name.
    """
    use_utc(spark)
    tables = create_tables(spark, root, prefix)
    landing = start_raw_landing(messages(), tables["play_events"], root, trigger, state_partitions)
    try:
        run_window_pipeline(spark, messages, root, trigger, state_partitions, tables=tables)
        if trigger and "availableNow" in trigger:
            J.await_all([landing])
    finally:
        landing.stop()
    return tables
