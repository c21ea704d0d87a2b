"""Streaming jobs over the play-events topic.

Every job is a DataFrame plan on a streaming source plus a sink with its own
checkpoint. Window jobs use a 2-minute event-time watermark and append mode,
so each window is written once, when it closes. Exact distinct listeners are
kept as state in two levels, (window, keys, user) and then (window, keys),
which spreads a hot artist's audience over many state rows instead of one
growing set; the second level carries sums and counts, not averages.
"""

from __future__ import annotations

import hashlib
import json
import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from cadence.functions.numeric import exact_rate, large_rate
from cadence.operators.analytics import rank_within_windows
from cadence.operators.events import has_id
from cadence.operators.windows import ARTIST_KEYS, DEVICE_KEYS, TRACK_KEYS, finish_measures
from cadence.schema import (ARTIST_STATS_COLUMNS, DEVICE_STATS_COLUMNS, LATENESS, SESSION_GAP,
                            TRACK_STATS_COLUMNS, WINDOW)
from cadence.sources.sinks import write_micro_batch

log = logging.getLogger(__name__)

# Window tables: keys, name of the distinct-user measure, whether completion and skips are kept, columns.
WINDOW_TABLES = {
    "artist": (ARTIST_KEYS, "unique_listeners", True, True, ARTIST_STATS_COLUMNS),
    "track": (TRACK_KEYS, "unique_listeners", True, False, TRACK_STATS_COLUMNS),
    "device": (DEVICE_KEYS, "unique_users", False, False, DEVICE_STATS_COLUMNS),
}

BOUNDED = {"availableNow": True}
LIVE = {"processingTime": "30 seconds"}
POLL_SECONDS = 0.2
# How long a finished query's last progress report may take to arrive.
REPORT_SECONDS = 30


def watermarked(events: DataFrame, lateness: str = LATENESS, time_col: str = "event_time") -> DataFrame:
    """Events under an event-time watermark: rows for already closed windows are dropped."""
    return events.withWatermark(time_col, lateness)


def stream_window_stats(events: DataFrame, table: str, duration: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Window statistics of one window table ('artist', 'track' or 'device') on a stream.

    The result is append-only: a window's rows are emitted once the watermark
    passes its end, and equal the batch statistics of the rows not dropped
    as late.
    """
    keys, listeners, completion, with_skip_rate, columns = WINDOW_TABLES[table]
    wm = watermarked(events, lateness)
    level1_aggs = [F.count(F.lit(1)).alias("n")]
    if completion:
        exact, large = exact_rate(F.col("completion_rate")), large_rate(F.col("completion_rate"))
        level1_aggs += [F.sum(exact).alias("s"), F.sum(large).alias("l"), (F.count(exact) + F.count(large)).alias("c"),
                        F.count_if(F.col("skipped") == F.lit(True)).alias("k")]
    per_user = wm.groupBy(F.window("event_time", duration).alias("w"), *keys, "user_id").agg(*level1_aggs)
    level2_aggs = [F.sum("n").alias("play_count"), F.count("user_id").alias(listeners)]
    if completion:
        level2_aggs += [F.sum("s").alias("_rate_sum"), F.sum("l").alias("_rate_large"), F.sum("c").alias("_rate_n"), F.sum("k").alias("skip_count")]
    per_key = per_user.groupBy(F.window(F.window_time("w"), duration).alias("window"), *keys).agg(*level2_aggs)
    flat = per_key.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        *[c for c in per_key.columns if c != "window"],
    )
    return finish_measures(flat, completion=completion, skip_rate=with_skip_rate).select(*columns)


def stream_track_counts(events: DataFrame, duration: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Plays per window and track group, emitted once per closed window."""
    wm = watermarked(events, lateness)
    counts = wm.groupBy(F.window("event_time", duration).alias("window"), *TRACK_KEYS).agg(
        F.count(F.lit(1)).alias("play_count")
    )
    return counts.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        *TRACK_KEYS, "play_count",
    )


def stream_sessions(events: DataFrame, gap: str = SESSION_GAP, lateness: str = LATENESS) -> DataFrame:
    """Listening sessions per user, emitted when the watermark passes a session's end."""
    timed = events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    grouped = watermarked(timed, lateness).groupBy("user_id", F.session_window("event_time", gap).alias("s"))
    sessions = grouped.agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("skipped") == F.lit(True)).alias("skips"),
        F.coalesce(F.sum(F.col("played_ms").cast("long")), F.lit(0).cast("long")).alias("listened_ms"),
    )
    return sessions.select("user_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                           "plays", "skips", "listened_ms")


def stream_dedupe(events: DataFrame, columns: list[str], lateness: str = LATENESS) -> DataFrame:
    """One event per non-empty event_id within the watermark; id-less events pass untouched.

    State per id is dropped once the watermark passes its time plus the
    lateness. An event without a parseable time is keyed on its arrival time.
    """
    keyed = events.filter(has_id(F.col("event_id"))).withColumn(
        "_t", F.coalesce(F.col("event_time"), F.col("arrival_time"))
    )
    unique = keyed.withWatermark("_t", lateness).dropDuplicatesWithinWatermark(["event_id"]).select(*columns)
    idless = events.filter(~has_id(F.col("event_id"))).select(*columns)
    return unique.unionByName(idless)


def stable_query_id(checkpoint: str) -> str:
    """An id tied to a checkpoint: restarts share it, a new checkpoint gets a new one."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:16]


def start_with_state_partitions(df: DataFrame, start: Callable[[], StreamingQuery],
                                state_partitions: int | None) -> StreamingQuery:
    """Starts a query with `state_partitions` shuffle and state partitions.

    A stateful query fixes its partition count when it first starts and keeps
    it in its checkpoint. The setting is applied only while the query is
    created, which takes its own copy of the session's settings.
    """
    if not state_partitions:
        return start()
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, before)


def start_table_stream(df: DataFrame, name: str, table_path: str, checkpoint: str,
                       trigger: dict | None = None, clock: Column | None = None,
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Appends a streaming result to a table through the idempotent batch writer.

    Each micro-batch is persisted once, skipped when empty, stamped with
    loaded_at and appended as an attempt of its (query id, batch id); read the
    table with `read_micro_batches`, which takes each batch's latest attempt,
    so a retried batch never counts twice. `transform` reshapes a batch
    before it is written, such as ranking the windows it closes.
    """
    query_id = stable_query_id(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            out = transform(batch) if transform is not None else batch
            write_micro_batch(out, batch_id, table_path, query_id, clock)
        finally:
            batch.unpersist()

    writer = (
        df.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or BOUNDED))
        .foreachBatch(write)
    )
    return start_with_state_partitions(df, writer.start, state_partitions)


def start_batch_stream(df: DataFrame, name: str, write: Callable[[DataFrame, int], None], checkpoint: str,
                       trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Hands every micro-batch and its id to `write`, which must take a batch tried again."""
    writer = (
        df.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or BOUNDED))
        .foreachBatch(write)
    )
    return start_with_state_partitions(df, writer.start, state_partitions)


def start_catalog_stream(df: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Appends a stream to a table of the session catalog, exactly once."""
    writer = (
        df.writeStream.queryName(f"{table.split('.')[-1]}_{uuid.uuid4().hex[:8]}")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or BOUNDED))
    )
    return start_with_state_partitions(df, lambda: writer.toTable(table), state_partitions)


def start_file_stream(df: DataFrame, name: str, path: str, checkpoint: str, trigger: dict | None = None,
                      partition_by: list[str] | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Appends a stream to Parquet files with Spark's exactly-once file sink."""
    writer = (
        df.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .trigger(**(trigger or BOUNDED))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start_with_state_partitions(df, writer.start, state_partitions)


def await_all(queries: list[StreamingQuery], live: bool = False) -> None:
    """Waits for the given queries, and for no others of the session.

    Bounded queries each run to their end. With `live`, the first one that
    ends, for whatever reason, stops the others. A failure stops the others in
    either case and is raised; each query resumes from its own checkpoint when
    started again.
    """
    pending = list(queries)
    while pending:
        ended = [q for q in pending if not q.isActive]
        if not ended:
            time.sleep(POLL_SECONDS)
            continue
        failed = next((q for q in ended if q.exception() is not None), None)
        pending = [q for q in pending if q not in ended]
        if failed or live:
            for q in pending:
                q.stop()
            pending = []
        if failed:
            raise RuntimeError(f"streaming query {failed.name} failed: {failed.exception()}")


class ProgressLog(StreamingQueryListener):
    """Keeps a small row of every progress report from when it is added; queries themselves keep only the latest."""

    def __init__(self, spark: SparkSession):
        self.rows: dict[str, list[tuple]] = {}
        self.ended: set[str] = set()
        self.streams = spark.streams
        self.streams.addListener(self)

    def close(self) -> None:
        """Takes the log off the session; what it holds can still be read."""
        self.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        self.rows.setdefault(str(event.runId), [])

    def onQueryProgress(self, event) -> None:
        p = json.loads(event.progress.json)
        states = p.get("stateOperators", [])
        self.rows.setdefault(p["runId"], []).append((
            int(p["batchId"]), int(p.get("numInputRows", 0)), (p.get("eventTime") or {}).get("watermark"),
            sum(int(o.get("numRowsTotal", 0)) for o in states),
            sum(int(o.get("numRowsDroppedByWatermark", 0)) for o in states),
            int((p.get("sink") or {}).get("numOutputRows", -1)),
        ))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))

    def reports(self, query: StreamingQuery) -> list[tuple]:
        """All reports of a query; for one that has ended, waits until the last has arrived."""
        deadline = time.monotonic() + REPORT_SECONDS
        while not query.isActive and str(query.runId) not in self.ended and time.monotonic() < deadline:
            time.sleep(POLL_SECONDS)
        if not query.isActive and str(query.runId) not in self.ended:
            raise TimeoutError(f"the last progress report of {query.name} has not arrived after {REPORT_SECONDS} seconds")
        return list(self.rows.get(str(query.runId), []))


def progress_table(spark: SparkSession, queries: list[StreamingQuery], progress: ProgressLog) -> DataFrame:
    """Per query and micro-batch: input rows, running total, watermark, state rows and late drops."""
    rows = []
    for q in queries:
        total = 0
        for batch_id, n, *rest in progress.reports(q):
            total += n
            rows.append((q.name, batch_id, n, total, *rest))
    schema = ("query string, batch_id bigint, input_rows bigint, total_input_rows bigint, watermark string, "
              "state_rows bigint, dropped_by_watermark bigint, output_rows bigint")
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("watermark", F.to_timestamp("watermark"))


def rank_closed_windows(k: int = 10) -> Callable[[DataFrame], DataFrame]:
    """Ranks the closed windows of one micro-batch; append mode delivers each window whole."""
    def rank(batch: DataFrame) -> DataFrame:
        return rank_within_windows(batch, k)
    return rank
