"""Streaming jobs run over the stored topic as a bounded stream.

Each job reads the stored messages with the file source (the same envelope a
Kafka subscription gives), runs with `availableNow` so that it stops when
the stored rows are consumed, and returns the table its sink wrote. Sinks
and checkpoints live in a fresh folder under the shared root; restarting a
job on the same folders resumes it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.operators import catalog as C
from cadence.operators.events import events_from_json_text, play_events, route_events
from cadence.operators.quality import window_quality_counts
from cadence.operators.raw import raw_documents
from cadence.plans.analytics import USER_SESSIONS_SQL
from cadence.plans.catalog import ENRICH_PLAYS_SQL
from cadence.plans.common import PLAY_EVENTS_SQL
from cadence.plans.raw import REPLAY_FROM_RAW_SQL
from cadence.plans.windows import ARTIST_WINDOW_STATS_SQL
from cadence.schema import ARTIST_STATS_COLUMNS, DEVICE_STATS_COLUMNS, LATENESS, PLAY_FIELD_NAMES, TRACK_STATS_COLUMNS
from cadence.session import new_run_dir, use_utc
from cadence.sources.sinks import in_topic_order, read_written, read_written_batches
from cadence.sources.tables import MESSAGES, read_catalog_entries, read_landed, read_messages, table_path
from cadence.streaming import jobs as J
from cadence.streaming.corrections import correct_windows, keep_late_rows, late_rows, read_corrected_windows
from cadence.streaming.pipeline import WINDOW_TABLE_NAMES, fill_layers, run_window_pipeline
from cadence.streaming.recent import keep_recent_tracks, recent_tracks
from cadence.streaming.sources import deliver_in_runs, read_landed_file_stream, read_message_file_stream, read_message_table_stream, replay_in_order

# Most that a bounded landing job writes at once.
FLUSH_BYTES = 16 << 30

WINDOW_COLUMNS = {"artist": ARTIST_STATS_COLUMNS, "track": TRACK_STATS_COLUMNS, "device": DEVICE_STATS_COLUMNS}


def _width(spark: SparkSession) -> int:
    """State partitions of a bounded run over stored data: one per core."""
    return spark.sparkContext.defaultParallelism


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic as a stream, spread over all cores before decoding.

    A stored file has one split per row group, so a micro-batch of a large
    file would otherwise decode in a single task; a Kafka source splits
    itself (`min_partitions`).
    """
    use_utc(spark)
    stream = read_message_table_stream(spark, table_path(tables_dir, MESSAGES))
    return stream.repartition(spark.sparkContext.defaultParallelism)


def read_result(spark: SparkSession, path: str, like: DataFrame, columns: list[str], batches: bool = False) -> DataFrame:
    """The rows a sink wrote, or none of the stream's schema when it wrote none.

    `batches` marks a table written by the micro-batch writer, read with its
    latest attempt of each batch.
    """
    return (read_written_batches if batches else read_written)(spark, path, like).select(*columns)


def _window_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    run = new_run_dir(spark, f"{table}_stream")
    stats = J.stream_window_stats(play_events(_messages(spark, tables_dir)), table)
    q = J.start_table_stream(stats, f"{table}_window_stats", f"{run}/table", f"{run}/checkpoint",
                             state_partitions=_width(spark))
    J.await_all([q])
    return read_result(spark, f"{run}/table", stats, [*WINDOW_COLUMNS[table], "loaded_at"], batches=True)


def stream_artist_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a stream into the artist window table."""
    return _window_table(spark, tables_dir, "artist")


def stream_track_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a stream into the track window table."""
    return _window_table(spark, tables_dir, "track")


def stream_device_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a stream into the device window table."""
    return _window_table(spark, tables_dir, "device")


def run_window_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three window streams run together, each with its own checkpoint; rows and plays per sink and window."""
    run = new_run_dir(spark, "window_aggregates")
    run_window_pipeline(spark, lambda: _messages(spark, tables_dir), run, trigger=J.BOUNDED,
                        state_partitions=_width(spark))
    parts = []
    for kind, table in WINDOW_TABLE_NAMES.items():
        like = J.stream_window_stats(play_events(_messages(spark, tables_dir)), kind)
        rows = read_result(spark, f"{run}/{table}", like, ["window_start", "play_count"], batches=True)
        parts.append(rows.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("play_count").cast("long").alias("plays")
        ).select(F.lit(kind).alias("sink"), "window_start", "rows", "plays"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_land_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message landed whole into the raw layer by the exactly-once file sink.

    A flush takes what has arrived, up to a size. `stream raw` on the command
    line also waits for enough messages, or for some time, before each flush.
    """
    use_utc(spark)
    run = new_run_dir(spark, "land_raw")
    messages = read_message_table_stream(spark, table_path(tables_dir, MESSAGES), max_bytes_per_trigger=FLUSH_BYTES)
    docs = raw_documents(messages.repartition(_width(spark)))
    q = J.start_file_stream(docs, "land_raw", f"{run}/raw", f"{run}/checkpoint",
                            state_partitions=_width(spark))
    J.await_all([q])
    return spark.read.parquet(f"{run}/raw").select("partition", "offset", "raw_text", "raw_json", "consumed_at")


def stream_route_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parseable event to the play topic, skips also to the skip topic, each user's in the order they arrive in."""
    run = new_run_dir(spark, "route_skips")
    arrival = ("arrival_time", "partition", "offset")
    routed = route_events(play_events(_messages(spark, tables_dir)), keep=arrival)
    q = J.start_table_stream(routed, "route_skips", f"{run}/topics", f"{run}/checkpoint", state_partitions=_width(spark),
                             transform=lambda batch: in_topic_order(batch, arrival))
    J.await_all([q])
    return read_result(spark, f"{run}/topics", routed, ["topic", "key", "value"], batches=True)


DEDUPED_STREAM_COLUMNS = [*PLAY_FIELD_NAMES, "event_time"]


def stream_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered events removed within the watermark; id-less events kept."""
    run = new_run_dir(spark, "dedupe")
    unique = J.stream_dedupe(play_events(_messages(spark, tables_dir)), DEDUPED_STREAM_COLUMNS)
    q = J.start_file_stream(unique, "dedupe", f"{run}/events", f"{run}/checkpoint",
                            state_partitions=_width(spark))
    J.await_all([q])
    return read_result(spark, f"{run}/events", unique, DEDUPED_STREAM_COLUMNS)


def stream_top_tracks_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 tracks of each window, ranked and written as the window closes."""
    run = new_run_dir(spark, "top_tracks")
    counts = J.stream_track_counts(play_events(_messages(spark, tables_dir)))
    q = J.start_table_stream(counts, "top_tracks", f"{run}/table", f"{run}/checkpoint", transform=J.rank_closed_windows(10),
                             state_partitions=_width(spark))
    J.await_all([q])
    cols = ["window_start", "window_end", "rank", "track_id", "track_name", "artist_name", "play_count"]
    like = counts.withColumn("rank", F.lit(0))
    return read_result(spark, f"{run}/table", like, cols, batches=True)


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per user with a 30-minute gap, written when they close."""
    run = new_run_dir(spark, "sessions")
    # Sessions are merged within each task before the shuffle, so a busy user sends few rows.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    sessions = J.stream_sessions(play_events(_messages(spark, tables_dir)))
    q = J.start_file_stream(sessions, "sessions", f"{run}/sessions", f"{run}/checkpoint",
                            state_partitions=_width(spark))
    J.await_all([q])
    return read_result(spark, f"{run}/sessions", sessions, sessions.columns)


def stream_enrich_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-static join of every play with the current catalog, written continuously."""
    run = new_run_dir(spark, "enrich")
    catalog = C.broadcast_if_small(C.current_catalog(read_catalog_entries(spark, tables_dir)))
    enriched = C.enrich_plays(play_events(_messages(spark, tables_dir)), catalog).select(
        "partition", "offset", "track_id", "matched", "track_name", "artist_id", "artist_name", "duration_ms"
    )
    q = J.start_file_stream(enriched, "enrich", f"{run}/plays", f"{run}/checkpoint",
                            state_partitions=_width(spark))
    J.await_all([q])
    return read_result(spark, f"{run}/plays", enriched, enriched.columns)


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts per 5-minute window, written as windows close."""
    run = new_run_dir(spark, "quality")
    counts = window_quality_counts(J.watermarked(play_events(_messages(spark, tables_dir)), LATENESS))
    q = J.start_file_stream(counts, "quality", f"{run}/quality", f"{run}/checkpoint",
                            state_partitions=_width(spark))
    J.await_all([q])
    return read_result(spark, f"{run}/quality", counts, counts.columns)


def stream_replay_raw_to_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer replayed in the order it was landed in, as a bounded stream through the artist window job."""
    use_utc(spark)
    run = new_run_dir(spark, "raw_replay")
    ordered = read_landed(spark, tables_dir).repartitionByRange(_width(spark), "consumed_at").sortWithinPartitions("consumed_at")
    ordered.write.parquet(f"{run}/history")
    raw = read_landed_file_stream(spark, f"{run}/history")
    stats = J.stream_window_stats(events_from_json_text(raw, "raw_data"), "artist")
    q = J.start_table_stream(stats, "raw_replay", f"{run}/table", f"{run}/checkpoint",
                             state_partitions=_width(spark))
    J.await_all([q])
    return read_result(spark, f"{run}/table", stats, ARTIST_STATS_COLUMNS, batches=True)


def _run_by_run(spark: SparkSession, tables_dir: str, run: str, start: Callable[[DataFrame], list[StreamingQuery]]) -> None:
    """Delivers the stored topic in six-hour runs; each starts the queries again from their checkpoints and waits for them."""
    use_utc(spark)
    for _ in deliver_in_runs(read_messages(spark, tables_dir), f"{run}/topic"):
        J.await_all(start(play_events(read_message_file_stream(spark, f"{run}/topic"))))


def stream_corrected_artist_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist windows that late events correct after the fact, and that wrong device clocks can't close early."""
    run = new_run_dir(spark, "corrected_windows")
    write = correct_windows(run, J.stable_query_id(f"{run}/checkpoint"))
    _run_by_run(spark, tables_dir, run, lambda events: [
        J.start_batch_stream(events, "corrected_windows", write, f"{run}/checkpoint", state_partitions=_width(spark))])
    return read_corrected_windows(spark, run)


def stream_late_rows_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events that the artist window stream drops as late, written to a table of their own in the same run."""
    run = new_run_dir(spark, "late_rows")
    return late_rows_beside_windows(spark, tables_dir, run)


def late_rows_beside_windows(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Runs the artist window stream into `run/artist_windows` and keeps what it drops in `run/late_events`."""
    write = keep_late_rows(run, J.stable_query_id(f"{run}/late_checkpoint"))
    _run_by_run(spark, tables_dir, run, lambda events: [
        J.start_table_stream(J.stream_window_stats(events, "artist"), "artist_windows", f"{run}/artist_windows", f"{run}/checkpoint",
                             state_partitions=_width(spark)),
        J.start_batch_stream(events, "late_events", write, f"{run}/late_checkpoint", state_partitions=_width(spark))])
    like = late_rows(play_events(read_messages(spark, tables_dir)), None)
    return read_written_batches(spark, f"{run}/late_events", like).select(*like.columns)


def stream_recently_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 50 recently played tracks, kept up to date as plays arrive, for the history page of a player."""
    run = new_run_dir(spark, "recently_played")
    write = keep_recent_tracks(f"{run}/recent", J.stable_query_id(f"{run}/checkpoint"))
    q = J.start_batch_stream(play_events(_messages(spark, tables_dir)), "recently_played", write, f"{run}/checkpoint", state_partitions=_width(spark))
    J.await_all([q])
    return recent_tracks(spark, f"{run}/recent")


def fill_layer_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates all layers, fills the raw and window tables from the topic, and counts what they hold."""
    run = new_run_dir(spark, "layers")
    tables = fill_layers(spark, lambda: _messages(spark, tables_dir), run, prefix=f"music_{run[-12:]}", trigger=J.BOUNDED,
                         state_partitions=_width(spark))
    return layer_totals(spark, tables)


def layer_totals(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows, plays and first and last window of the raw and window tables."""
    is_event = F.schema_of_variant("raw_json").startswith("OBJECT")
    contents = {("raw", "play_events"): spark.table(tables["play_events"]).select(
        F.when(is_event, 1).otherwise(0).alias("play_count"), F.lit(None).cast("timestamp_ntz").alias("window_start"))}
    for name in WINDOW_TABLE_NAMES.values():
        contents["streaming", name] = spark.table(tables[name])
    return reduce(DataFrame.unionByName, [
        table.agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("play_count"), F.lit(0)).cast("long").alias("plays"),
            F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"),
        ).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows", "plays", "first_window", "last_window")
        for (layer, name), table in contents.items()
    ])


def _replayed_topic(spark: SparkSession, tables_dir: str, run: str, chunks: int) -> DataFrame:
    """The topic written in arrival order as `chunks` sets of files, streamed one set per micro-batch."""
    width = _width(spark)
    folder = replay_in_order(read_messages(spark, tables_dir), f"{run}/topic", "timestamp", chunks, width)
    return read_message_file_stream(spark, folder, max_files_per_trigger=width)


def stream_progress_metrics(spark: SparkSession, tables_dir: str, chunks: int = 4) -> DataFrame:
    """Per micro-batch of the three window streams: input rows, running totals, watermark, state and drops.

    The topic is replayed in arrival order in `chunks` parts so that the
    streams see several micro-batches.
    """
    use_utc(spark)
    run = new_run_dir(spark, "progress")
    _replayed_topic(spark, tables_dir, run, chunks)
    queries, progress = [], J.ProgressLog(spark)
    for table in ("artist", "track", "device"):
        src = read_message_file_stream(spark, f"{run}/topic", max_files_per_trigger=_width(spark))
        stats = J.stream_window_stats(play_events(src), table)
        queries.append(J.start_table_stream(stats, f"{table}_window_stats", f"{run}/{table}", f"{run}/checkpoint_{table}",
                                            state_partitions=_width(spark)))
    J.await_all(queries)
    reported = J.progress_table(spark, queries, progress)
    progress.close()
    return reported


def watermark_drops(spark: SparkSession, tables_dir: str, chunks: int = 4) -> DataFrame:
    """Rows the artist window stream dropped as later than its 2-minute watermark, per micro-batch.

    The topic is replayed in arrival order in `chunks` parts; each batch
    reports its watermark, the rows it read and the rows dropped as late.
    """
    use_utc(spark)
    run = new_run_dir(spark, "watermark_drops")
    src, progress = _replayed_topic(spark, tables_dir, run, chunks), J.ProgressLog(spark)
    stats = J.stream_window_stats(play_events(src), "artist")
    q = J.start_table_stream(stats, "artist_window_stats", f"{run}/table", f"{run}/checkpoint",
                             state_partitions=_width(spark))
    J.await_all([q])
    reported = J.progress_table(spark, [q], progress)
    progress.close()
    return reported.select(
        "batch_id", "watermark", "input_rows", "total_input_rows", "dropped_by_watermark", "state_rows"
    )


# Reference SQL: a bounded stream with every row present at start emits
# exactly the windows (or sessions) that end by the final watermark, the
# greatest event time minus 2 minutes.
_CLOSED = "(SELECT make_timestamp(epoch_us(max(event_time) - INTERVAL 2 MINUTE)) FROM events)"

STREAM_TOP_TRACKS_PER_WINDOW_SQL = PLAY_EVENTS_SQL + f"""
, c AS (SELECT window_start, window_end, track_id, track_name, artist_name, count(*) AS play_count
        FROM windowed GROUP BY ALL)
SELECT * FROM (
  SELECT window_start, window_end,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY play_count DESC, track_id ASC NULLS LAST,
                                 track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS INTEGER) AS rank,
         track_id, track_name, artist_name, play_count FROM c
) WHERE rank <= 10 AND window_end <= {_CLOSED}
"""

STREAM_USER_SESSIONS_SQL = USER_SESSIONS_SQL.replace(
    "FROM s GROUP BY user_id, sid",
    "FROM s GROUP BY user_id, sid HAVING max(event_time) + INTERVAL 30 MINUTE <= "
    "(SELECT max(event_time) - INTERVAL 2 MINUTE FROM events)")

STREAM_QUALITY_MONITOR_SQL = PLAY_EVENTS_SQL + f"""
SELECT window_start, window_end, count(*) AS events,
  count(*) FILTER (WHERE event_id IS NULL OR event_id = '') AS missing_id,
  count(*) FILTER (WHERE device IS NULL OR device NOT IN ('mobile', 'desktop', 'smart_tv', 'tablet')) AS unknown_device,
  count(*) FILTER (WHERE country IS NULL OR NOT regexp_full_match(country, '[A-Z]{{2}}')) AS bad_country,
  count(*) FILTER (WHERE completion_rate < 0 OR completion_rate > 1) AS rate_out_of_range
FROM windowed WHERE window_end <= {_CLOSED} GROUP BY ALL
"""

STREAM_REPLAY_RAW_TO_WINDOWS_SQL = REPLAY_FROM_RAW_SQL.replace(
    "WHERE event_time >= TIMESTAMPTZ '2024-03-03 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-04 03:00:00+00'",
    f"WHERE window_end <= {_CLOSED}")

STREAM_ROUTE_SKIPS_SQL = PLAY_EVENTS_SQL + """
SELECT 'play-events' AS topic, CAST(user_id AS BLOB) AS key, value FROM events
UNION ALL
SELECT 'skip-events' AS topic, CAST(user_id AS BLOB) AS key, value FROM events WHERE skipped
"""

STREAM_ENRICH_PLAYS_SQL = ENRICH_PLAYS_SQL

RUN_WINDOW_AGGREGATES_SQL = PLAY_EVENTS_SQL + f"""
, closed AS (SELECT * FROM windowed WHERE window_end <= {_CLOSED})
SELECT 'artist' AS sink, window_start, count(DISTINCT (artist_id, artist_name)) AS rows, count(*) AS plays FROM closed GROUP BY window_start
UNION ALL
SELECT 'track', window_start, count(DISTINCT (track_id, track_name, artist_name)), count(*) FROM closed GROUP BY window_start
UNION ALL
SELECT 'device', window_start, count(DISTINCT (device, country)), count(*) FROM closed GROUP BY window_start
"""

# Messages that arrive in six-hour runs; events over two minutes later than their arrival count nowhere.
STREAM_CORRECTED_ARTIST_WINDOWS_SQL = ARTIST_WINDOW_STATS_SQL.replace("FROM windowed GROUP BY ALL", """
FROM windowed
WHERE event_time <= arrival_time + INTERVAL 2 MINUTE
  AND window_end <= (SELECT make_timestamp(epoch_us(max(event_time) - INTERVAL 2 MINUTE)) FROM events
                     WHERE event_time <= arrival_time + INTERVAL 2 MINUTE)
GROUP BY ALL""")

STREAM_LATE_ROWS_SIDE_OUTPUT_SQL = PLAY_EVENTS_SQL + f"""
, runs AS (SELECT epoch_us(arrival_time) // 21600000000 AS run, max(event_time) AS newest
           FROM (SELECT m.arrival_time, e.event_time FROM msg m LEFT JOIN events e ON m."partition" = e."partition" AND m."offset" = e."offset")
           GROUP BY ALL)
, marks AS (SELECT run, max(newest) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM runs)
SELECT "partition", "offset", {", ".join(f'"{n}"' for n in PLAY_FIELD_NAMES)}, event_time, window_start
FROM windowed JOIN marks ON epoch_us(arrival_time) // 21600000000 = run
WHERE window_end <= make_timestamp(epoch_us(seen - INTERVAL 2 MINUTE))
"""

FILL_LAYER_TABLES_SQL = PLAY_EVENTS_SQL + f"""
, closed AS (SELECT * FROM windowed WHERE window_end <= {_CLOSED})
SELECT 'raw' AS layer, 'play_events' AS table_name, count(*) AS rows, count(*) FILTER (WHERE is_event) AS plays,
       CAST(NULL AS TIMESTAMP) AS first_window, CAST(NULL AS TIMESTAMP) AS last_window FROM typed
UNION ALL
SELECT 'streaming', 'agg_artist_plays', count(DISTINCT (window_start, artist_id, artist_name)), count(*), min(window_start), max(window_start) FROM closed
UNION ALL
SELECT 'streaming', 'agg_track_plays', count(DISTINCT (window_start, track_id, track_name, artist_name)), count(*), min(window_start), max(window_start) FROM closed
UNION ALL
SELECT 'streaming', 'agg_device_stats', count(DISTINCT (window_start, device, country)), count(*), min(window_start), max(window_start) FROM closed
"""

STREAM_RECENTLY_PLAYED_SQL = PLAY_EVENTS_SQL + """
, latest AS (SELECT user_id, track_id, max(least(coalesce(event_time, arrival_time), arrival_time)) AS played_at
             FROM events WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY played_at DESC, track_id) AS INTEGER) AS position, track_id, played_at FROM latest)
WHERE position <= 50
"""
