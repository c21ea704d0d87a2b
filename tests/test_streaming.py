"""Streams against batch: a late-data trace fed one file per micro-batch, restart, and the sf0.001 topic."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from cadence.operators.events import play_events
from cadence.operators.windows import artist_window_stats, device_country_window_stats, track_window_stats
from cadence.plans import streams
from cadence.sources.sinks import read_micro_batches
from cadence.sources.tables import read_messages
from cadence.streaming import jobs as J
from cadence.streaming.sources import read_message_file_stream
from tests.frames import spark_rows
from tests.messages import event, messages

TRACE = [
    [("1", "u1", "00:00:10"), ("2", "u1", "00:04:59.999999"), ("2", "u1", "00:04:59.999999"), ("3", "u2", "00:05:00")],
    [("4", "u3", "00:08:00")],
    [("5", "u4", "00:03:00")],
    [("6", "u5", "00:02:00"), ("7", "u6", "00:05:30")],
    [("8", "u1", "00:13:00")],
]


def _write_batches(spark, folder, batches):
    for rows in batches:
        docs = [event(event_id=i, user_id=u, timestamp=f"2024-01-01T{t}Z") for i, u, t in rows]
        messages(spark, docs).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def _run(spark, source, table, checkpoint, kind="artist", dedupe=False):
    events = play_events(read_message_file_stream(spark, source, max_files_per_trigger=1))
    if dedupe:
        events = J.stream_dedupe(events, events.columns)
    stats = J.stream_window_stats(events, kind)
    J.await_all([J.start_table_stream(stats, "trace", table, checkpoint)])
    return read_micro_batches(spark, table)


def test_late_data_trace(spark, scratch_dir):
    source = f"{scratch_dir}/source"
    _write_batches(spark, source, TRACE)
    out = _run(spark, source, f"{scratch_dir}/table", f"{scratch_dir}/cp").collect()
    got = {r["window_start"].strftime("%H:%M"): (r["play_count"], r["unique_listeners"]) for r in out}
    assert got == {"00:00": (4, 2), "00:05": (3, 3)}
    assert all(r["loaded_at"] is not None for r in out)


def test_restart_drops_rows_for_windows_the_first_run_closed(spark, scratch_dir):
    # Stopping a bounded run ends with a batch that advances the watermark to
    # the first part's max event time minus 2 minutes (00:06); after the
    # restart, rows for windows ending by then are late, and no window is
    # written twice.
    two = f"{scratch_dir}/two"
    _write_batches(spark, two, TRACE[:2])
    _run(spark, two, f"{scratch_dir}/t2", f"{scratch_dir}/c2")
    _write_batches(spark, two, TRACE[2:])
    resumed = _run(spark, two, f"{scratch_dir}/t2", f"{scratch_dir}/c2").collect()
    got = [(r["window_start"].strftime("%H:%M"), r["play_count"], r["unique_listeners"]) for r in resumed]
    assert sorted(got) == [("00:00", 3, 1), ("00:05", 3, 3)]


@pytest.mark.parametrize("table,batch_job", [("artist", artist_window_stats), ("track", track_window_stats),
                                             ("device", device_country_window_stats)])
def test_stream_equals_batch_on_closed_windows(spark, small_tables, scratch_dir, table, batch_job):
    src = read_message_file_stream(spark, small_tables, "play_messages.parquet")
    stats = J.stream_window_stats(play_events(src), table)
    J.await_all([J.start_table_stream(stats, table, f"{scratch_dir}/t", f"{scratch_dir}/c")])
    stream = read_micro_batches(spark, f"{scratch_dir}/t")
    events = play_events(read_messages(spark, small_tables))
    closed = events.select((F.max("event_time") - F.expr("INTERVAL 2 MINUTES")).cast("timestamp_ntz")).first()[0]
    batch = batch_job(events).filter(F.col("window_end") <= F.lit(closed))
    cols = batch.columns
    assert spark_rows(stream.select(*cols)) == spark_rows(batch)


def test_stream_dedupe_keeps_one_per_id_and_all_idless(spark, scratch_dir):
    source = f"{scratch_dir}/src"
    docs = [event(event_id="a"), event(event_id="a"), event(event_id=None), event(event_id=None), event(event_id="")]
    messages(spark, docs).write.parquet(source)
    events = play_events(read_message_file_stream(spark, source))
    unique = J.stream_dedupe(events, ["event_id", "user_id", "event_time"])
    J.await_all([J.start_file_stream(unique, "dedupe", f"{scratch_dir}/out", f"{scratch_dir}/cp")])
    ids = sorted((r["event_id"] or "-") for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert ids == ["-", "-", "-", "a"]


def test_window_stream_runs_on_rocksdb_state(spark, scratch_dir):
    from cadence.session import SCALE_SETTINGS

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, SCALE_SETTINGS[key])
    try:
        source = f"{scratch_dir}/source"
        _write_batches(spark, source, TRACE)
        out = _run(spark, source, f"{scratch_dir}/table", f"{scratch_dir}/cp").collect()
        got = {r["window_start"].strftime("%H:%M"): (r["play_count"], r["unique_listeners"]) for r in out}
        assert got == {"00:00": (4, 2), "00:05": (3, 3)}
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def test_progress_and_drop_reports_account_for_every_message(spark, small_tables):
    from cadence.plans import streams

    total = read_messages(spark, small_tables).count()
    progress = streams.stream_progress_metrics(spark, small_tables, chunks=3).collect()
    per_query = {}
    for r in progress:
        per_query[r["query"]] = max(per_query.get(r["query"], 0), r["total_input_rows"])
    assert len(per_query) == 3 and set(per_query.values()) == {total}
    drops = streams.watermark_drops(spark, small_tables, chunks=3).collect()
    assert max(r["total_input_rows"] for r in drops) == total
    assert all(r["dropped_by_watermark"] >= 0 for r in drops)


def test_pipeline_gives_the_same_tables_with_or_without_decoding_once(spark, small_tables, scratch_dir):
    from cadence.sources.sinks import read_micro_batches
    from cadence.streaming.pipeline import WINDOW_TABLE_NAMES, run_window_pipeline

    def source():
        return read_message_file_stream(spark, small_tables, "play_messages.parquet")

    run_window_pipeline(spark, source, f"{scratch_dir}/once", trigger=J.BOUNDED, state_partitions=4)
    run_window_pipeline(spark, source, f"{scratch_dir}/direct", trigger=J.BOUNDED, state_partitions=4, decode_once=False)
    for table in WINDOW_TABLE_NAMES.values():
        a = read_micro_batches(spark, f"{scratch_dir}/once/{table}").drop("loaded_at", "query_id", "batch_id", "attempt")
        b = read_micro_batches(spark, f"{scratch_dir}/direct/{table}").drop("loaded_at", "query_id", "batch_id", "attempt")
        assert spark_rows(a) == spark_rows(b), table
        assert a.count() > 0


def rate_stream(spark, scratch_dir, name, fail=False):
    """A live query on Spark's own test source, which fails on its first row if asked to."""
    rows = spark.readStream.format("rate").load()
    checked = rows.select(F.raise_error(F.lit("made to fail")).cast("string").alias("x")) if fail else rows
    return checked.writeStream.queryName(name).format("noop").option("checkpointLocation", f"{scratch_dir}/{name}").start()


def test_a_failure_stops_the_other_queries_and_leaves_no_trace(spark, scratch_dir):
    good, bad = rate_stream(spark, scratch_dir, "good"), rate_stream(spark, scratch_dir, "bad", fail=True)
    with pytest.raises(RuntimeError, match="bad failed"):
        J.await_all([good, bad])
    assert not good.isActive
    later = rate_stream(spark, scratch_dir, "later")
    later.stop()
    J.await_all([later])


def test_stopping_one_live_query_stops_all(spark, scratch_dir):
    first, second = rate_stream(spark, scratch_dir, "first"), rate_stream(spark, scratch_dir, "second")
    first.stop()
    J.await_all([first, second], live=True)
    assert not second.isActive


def test_progress_totals_outlast_the_reports_a_query_keeps(spark, scratch_dir):
    for i in range(8):
        spark.range(i + 1).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/rows")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        progress = J.ProgressLog(spark)
        rows = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/rows")
        query = rows.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/cp").trigger(availableNow=True).start()
        J.await_all([query])
        assert J.progress_table(spark, [query], progress).agg({"total_input_rows": "max"}).first()[0] == 36
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


@pytest.mark.parametrize("job", ["stream_dedupe_events", "stream_enrich_plays", "stream_land_raw", "stream_quality_monitor", "stream_user_sessions"])
def test_topic_stored_as_a_folder_of_files(spark, small_tables, scratch_dir, job):
    spark.read.parquet(f"{small_tables}/play_messages.parquet").repartition(3).write.parquet(f"{scratch_dir}/play_messages.parquet")
    spark.read.parquet(f"{small_tables}/catalog_entries.parquet").write.parquet(f"{scratch_dir}/catalog_entries.parquet")
    in_folder, in_file = getattr(streams, job)(spark, scratch_dir), getattr(streams, job)(spark, small_tables)
    assert in_folder.count() == in_file.count() > 0
