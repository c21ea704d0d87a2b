"""Windows that late events correct, the record of late events, and the layer tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cadence.operators.events import play_events
from cadence.operators.windows import artist_window_stats
from cadence.plans import streams
from cadence.plans.common import load_events
from cadence.schema import ARTIST_STATS_COLUMNS
from cadence.session import use_utc
from cadence.sources.sinks import read_micro_batches
from cadence.sources.tables import read_messages
from cadence.streaming import corrections, recent
from cadence.streaming import jobs as J
from cadence.streaming.pipeline import fill_layers
from cadence.streaming.sources import deliver_in_runs, read_message_file_stream
from tests.frames import diff, spark_rows
from tests.messages import event, messages


def windows_after(spark, root, batches):
    """The corrected windows after the given lists of event times, one batch each, with arrival one second apart."""
    use_utc(spark)
    write = corrections.correct_windows(root, "q")
    for batch_id, times in enumerate(batches):
        docs = [event(event_id=t, user_id=t[-2:], timestamp=f"2024-01-01T{t}Z") for t in times]
        batch = play_events(messages(spark, docs)).withColumn("arrival_time", F.lit(dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)))
        write(batch, batch_id)
        if batch_id % 2:
            write(batch, batch_id)
    table = corrections.read_corrected_windows(spark, root)
    return {(str(r["window_start"])[11:16], r["play_count"], r["unique_listeners"]) for r in table.collect()}


def test_late_events_correct_written_windows(spark, scratch_dir):
    times = ["10:01:00", "10:02:00", "10:06:00", "10:12:01", "10:03:00", "10:01:00", "13:00:00"]
    first = windows_after(spark, f"{scratch_dir}/a", [times[:4]])
    assert first == {("10:00", 2, 1), ("10:05", 1, 1)}
    # The event from 13:00 arrives at noon, so its clock is wrong and it closes no window.
    whole = windows_after(spark, f"{scratch_dir}/b", [times])
    assert whole == {("10:00", 4, 1), ("10:05", 1, 1)}
    assert windows_after(spark, f"{scratch_dir}/c", [[t] for t in times]) == whole
    assert windows_after(spark, f"{scratch_dir}/d", [times[:3], times[3:5], times[5:]]) == whole
    assert read_micro_batches(spark, f"{scratch_dir}/c/set_aside").count() == 1


def test_a_late_event_rewrites_only_its_artist(spark, scratch_dir):
    use_utc(spark)
    write = corrections.correct_windows(scratch_dir, "q")
    first = [event(artist_id=a, user_id="u1", timestamp="2024-01-01T10:01:00Z") for a in ("a1", "a2", None)]
    closing = event(artist_id="a1", timestamp="2024-01-01T10:12:01Z")
    late = [event(artist_id=a, user_id="u2", timestamp="2024-01-01T10:02:00Z") for a in ("a2", None)]
    for batch_id, docs in enumerate([[*first, closing], late]):
        write(play_events(messages(spark, docs)).withColumn("arrival_time", F.lit(dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc))), batch_id)
    rewritten = read_micro_batches(spark, f"{scratch_dir}/artist_windows").where("batch_id = 1")
    assert {(r["artist_id"], r["play_count"], r["unique_listeners"]) for r in rewritten.collect()} == {("a2", 2, 2), (None, 2, 2)}
    table = corrections.read_corrected_windows(spark, scratch_dir)
    assert {(r["artist_id"], r["play_count"]) for r in table.collect()} == {("a1", 1), ("a2", 2), (None, 2)}


def test_stream_and_late_events_add_up_to_all(spark, small_tables, scratch_dir):
    late = streams.late_rows_beside_windows(spark, small_tables, f"{scratch_dir}/run")
    keys = ["window_start", "artist_id", "artist_name"]
    streamed = read_micro_batches(spark, f"{scratch_dir}/run/artist_windows").select(*keys, "play_count")
    total = streamed.unionByName(late.select(*keys, F.lit(1).cast("long").alias("play_count"))).groupBy(*keys).agg(F.sum("play_count").alias("play_count"))
    closed = F.col("window_end") <= F.lit(load_events(spark, small_tables).agg(F.max("event_time") - F.expr("INTERVAL 2 MINUTES")).first()[0])
    whole = artist_window_stats(load_events(spark, small_tables)).where(closed).select(*keys, "play_count")
    assert late.count() > 0
    got, want = spark_rows(total), spark_rows(whole)
    assert got == want, diff(got, want)


def test_corrected_windows_do_not_depend_on_the_runs(spark, small_tables, scratch_dir):
    use_utc(spark)
    tables = []
    for hours in (5, 24):
        root = f"{scratch_dir}/{hours}"
        for _ in deliver_in_runs(read_messages(spark, small_tables), f"{root}/topic", hours):
            events = play_events(read_message_file_stream(spark, f"{root}/topic"))
            J.await_all([J.start_batch_stream(events, "w", corrections.correct_windows(root, "w"), f"{root}/checkpoint", state_partitions=2)])
        tables.append(spark_rows(corrections.read_corrected_windows(spark, root).select(*ARTIST_STATS_COLUMNS)))
    assert tables[0] == tables[1] and tables[0]


def test_recent_tracks_do_not_depend_on_the_order_of_arrival(spark, scratch_dir):
    use_utc(spark)
    rng = random.Random(8)
    plays = [event(user_id=f"u{rng.randint(0, 3)}", track_id=f"t{rng.randint(0, 30)}", timestamp=f"2024-01-01T00:{rng.randint(0, 59):02}:00Z") for _ in range(300)]
    latest = {}
    for play in plays:
        latest[play["user_id"], play["track_id"]] = max(latest.get((play["user_id"], play["track_id"]), ""), play["timestamp"])
    expected = set()
    for user in {user for user, _ in latest}:
        tracks = sorted((track for u, track in latest if u == user))
        tracks.sort(key=lambda track: latest[user, track], reverse=True)
        expected |= {(user, position, track) for position, track in enumerate(tracks[:5], 1)}
    for name, order in (("a", plays), ("b", plays[::-1])):
        write = recent.keep_recent_tracks(f"{scratch_dir}/{name}", "q", k=5)
        for batch_id in range(3):
            batch = play_events(messages(spark, order[batch_id * 100:batch_id * 100 + 100])).withColumn("arrival_time", F.lit(dt.datetime(2024, 1, 2)))
            write(batch, batch_id)
            if batch_id == 1:
                write(batch, batch_id)
        assert {(r["user_id"], r["position"], r["track_id"]) for r in recent.recent_tracks(spark, f"{scratch_dir}/{name}").collect()} == expected


def test_filling_the_layers_again_changes_nothing(spark, small_tables, scratch_dir):
    def fill():
        tables = fill_layers(spark, lambda: read_message_file_stream(spark, small_tables, "play_messages.parquet"), scratch_dir, "t2", J.BOUNDED, 2)
        return spark_rows(streams.layer_totals(spark, tables)), spark_rows(spark.table(tables["agg_artist_plays"]))

    assert fill() == fill()


def test_a_run_is_spread_over_several_files(spark, scratch_dir):
    values = spark.range(0, 200_000, 1, 4).selectExpr("timestamp_seconds(id div 50000 * 21600) AS timestamp", "sha2(string(id), 512) AS value")
    for i, _ in enumerate(deliver_in_runs(values, f"{scratch_dir}/topic"), 1):
        assert len(spark.read.parquet(f"{scratch_dir}/topic").inputFiles()) >= 2 * i
