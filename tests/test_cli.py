"""The command line lists the jobs, writes a job's result to a new folder, and starts and resumes live jobs."""

from __future__ import annotations

import os
from types import SimpleNamespace

from cadence.__main__ import jobs, main
from cadence.streaming.sources import read_kafka_stream
from tests.messages import event, messages


def test_every_plan_job_is_listed():
    names = set(jobs())
    assert {"artist_window_stats", "user_sessions", "stream_artist_window_stats", "build_track_catalog"} <= names


def test_run_writes_a_new_folder(spark, small_tables, scratch_dir):
    out = os.path.join(scratch_dir, "skips")
    assert main(["run", "skip_analysis", "--tables", small_tables, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_landing_flushes_by_number_or_time():
    options = {}
    reader = SimpleNamespace(option=lambda key, value: options.update({key: value}) or reader, load=lambda: "stream")
    reader.format = lambda name: reader
    session = SimpleNamespace(readStream=reader, sparkContext=SimpleNamespace(defaultParallelism=4))
    assert read_kafka_stream(session, "broker:9092", flush_rows=500, flush_interval="10s") == "stream"
    assert (options["minOffsetsPerTrigger"], options["maxTriggerDelay"]) == ("500", "10s")


def test_live_jobs_go_on_where_they_ended(spark, scratch_dir):
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")

    def deliver(first: int, hour: int) -> None:
        plays = [event(event_id=str(first + i), timestamp=f"2024-01-01T{hour:02}:00:0{i}Z") for i in range(3)]
        messages(spark, plays, start_offset=first).write.mode("append").parquet(inbox)

    for first, hour in ((0, 1), (3, 5)):
        deliver(first, hour)
        for job in ("windows", "raw"):
            assert main(["stream", job, "--messages", inbox, "--out", out, "--once"]) == 0
        landed = spark.table("music_raw.play_events").select("offset").collect()
        assert sorted(row.offset for row in landed) == list(range(first + 3))
    # The later plays close the first window.
    assert spark.read.parquet(f"{out}/music_streaming/agg_artist_plays").where("play_count = 3").select("window_start").distinct().count() >= 1
