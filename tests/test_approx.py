"""Sketch-based summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadence.operators.approx import top_tracks_per_day
from cadence.plans import analytics, windows


def test_listener_estimates_within_ten_percent(spark, small_tables):
    approx = analytics.approx_unique_listeners(spark, small_tables)
    exact = windows.artist_window_stats(spark, small_tables)
    keys = ["window_start", "artist_id", "artist_name"]
    joined = approx.join(exact.select(*keys, F.col("unique_listeners"), F.col("play_count").alias("exact_plays")),
                         keys, "full").collect()
    assert joined
    for r in joined:
        assert r["play_count"] == r["exact_plays"]
        assert abs(r["listeners_estimate"] - r["unique_listeners"]) <= 0.1 * r["unique_listeners"] + 0.5


def test_quantile_ranks_within_bounds(spark, small_tables):
    from cadence.plans.common import load_events

    q = analytics.approx_completion_quantiles(spark, small_tables).collect()
    rates = {}
    for r in load_events(spark, small_tables).filter(F.col("completion_rate").isNotNull()).select("track_id", "completion_rate").collect():
        rates.setdefault(r["track_id"], []).append(r["completion_rate"])
    for row in q:
        values = sorted(rates[row["track_id"]])
        n = len(values)
        assert row["plays"] == n
        for quant, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - quant * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters_per_day(spark, small_tables):
    from cadence.plans.common import load_events

    events = load_events(spark, small_tables).filter(F.col("event_time").isNotNull()).withColumn("day", F.to_date("event_time"))
    totals = {r["day"]: r["count"] for r in events.groupBy("day").count().collect()}
    exact = {(r["day"], r["track_id"]): r["count"] for r in events.filter(F.col("track_id").isNotNull()).groupBy("day", "track_id").count().collect()}
    got = {(r["day"], r["track_id"]): r["plays_estimate"] for r in analytics.approx_top_tracks_per_day(spark, small_tables).collect()}
    for key, n in exact.items():
        share = n / totals[key[0]]
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    for key, est in got.items():
        assert exact[key] <= est <= exact[key] + 0.001 * totals[key[0]]


def test_hourly_sketch_rollup_within_ten_percent_of_exact_hours(spark, small_tables):
    approx = analytics.hourly_listener_sketch_rollup(spark, small_tables)
    exact = windows.hourly_artist_rollup(spark, small_tables)
    keys = ["hour_start", "artist_id", "artist_name"]
    rows = approx.join(exact.select(*keys, "unique_listeners", F.col("play_count").alias("exact_plays")), keys, "full").collect()
    assert rows
    for r in rows:
        assert r["play_count"] == r["exact_plays"]
        assert abs(r["listeners_estimate"] - r["unique_listeners"]) <= 0.1 * r["unique_listeners"] + 0.5


def test_heavy_hitters_with_few_counters(spark):
    # Far more tracks than counters: the bounds hold, though most tracks are forgotten.
    tracks = [f"t{i}" for i in range(3000)] + ["hot"] * 300 + ["warm"] * 60 + [None] * 40
    rows = [(track, dt.datetime(2024, 1, 1 + i % 2)) for i in range(2) for track in tracks]
    events = spark.createDataFrame(rows, "track_id string, event_time timestamp").repartition(5)
    found = {(r["day"].day, r["track_id"]): r["plays_estimate"] for r in top_tracks_per_day(events, min_share=0.015, tracked_items=1024).collect()}
    assert {key for key in found if key[1] in ("hot", "warm")} == {(day, track) for day in (1, 2) for track in ("hot", "warm")}
    assert all(300 <= found[day, "hot"] <= 300 + 3.5 * 3400 / 1024 for day in (1, 2))
    assert len(found) == 4
