"""Physical plans: no Python in the hot path, pruned scans, pushed filters, one decode per table."""

from __future__ import annotations

import re

import pytest

from cadence.plans import analytics, catalog, events, raw, windows

BATCH_JOBS = [
    (windows, "artist_window_stats", 1), (windows, "track_window_stats", 1), (windows, "hourly_artist_rollup", 1),
    (events, "dedupe_events", 1), (events, "decode_events_strict", 1), (analytics, "top_tracks_per_window", 1),
    (analytics, "user_sessions", 1), (analytics, "check_event_quality", 1), (analytics, "approx_top_tracks_per_day", 1),
    (analytics, "duplicate_delivery_report", 1), (catalog, "enrich_plays", 1), (catalog, "unmatched_track_plays", 1),
    (raw, "replay_from_raw", 1), (raw, "raw_landing_reconciliation", 2),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job,tables", BATCH_JOBS)
def test_no_python_and_one_decode_per_table(spark, small_tables, module, job, tables):
    plan = _plan(getattr(module, job)(spark, small_tables))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    assert not re.search(r"BroadcastNestedLoopJoin|CartesianProduct", plan)
    assert len(re.findall(r"Generate explode\(array\(from_json", plan)) <= tables


def test_flagship_reads_only_the_value_column(spark, small_tables):
    plan = _plan(windows.artist_window_stats(spark, small_tables))
    assert "ReadSchema: struct<value:binary>" in plan


def test_arrival_cutoff_reaches_the_scan(spark, small_tables):
    plan = _plan(raw.raw_landing_reconciliation(spark, small_tables))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(timestamp", plan)


def test_current_snapshot_choice_reaches_the_scan(spark, small_tables):
    plan = _plan(catalog.latest_catalog_snapshot(spark, small_tables))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(path,ScalarSubquery", plan)


def test_enrichment_broadcasts_the_checked_catalog(spark, small_tables):
    assert "BroadcastHashJoin" in _plan(catalog.enrich_plays(spark, small_tables))


def test_sessions_sum_up_plays_before_any_window(spark, small_tables):
    plan = _plan(analytics.user_sessions(spark, small_tables))
    assert "HashAggregate" in plan[plan.rindex("Window ["):]
    assert "Join" not in plan


def test_rankings_limit_before_the_shuffle(spark, small_tables):
    assert "WindowGroupLimit" in _plan(analytics.top_tracks_per_window(spark, small_tables))
    assert "TakeOrderedAndProject" in _plan(analytics.latest_artist_windows(spark, small_tables))


def test_window_stream_keeps_two_levels_of_state_and_no_python(spark, small_tables):
    import contextlib
    import io

    from cadence.operators.events import play_events
    from cadence.streaming import jobs as J
    from cadence.streaming.sources import read_message_file_stream

    stream = read_message_file_stream(spark, small_tables, "play_messages.parquet")
    stats = J.stream_window_stats(play_events(stream), "artist")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        stats.explain()
    plan = out.getvalue()
    assert len(re.findall("StateStoreSave", plan)) == 2
    assert len(re.findall(r"Generate explode\(array\(from_json", plan)) == 1
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
