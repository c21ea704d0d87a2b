"""Window statistics, sessions, lateness and rankings on hand-built rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cadence.operators import analytics as A
from cadence.operators import quality as Q
from cadence.operators import windows as W
from cadence.operators.events import play_events
from tests.messages import event, messages


def _iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def test_window_bounds_nulls_and_name_variants(spark):
    rows = [
        event(event_id="1", timestamp="2024-01-01T00:04:59.999999Z", user_id="u1", skipped=None),
        event(event_id="2", timestamp="2024-01-01T00:05:00Z", user_id=None, skipped=True),
        event(event_id="3", timestamp="2024-01-01T00:05:01Z", artist_name="Ete Noir", completion_rate=None),
        event(event_id="4", timestamp="2024-01-01T00:05:02Z", artist_name="Été Noir", completion_rate=0.0125),
    ]
    stats = W.artist_window_stats(play_events(messages(spark, rows))).collect()
    by_key = {(r["window_start"].minute, r["artist_name"]): r for r in stats}
    assert set(by_key) == {(0, "North Pier"), (5, "North Pier"), (5, "Ete Noir"), (5, "Été Noir")}
    first = by_key[(0, "North Pier")]
    assert (first["play_count"], first["unique_listeners"], first["skip_count"], first["skip_rate"]) == (1, 1, 0, 0.0)
    second = by_key[(5, "North Pier")]
    assert (second["play_count"], second["unique_listeners"], second["skip_count"]) == (1, 0, 1)
    assert by_key[(5, "Ete Noir")]["avg_completion_rate"] is None
    assert by_key[(5, "Été Noir")]["avg_completion_rate"] == 0.013


def test_mean_rounds_half_up_on_exact_ties(spark):
    rows = [event(event_id=str(i), completion_rate=r) for i, r in enumerate([0.001, 0.002])]
    stats = W.artist_window_stats(play_events(messages(spark, rows))).collect()
    assert stats[0]["avg_completion_rate"] == 0.002
    stats = W.track_skip_rate(play_events(messages(spark, [event(skipped=True), event(), event()]))).collect()
    assert stats[0]["skip_rate"] == 0.333


def _brute_sessions(plays, gap_s):
    out = []
    by_user = {}
    for u, t, skipped, played in plays:
        by_user.setdefault(u, []).append((t, skipped, played))
    for u, items in by_user.items():
        items.sort(key=lambda x: x[0])
        cur = None
        for t, skipped, played in items:
            if cur is None or (t - cur["last"]).total_seconds() > gap_s:
                if cur:
                    out.append(cur)
                cur = {"user": u, "start": t, "last": t, "plays": 0, "skips": 0, "listened": 0}
            cur["last"] = t
            cur["plays"] += 1
            cur["skips"] += 1 if skipped else 0
            cur["listened"] += played or 0
        out.append(cur)
    return sorted((s["user"], s["start"], s["last"] + dt.timedelta(seconds=gap_s), s["plays"], s["skips"], s["listened"])
                  for s in out)


def test_sessions_example_and_brute_force(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    example = [event(event_id=str(i), user_id="u", timestamp=_iso(t0 + dt.timedelta(seconds=s)))
               for i, s in enumerate([0, 1800, 3601])]
    got = A.user_sessions(play_events(messages(spark, example))).orderBy("session_start").collect()
    assert [r["plays"] for r in got] == [2, 1]

    rnd = random.Random(7)
    plays, rows = [], []
    for i in range(600):
        u = rnd.choice(["u1", "u2", "u3", None])
        # Bursts and quiet hours, so sessions span bucket borders and whole buckets.
        base = rnd.choice([0, 3600, 3 * 3600, 9 * 3600])
        t = t0 + dt.timedelta(seconds=base + rnd.randint(0, 5 * 3600 if base == 0 else 1800))
        skipped = rnd.choice([True, False, None])
        played = rnd.choice([1000, 2000, None])
        rows.append(event(event_id=str(i), user_id=u, timestamp=_iso(t), skipped=skipped, played_ms=played))
        if u is not None:
            plays.append((u, t.replace(tzinfo=None), skipped, played))
    events = play_events(messages(spark, rows))
    for gap in (600, 900, 3600):
        got = A.user_sessions(events, gap_seconds=gap).select(
            "user_id", F.col("session_start").cast("timestamp_ntz"), F.col("session_end").cast("timestamp_ntz"),
            "plays", "skips", "listened_ms").collect()
        assert sorted(tuple(r) for r in got) == _brute_sessions(plays, gap), gap


def test_arrival_watermark_matches_brute_force(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rnd = random.Random(3)
    times = [t0 + dt.timedelta(seconds=i * 20 + rnd.choice([0, 0, 0, -400, -900, 60])) for i in range(300)]
    rows = [event(event_id=str(i), timestamp=_iso(t) if i % 17 else "x") for i, t in enumerate(times)]
    msgs = messages(spark, rows + rows[:5])
    flagged = Q.with_arrival_watermark(play_events(msgs), slices=5).collect()
    assert len(flagged) == len(rows) + 5
    seen_max = None
    expect = {}
    for i, t in enumerate(times):
        et = t if i % 17 else None
        late = False
        if et is not None and seen_max is not None:
            end = t0 + dt.timedelta(seconds=((et - t0).total_seconds() // 300 + 1) * 300)
            late = end <= seen_max - dt.timedelta(minutes=2)
        expect[i] = late
        if et is not None:
            seen_max = et if seen_max is None else max(seen_max, et)
    got = {r["offset"]: r["late"] for r in flagged if r["offset"] < len(rows)}
    assert got == expect


def test_top_tracks_ties_and_limit(spark):
    rows = []
    for i, (track, n) in enumerate([("b", 3), ("a", 3), ("c", 1), (None, 3)]):
        rows += [event(event_id=f"{i}-{j}", track_id=track) for j in range(n)]
    top = A.top_tracks_per_window(play_events(messages(spark, rows)), k=3).orderBy("rank").collect()
    assert [(r["rank"], r["track_id"]) for r in top] == [(1, "a"), (2, "b"), (3, None)]


def test_quality_rules_on_odd_rows(spark):
    rows = [event(), event(event_id=None, device="Mobile", country="usa", completion_rate=1.5),
            event(timestamp="2024-01-01T00:00:07"), event(skipped=True, played_ms=190000, duration_ms=200000),
            b"junk"]
    from cadence.operators.events import decode_messages
    report = {r["rule"]: (r["checked"], r["violations"]) for r in Q.check_event_quality(decode_messages(messages(spark, rows))).collect()}
    assert report["unparseable"] == (5, 1)
    assert report["missing_id"] == (4, 1)
    assert report["repeated_id"] == (3, 2)
    assert report["unknown_device"] == (4, 1)
    assert report["bad_country"] == (4, 1)
    assert report["bad_time"] == (4, 1)
    assert report["rate_out_of_range"] == (4, 1)
    assert report["skip_mismatch"] == (4, 1)
    breaches = Q.enforce_quality(Q.check_event_quality(decode_messages(messages(spark, rows))), {"bad_time": 0.1})
    assert len(breaches) == 1


@pytest.mark.parametrize("rates, mean", [
    ([1e16], 1e16), ([1e20], 1e20), ([1e25, 0.5], 5e24), ([0.0004999999], 0.0), ([0.0005], 0.001), ([0.001, 0.002], 0.002),
    ([-0.001, -0.002], -0.002), ([0.333, None], 0.333), ([None], None), ([999999.9996], 1e6),
])
def test_mean_completion_of_any_rate(spark, rates, mean):
    rows = [event(event_id=str(i), completion_rate=rate) for i, rate in enumerate(rates)]
    assert W.artist_window_stats(play_events(messages(spark, rows))).first()["avg_completion_rate"] == mean
