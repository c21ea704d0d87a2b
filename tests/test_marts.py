"""Staging plays, marts, track history and the field inventory on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cadence.operators import history as H
from cadence.operators import plays as P
from cadence.operators.raw import raw_field_inventory
from cadence.plans import marts
from cadence.session import use_utc
from cadence.sources.sinks import upsert_table
from tests.frames import spark_rows
from tests.messages import encode, event, messages

PLAYS_SCHEMA = "user_id string, track_id string, event_time timestamp, play_date date"
ENTRY_SCHEMA = ("path string, entry_no int, track_id string, track_name string, artist_id string, artist_name string, duration_ms int, "
                "popularity long, id string, name string, primary_artist_id string, primary_artist_name string, artist string")


def plays_of(spark, rows):
    """Plays from (user, track, seconds) with days counted from 2024-01-01."""
    use_utc(spark)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    timed = [(u, t, start + dt.timedelta(seconds=s) if s is not None else None) for u, t, s in rows]
    df = spark.createDataFrame(timed, "user_id string, track_id string, event_time timestamp")
    return df.withColumn("play_date", F.to_date("event_time"))


def test_topic_copies_win_and_unreadable_rows_are_quarantined(spark):
    use_utc(spark)
    # Made-up events and broken payloads for the test.
    topic = messages(spark, [event(event_id="a", device=" MOBILE ", country="fr"), event(event_id="a", device="car", country="FRA"), b"\xff{", event(event_id="")])
    stored = [(encode(event(event_id="a", device="tablet")).decode(), 5), (encode(event(event_id="b", source="late")).decode(), 9),
              (encode(event(event_id="b", source="early")).decode(), 5), ("[1]", 5), (encode(event(event_id=None)).decode(), 5), (encode(event(event_id=None)).decode(), 5)]
    landed = spark.createDataFrame([(text, dt.datetime(2023, 1, day)) for text, day in stored], "raw_data string, consumed_at timestamp_ntz")
    decoded = P.decoded_sources(topic, landed)
    plays = P.clean_plays(decoded)
    rows = sorted((r["event_id"] or "", r["device"], r["country"], r["source"]) for r in plays.collect())
    assert rows == [("", "mobile", "FR", "fixture")] * 3 + [("a", "mobile", "FR", "fixture"), ("b", "mobile", "FR", "early")]
    assert plays.columns == P.PLAY_COLUMNS
    refused = {(r["source_table"], r["raw"], r["raw_bytes"] and bytes(r["raw_bytes"])) for r in P.unreadable_rows(decoded).collect()}
    assert refused == {("play_messages", None, b"\xff{"), ("landed_events", "[1]", None)}


def test_transitions_match_a_walk_through_each_users_plays(spark):
    rng = random.Random(4)
    # One user plays all day and so spans many slices; gaps of exactly 30 minutes and equal times occur.
    rows = [("busy", rng.choice("ABCD"), 600 * rng.randint(0, 500)) for _ in range(400)]
    rows += [(f"u{rng.randint(0, 9)}", rng.choice("ABCD"), 900 * rng.randint(0, 60)) for _ in range(300)] + [(None, "A", 0), ("u1", None, 5), ("u1", "A", None)]
    expected = {}
    for user in {u for u, t, s in rows if u}:
        walk = sorted((s, t) for u, t, s in rows if u == user and t and s is not None)
        for (s1, t1), (s2, t2) in zip(walk, walk[1:]):
            if t1 != t2 and s2 - s1 <= 1800:
                expected[t1, t2] = expected.get((t1, t2), 0) + 1
    found = {(r[0], r[1]): r[2] for r in P.track_transitions(plays_of(spark, rows)).collect()}
    assert found == expected
    example = plays_of(spark, [("u", t, i) for i, t in enumerate("AABA")])
    assert {tuple(r) for r in P.next_track_suggestions(example).collect()} == {("A", 1, "B", 1, 1.0), ("B", 1, "A", 1, 1.0)}


def test_chart_ranks_ties_moves_and_peaks(spark):
    day = 86_400
    rows = [("u1", t, 0) for t in "AAABBCCD"] + [("u2", "A", 1)] + [("u1", t, day) for t in "BBBAC"] + [("u1", "D", 2 * day), ("u1", "A", 3 * day)]
    found = {(r["play_date"].day, r["track_id"]): tuple(r)[2:] for r in P.daily_track_charts(plays_of(spark, rows)).collect()}
    assert found[1, "A"] == (4, 2, 1, None, None, 1)
    assert [found[1, t][2] for t in "BCD"] == [2, 2, 4]
    assert found[2, "B"] == (3, 1, 1, 2, 1, 1) and found[2, "C"] == (1, 1, 2, 2, 0, 2)
    assert found[3, "D"][3:] == (None, None, 1) and found[4, "A"][3:] == (None, None, 1)


def test_no_window_holds_all_tracks_of_a_day(spark):
    plan = P.daily_track_charts(plays_of(spark, [("u", "A", 0)]))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # The only window over days sorts the counts of plays that occur, each with its number of tracks.
    assert len([line for line in windows if "[play_date" in line.split("windowspecdefinition(")[1].split(",")[0] or "play_date" in line.split("windowspecdefinition(")[1].split(",")[0]]) == 1
    assert "Aggregate [play_date" in plan and "count(1) AS tracks" in plan


def test_retention_counts_listeners_once_a_day(spark):
    day = 86_400
    rows = [("a", "x", 0), ("a", "x", 5), ("a", "x", 2 * day), ("b", "x", 0), ("c", "x", day), (None, "x", 0), ("b", "x", None)]
    found = {(r["first_date"].day, r["days_later"], r["cohort"], r["returned"], r["retention"]) for r in P.listener_retention(plays_of(spark, rows)).collect()}
    assert found == {(1, 0, 2, 2, 1.0), (1, 2, 2, 1, 0.5), (2, 0, 1, 1, 1.0)}


def test_peaks_and_means_of_an_hour(spark):
    # The example of one listener across a full hour, then overlapping plays of two listeners and one without length.
    rows = [("a", 1_200_000, 50 * 60)] + [("b", 600_000, 4 * 3600), ("b", 600_000, 4 * 3600 + 300), ("c", 60_000, 4 * 3600 + 600), ("c", 0, 5), (None, 5, 5)]
    timed = plays_of(spark, [(u, "t", s) for u, _, s in rows]).join(
        spark.createDataFrame([(u, s, ms) for u, ms, s in rows], "u string, s long, played_ms int"),
        F.expr("user_id <=> u AND unix_seconds(event_time) = s + 1704067200"))
    found = {(r["hour_start"].hour, r["peak"], r["peak_at"].minute, round(r["average"] * 60, 9)) for r in P.peak_listeners(timed).collect()}
    assert found == {(0, 1, 50, 10.0), (1, 1, 0, 10.0), (4, 2, 10, 16.0)}


def test_a_refresh_publishes_all_tables_or_none(spark, small_tables, scratch_dir, monkeypatch):
    report = marts.refresh(spark, small_tables, scratch_dir).collect()
    assert {r["model"] for r in report} == set(marts.MODELS) and all(r["published"] and r["failures"] == 0 for r in report)
    before = {model: spark_rows(marts.published_table(spark, scratch_dir, model)) for model in marts.MODELS}
    assert [len(before[r["model"]]) for r in report] == [r["rows"] for r in report]
    good = P.listener_retention
    monkeypatch.setattr(P, "listener_retention", lambda plays: good(plays).unionByName(good(plays)))
    failed = marts.refresh(spark, small_tables, scratch_dir).collect()
    assert not any(r["published"] for r in failed) and {r["model"] for r in failed if r["failures"]} == {"listener_retention"}
    monkeypatch.undo()
    assert before["listener_retention"] == spark_rows(marts.published_table(spark, scratch_dir, "listener_retention"))
    assert {m: spark_rows(marts.published_table(spark, scratch_dir, m)) for m in marts.MODELS} == before


def snapshot(date, tracks, directory="tracks"):
    return [(f"{directory}/{date}/tracks.json", i, t, name, "a", "Artist", 1000, 1, None, None, None, None, None) for i, (t, name) in enumerate(tracks)]


def test_history_grows_by_snapshots_as_it_is_built_at_once(spark, scratch_dir):
    use_utc(spark)
    days = [
        snapshot("2024-01-01", [("t1", "One"), ("t2", "Two"), ("t1", "Later copy")]),
        snapshot("2024-01-03", [("t1", "One"), ("t3", None)]),
        snapshot("2024-01-04", [("t1", "Uno"), ("t2", "Two"), ("t3", None), (None, "No id")]),
        snapshot("2024-01-09", [("t1", "One"), ("t2", "Two")]),
    ]
    others = snapshot("2024-01-05", [("t9", "x")], "data/tracks") + snapshot("latest", [("t9", "x")])
    whole = H.track_history(spark.createDataFrame(sum(days, others), ENTRY_SCHEMA))
    versions = {(r["track_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["track_name"]) for r in whole.collect()}
    assert versions == {("t1", 1, 4, "One"), ("t1", 4, 9, "Uno"), ("t1", 9, None, "One"), ("t2", 1, 3, "Two"), ("t2", 4, None, "Two"), ("t3", 3, 9, "Unknown Track")}
    path = f"{scratch_dir}/history"
    upsert_table(spark, H.track_history(spark.createDataFrame(days[0], ENTRY_SCHEMA)), path, marts.VERSION_KEYS, "valid_from")
    for day in days[1:]:
        grown = marts.add_snapshot(spark, path, spark.createDataFrame(day, ENTRY_SCHEMA))
    assert spark_rows(grown) == spark_rows(whole)
    assert spark_rows(marts.add_snapshot(spark, path, spark.createDataFrame(days[-1], ENTRY_SCHEMA))) == spark_rows(whole)


def test_field_inventory_counts_the_last_of_repeated_names(spark):
    use_utc(spark)
    # Made-up documents for the test.
    texts = ['{"a": 1}', '{"a": "1", " A ": null}', '{"a": 1, "a": {"b": [1]}, "user_id": [2]}', "[1]", "junk", "{}"]
    landed = spark.createDataFrame([(t, dt.datetime(2024, 1, 1 + i)) for i, t in enumerate(texts)], "raw_data string, consumed_at timestamp_ntz")
    found = {tuple(r)[:5] for r in raw_field_inventory(landed).collect()}
    assert found == {("a", "number", False, 1, 0.25), ("a", "string", False, 1, 0.25), (" A ", "null", False, 1, 0.25),
                     ("a", "object", False, 1, 0.25), ("user_id", "array", True, 1, 0.25)}
