"""Decoding, event times, rates, encoding and ids on hand-built messages, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cadence.operators import events as E
from cadence.operators.raw import raw_documents, raw_event_count
from cadence.schema import STORED_FIELD_NAMES
from cadence.session import use_utc
from tests.messages import event, messages


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_mistyped_fields_are_null_and_others_kept(spark):
    rows = [
        event(duration_ms="7"),
        event(duration_ms=3000000000),
        event(skipped="true"),
        event(completion_rate="0.5"),
        event(app_version="1.2.3", skip_reason="bored"),
    ]
    out = _by_offset(E.parse_events(messages(spark, rows)))
    assert out[0]["duration_ms"] is None and out[0]["played_ms"] == 180000
    assert out[1]["duration_ms"] is None and out[1]["event_id"] == "e1"
    assert out[2]["skipped"] is None and out[2]["device"] == "mobile"
    assert out[3]["completion_rate"] is None
    assert out[4]["track_name"] == "Été" and out[4]["source"] == "fixture"


def test_values_that_are_not_objects_give_all_null_and_no_event(spark):
    # Made-up broken payloads for the test.
    bad = [b"", b"null", b"[1, 2]", b'"text"', b'{"event_id": "e9", "user', b"\xff\xfe{}", None]
    msgs = messages(spark, bad + [event()])
    parsed = _by_offset(E.parse_events(msgs))
    for i in range(len(bad)):
        assert all(parsed[i][c] is None for c in STORED_FIELD_NAMES), i
    events = E.play_events(msgs)
    assert [r["offset"] for r in events.collect()] == [len(bad)]


def test_only_whole_texts_count_as_json(spark):
    # Made-up payloads: text after the object, several objects, repeated keys, braces in strings, line breaks at the end.
    events = [b'{"event_id": "a", "event_id": "a"}', b'{"track_name": "}"}', b'{"event_id": "a", "more": {"b": [1]}}\n', b' {"event_id": "a"} \r\n']
    others = [b'{"event_id": "a"} junk', b'{"event_id": "a"}{"event_id": "b"}', b'{"event_id": "a"},{"event_id": "b"}', b'{"event_id": "a"}]', b'{"event_id": "a"} }',
              b'{"event_id": "a"},"\\u0001"]']
    use_utc(spark)
    msgs = messages(spark, events + others)
    assert {r["offset"] for r in E.play_events(msgs).collect()} == set(range(len(events)))
    documents = {r["offset"]: r["found"] for r in raw_documents(msgs).selectExpr("offset", "raw_json is not null as found").collect()}
    assert documents == {i: i < len(events) for i in range(len(events + others))}
    landed = msgs.selectExpr("cast(value as string) as raw_data", "cast(timestamp as timestamp_ntz) as consumed_at")
    assert raw_event_count(landed).first()["documents"] == len(events)


def test_empty_object_is_an_event(spark):
    events = E.play_events(messages(spark, [b"{}"]))
    assert events.count() == 1


def test_event_time_forms(spark):
    texts = {
        "2024-01-01T05:30:07+05:30": dt.datetime(2024, 1, 1, 0, 0, 7),
        "2024-01-01T00:00:07+00:00": dt.datetime(2024, 1, 1, 0, 0, 7),
        "2024-01-01T00:00:07Z": dt.datetime(2024, 1, 1, 0, 0, 7),
        "2024-01-01T00:00:07.123456": dt.datetime(2024, 1, 1, 0, 0, 7, 123456),
        "2023-12-31T19:00:07-05:00": dt.datetime(2024, 1, 1, 0, 0, 7),
        "x": None,
        "": None,
        "1709563447": None,
        "2024-03-04 25:61:00": None,
        "2024-03-04T25:00:00Z": None,
        "2024-03-04": None,
        "2024-02-30T00:00:00Z": None,
        "2024-01-01T00:00:07.1234567Z": None,
    }
    rows = [event(event_id=str(i), timestamp=t) for i, t in enumerate(texts)]
    out = E.play_events(messages(spark, rows)).select("event_id", F.col("event_time").cast("timestamp_ntz").alias("t"))
    got = {r["event_id"]: r["t"] for r in out.collect()}
    for i, want in enumerate(texts.values()):
        assert got[str(i)] == want, list(texts)[i]


def test_completion_rate_rounding_and_overflow(spark):
    cases = [(0, 0, 0.0), (300000, 200000, 1.5), (1100000, 2200000, 0.5), (12500, 200000, 0.063),
             (1000, 3000, 0.333), (2000, 3000, 0.667), (5, 10000, 0.001), (None, 1000, None), (10, None, None)]
    rows = [event(event_id=str(i), played_ms=p, duration_ms=d) for i, (p, d, _) in enumerate(cases)]
    out = E.with_completion_rate(E.play_events(messages(spark, rows)))
    got = {r["event_id"]: r["rate"] for r in out.collect()}
    for i, (_, _, want) in enumerate(cases):
        assert got[str(i)] == want


def test_encode_then_decode_returns_the_stored_fields(spark):
    rows = [event(), event(event_id="e2", artist_id=None, track_name="Été 🎵", skipped=None, source=None),
            event(event_id="e3", duration_ms=0, played_ms=5)]
    events = E.play_events(messages(spark, rows))
    encoded = E.encode_events(events)
    values = [json.loads(r["value"].decode("utf-8")) for r in encoded.collect()]
    assert all(set(v) == set(STORED_FIELD_NAMES) | {"completion_rate"} for v in values)
    assert any("Été 🎵" in r["value"].decode("utf-8") for r in encoded.collect())
    back = E.play_events(encoded.select(F.lit(None).cast("int").alias("partition"), F.lit(0).cast("long").alias("offset"),
                                        F.current_timestamp().alias("timestamp"), "key", "value"))
    cols = STORED_FIELD_NAMES
    assert sorted(tuple(r[c] for c in cols) for r in back.collect()) == sorted(tuple(r[c] for c in cols) for r in events.collect())
    by_id = {v["event_id"]: v for v in values}
    assert by_id["e3"]["completion_rate"] == 0.0 and by_id["e2"]["artist_id"] is None


def test_strict_decode_reasons(spark):
    doc = event()
    no_source = {k: v for k, v in doc.items() if k != "source"}
    missing = {k: v for k, v in doc.items() if k != "device"}
    rows = [doc, no_source, dict(doc, extra=1), missing, b"not json", dict(doc, source=None)]
    out = _by_offset(E.strict_decode(messages(spark, rows)))
    assert out[0]["reason"] is None and out[0]["source"] == "fixture"
    assert out[1]["reason"] is None and out[1]["source"] == "simulator"
    assert out[2]["reason"] == "unknown_field"
    assert out[3]["reason"] == "missing_field"
    assert out[4]["reason"] == "not_json" and out[4]["raw"] == "not json"
    assert out[5]["reason"] is None and out[5]["source"] is None


def test_filled_event_ids_are_stable_and_distinct(spark):
    rows = [event(event_id=None), event(event_id=""), event(event_id=None, played_ms=1), event(event_id="keep")]
    out = E.with_event_id(E.play_events(messages(spark, rows))).collect()
    ids = {r["offset"]: (r["event_id"], r["filled"]) for r in out}
    assert ids[0] == ids[1] and ids[0][1] is True
    assert ids[2][0] != ids[0][0]
    assert ids[3] == ("keep", False)
    again = E.with_event_id(E.play_events(messages(spark, rows))).collect()
    assert {r["offset"]: r["event_id"] for r in again} == {k: v[0] for k, v in ids.items()}


def test_classify_and_route(spark):
    rows = [event(event_id="a", skipped=True, played_ms=30000), event(event_id="b", skipped=True, played_ms=30001),
            event(event_id="c", skipped=False), event(event_id="d", skipped=None), event(event_id="e", skipped=True, played_ms=None)]
    events = E.play_events(messages(spark, rows))
    got = {r["event_id"]: r["outcome"] for r in E.classify_plays(events).collect()}
    assert got == {"a": "early_skip", "b": "mid_skip", "c": "full_listen", "d": None, "e": None}
    routed = E.route_events(events).groupBy("topic").count().collect()
    assert {r["topic"]: r["count"] for r in routed} == {"play-events": 5, "skip-events": 3}


def test_dedupe_keeps_earliest_copy_and_all_idless(spark):
    rows = [event(event_id="x", timestamp="2024-01-01T00:00:20Z"), event(event_id="x", timestamp="2024-01-01T00:00:10Z"),
            event(event_id="x", timestamp="bad"), event(event_id=None), event(event_id=None), event(event_id="")]
    events = E.play_events(messages(spark, rows))
    out = E.dedupe_events(events, ["offset", "event_id", "event_time"]).collect()
    kept = [r for r in out if r["event_id"] == "x"]
    assert len(kept) == 1 and kept[0]["offset"] == 1
    assert len(out) == 4


def test_json_outside_the_standard_is_not_an_event(spark):
    # Made-up payloads: single-quoted strings and a bare NaN are not JSON.
    rows = [b"{'event_id': 'x'}", b'{"completion_rate": NaN}', b'{"completion_rate": 0.5}']
    assert [r["offset"] for r in E.play_events(messages(spark, rows)).collect()] == [2]


def test_string_fields_take_only_strings(spark):
    rows = [event(user_id=7), event(track_name={"x": 1}), event(device=["mobile"]), event(country=True),
            event(artist_id=None), event(artist_name="7")]
    out = _by_offset(E.parse_events(messages(spark, rows)))
    assert out[0]["user_id"] is None and out[0]["track_id"] == "t001"
    assert out[1]["track_name"] is None and out[2]["device"] is None and out[3]["country"] is None
    assert out[4]["artist_id"] is None and out[5]["artist_name"] == "7"


def test_string_field_check_handles_unusual_spacing(spark):
    texts = ['{"user_id":7}', '{"user_id" : 7}', '{"user_id":\t7}', '{"user_id": "7"}', '{"x": "\\"user_id\\": 7"}',
             '{"user_id":\n{"a": 1}}', '{"played_ms": 7}', '{"track_name": "1999"}', '{"user_id": true}']
    rows = messages(spark, [t.encode() for t in texts])
    got = {r["offset"]: r["user_id"] for r in E.parse_events(rows).collect()}
    assert [got[i] for i in range(len(texts))] == [None, None, None, "7", None, None, None, None, None]
    names = {r["offset"]: r["track_name"] for r in E.parse_events(rows).collect()}
    assert names[7] == "1999"
