"""Layers and tables, topic files, raw landing and re-publishing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cadence.operators.events import play_events, route_events
from cadence.operators.raw import raw_documents
from cadence.plans import raw as raw_jobs
from cadence.plans.events import decode_with_quarantine
from cadence.schema import STORED_FIELD_NAMES
from cadence.session import use_utc
from cadence.sources.sinks import append_table, create_layers, create_tables, write_dimension, write_topic_files
from cadence.sources.tables import read_landed
from cadence.streaming import jobs as J
from cadence.streaming.sources import read_message_file_stream
from tests.messages import event, messages


def test_layers_and_tables_are_created_once(spark, scratch_dir):
    names = create_layers(spark, scratch_dir, prefix="t1")
    assert names == ["t1_raw", "t1_staging", "t1_streaming", "t1_marts"]
    create_layers(spark, scratch_dir, prefix="t1")
    assert create_tables(spark, scratch_dir, prefix="t1") == create_tables(spark, scratch_dir, prefix="t1")
    tables = {r["tableName"] for r in spark.sql("SHOW TABLES IN t1_streaming").collect()}
    assert tables == {"agg_artist_plays", "agg_track_plays", "agg_device_stats"}
    assert "raw_json" in spark.table("t1_raw.play_events").columns


def test_append_table_adds_rows(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    append_table(df, f"{scratch_dir}/t")
    append_table(df, f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 4


def test_topic_files_keep_a_users_events_together(spark, scratch_dir):
    rows = [event(event_id=str(i), user_id=f"u{i % 3}", skipped=i % 2 == 0) for i in range(30)]
    routed = route_events(play_events(messages(spark, rows)))
    write_topic_files(routed, f"{scratch_dir}/topics", partitions=4)
    back = spark.read.parquet(f"{scratch_dir}/topics")
    assert {r["topic"]: r["count"] for r in back.groupBy("topic").count().collect()} == {"play-events": 30, "skip-events": 15}
    files_per_key = back.select("topic", "key", F.input_file_name().alias("f")).distinct().groupBy("topic", "key").count()
    assert files_per_key.filter("count > 1").count() == 0


def test_topic_files_keep_each_users_order(spark, scratch_dir):
    rows = [event(event_id=str(i), user_id=None if i % 5 == 4 else f"u{i % 4}") for i in range(60)]
    routed = route_events(play_events(messages(spark, rows).repartition(7)), keep=("offset",))
    write_topic_files(routed, f"{scratch_dir}/topics", partitions=3, order_by=("offset",))
    seen = {}
    for row in spark.read.parquet(f"{scratch_dir}/topics").select("key", "value", F.input_file_name().alias("f")).collect():
        if row["key"] is not None:
            seen.setdefault((row["key"], row["f"]), []).append(int(json.loads(row["value"])["event_id"]))
    assert len(seen) == 4 and all(ids == sorted(ids) for ids in seen.values())


def test_landing_a_batch_twice_leaves_one_copy(spark, scratch_dir):
    # Made-up broken payloads for the test.
    table, batch = f"{scratch_dir}/raw", messages(spark, [event(), b"\xff\xfe", b'{"a": 1, "a": 2}'])
    use_utc(spark)
    raw_jobs.land_batch(batch, table, 0)
    assert raw_jobs.land_batch(batch, table, 0).count() == 3
    landed = {r["offset"]: r for r in raw_jobs.land_batch(batch, table, 1).selectExpr("*", "to_json(raw_json) AS doc").where("batch_id = 1").collect()}
    assert bytes(landed[1]["raw_bytes"]) == b"\xff\xfe" and landed[1]["raw_text"] is None and landed[0]["raw_bytes"] is None
    assert landed[2]["doc"] == '{"a":2}'


def test_refused_messages_are_quarantined(spark, scratch_dir):
    # Made-up broken payloads for the test.
    batch = messages(spark, [event(), b"\xff\xfe", event(app_version="1")])
    accepted, quarantined = decode_with_quarantine(batch, f"{scratch_dir}/events")
    assert [r["offset"] for r in accepted.collect()] == [0]
    assert {(r["offset"], r["reason"]) for r in quarantined.collect()} == {(1, "not_json"), (2, "unknown_field")}
    assert spark.read.parquet(f"{scratch_dir}/events/outcome=quarantined").count() == 2


def test_a_dimension_with_a_repeated_key_is_refused(spark, scratch_dir):
    rows = spark.createDataFrame([("t1", 1), ("t2", 2)], "track_id string, n int")
    assert write_dimension(rows, f"{scratch_dir}/good", "track_id").count() == 2
    for i, bad in enumerate([rows.union(rows.limit(1)), rows.union(spark.createDataFrame([(None, 3)], rows.schema))]):
        with pytest.raises(ValueError, match="track_id must be unique"):
            write_dimension(bad, f"{scratch_dir}/bad{i}", "track_id")


def test_raw_landing_keeps_bad_values_and_restarts_without_loss(spark, scratch_dir):
    # Made-up broken payloads for the test.
    first = [event(event_id="a"), b"", b"{bad json", b"\xff\xfe"]
    second = [event(event_id="b"), event(event_id="b")]
    src = f"{scratch_dir}/src"
    messages(spark, first).write.parquet(src)
    out, cp = f"{scratch_dir}/raw", f"{scratch_dir}/cp"

    def run():
        docs = raw_documents(read_message_file_stream(spark, src))
        J.await_all([J.start_file_stream(docs, "land", out, cp)])

    run()
    messages(spark, second, start_offset=10).write.mode("append").parquet(src)
    run()
    landed = spark.read.parquet(out)
    assert landed.count() == 6
    rows = {r["offset"]: r for r in landed.collect()}
    assert rows[1]["raw_text"] == "" and rows[1]["raw_json"] is None
    assert rows[2]["raw_json"] is None and rows[3]["raw_text"] is None
    assert rows[0]["raw_json"] is not None and rows[0]["consumed_at"] is not None


def test_republished_events_decode_to_the_landed_fields(spark, small_tables):
    published = raw_jobs.publish_events_from_raw(spark, small_tables)
    plays = published.filter(F.col("topic") == "play-events")
    landed = play_events(read_landed(spark, small_tables).select(
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.col("raw_data").cast("binary").alias("value")))
    assert plays.count() == landed.count()
    decoded = [json.loads(r["value"].decode("utf-8")) for r in plays.collect()]
    want = sorted(json.dumps([r[c] for c in STORED_FIELD_NAMES], default=str) for r in landed.collect())
    got = sorted(json.dumps([d[c] for c in STORED_FIELD_NAMES], default=str) for d in decoded)
    assert got == want
    skips = published.filter(F.col("topic") == "skip-events").count()
    assert skips == landed.filter(F.col("skipped") == F.lit(True)).count()


def test_batch_landing_keeps_every_message_with_its_document(spark):
    # Made-up broken payloads for the test.
    rows = [event(event_id="a", track_name="Été"), b"", b"{bad", b"\xff", b"null", event(event_id="a")]
    out = {r["offset"]: r for r in raw_documents(messages(spark, rows)).collect()}
    assert len(out) == 6
    assert out[0]["raw_json"] is not None and "Été" in out[0]["raw_text"]
    assert out[1]["raw_json"] is None and out[2]["raw_json"] is None and out[3]["raw_text"] is None
    assert out[4]["raw_json"] is not None
    assert all(r["consumed_at"] is not None and r["topic"] == "play-events" for r in out.values())
