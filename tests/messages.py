"""Builders of small message tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from cadence.schema import MESSAGE_SCHEMA

BASE_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def event(event_id="e1", user_id="user_0007", track_id="t001", track_name="Été", artist_id="a001",
          artist_name="North Pier", duration_ms=200000, played_ms=180000, skipped=False, device="mobile",
          country="FR", timestamp="2024-01-01T00:00:10.250000+00:00", source="fixture", completion_rate=0.9,
          **extra):
    doc = dict(event_id=event_id, user_id=user_id, track_id=track_id, track_name=track_name, artist_id=artist_id,
               artist_name=artist_name, duration_ms=duration_ms, played_ms=played_ms, skipped=skipped, device=device,
               country=country, timestamp=timestamp, source=source, completion_rate=completion_rate)
    doc.update(extra)
    return doc


def encode(doc) -> bytes:
    return json.dumps(doc, ensure_ascii=False).encode("utf-8")


def messages(spark: SparkSession, values: list, start_offset: int = 0, arrival_step_s: float = 1.0) -> DataFrame:
    """A message table: value i at offset start_offset + i of partition 0, arriving i steps after BASE_TIME.

    A value may be a dict (encoded as JSON), bytes (taken as they are) or a
    (dict, bytes-key-or-None) pair is not needed: keys come from user_id.
    """
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            key = v.get("user_id")
            raw = encode(v)
        else:
            key, raw = None, v
        rows.append((key.encode() if isinstance(key, str) else None, raw, "play-events", 0, start_offset + i,
                     BASE_TIME + dt.timedelta(seconds=i * arrival_step_s), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
