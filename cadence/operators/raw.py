"""The raw layer: whole events as JSON documents, and what can be derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import is_json, json_document, utf8_text
from cadence.operators.events import events_from_json_text, has_id
from cadence.schema import PLAY_FIELD_NAMES


def raw_documents(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Each message as raw text, its JSON document (VARIANT) and a load time.

    The original stays beside the document because a VARIANT reorders keys and
    normalises numbers: as text, or as `raw_bytes` where it isn't UTF-8. Malformed or empty values keep a
    row with a null document. `clock` stamps consumed_at (UTC wall time); it
    defaults to the current time.
    """
    text = utf8_text(F.col("value"))
    stamp = clock if clock is not None else F.current_timestamp().cast("timestamp_ntz")
    return messages.select(
        "topic", "partition", "offset",
        text.alias("raw_text"),
        F.when(text.isNull(), F.col("value")).alias("raw_bytes"),
        json_document(text).alias("raw_json"),
        stamp.alias("consumed_at"),
    )


def raw_event_count(landed: DataFrame) -> DataFrame:
    """One row: landed rows, rows that are JSON, first and last load time."""
    return landed.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_json(F.col("raw_data"))).alias("documents"),
        F.min("consumed_at").alias("first_consumed"),
        F.max("consumed_at").alias("last_consumed"),
    )


def landed_events(landed: DataFrame) -> DataFrame:
    """Landed rows whose document is a JSON object, typed by the play schema, with event_time."""
    return events_from_json_text(landed, "raw_data")


def query_raw_events(landed: DataFrame, any_of: tuple[str, ...] = ("app_version", "skip_reason"),
                     fields: tuple[str, ...] = ("event_id", "user_id", "app_version")) -> DataFrame:
    """Landed documents having any of the named top-level fields (a JSON null counts).

    Fields outside the play schema are reached through the VARIANT document;
    `fields` are read as text, null when absent.
    """
    doc = json_document(F.col("raw_data"))
    staged = landed.withColumn("_doc", doc)
    present = [F.variant_get(F.col("_doc"), f"$.{f}", "variant").isNotNull() for f in any_of]
    hit = F.coalesce(present[0] if len(present) == 1 else _any(present), F.lit(False))
    return staged.filter(hit).select(
        *[F.try_variant_get(F.col("_doc"), f"$.{f}", "string").alias(f) for f in fields], "consumed_at"
    )


JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def raw_field_inventory(landed: DataFrame) -> DataFrame:
    """Every top-level field of the landed objects by type, with its frequency and first and last load.

    Fields are unfolded from the VARIANT documents, so none has to be known
    beforehand; of a repeated name, the last value counts. They are summed up in
    each task before the shuffle.
    """
    documents = landed.select("consumed_at", json_document(F.col("raw_data")).alias("doc"))
    objects = documents.where(F.schema_of_variant("doc").startswith("OBJECT"))
    total = objects.select(F.count(F.lit(1))).scalar()
    fields = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col("doc").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = F.lit("number")
    for name, plain in JSON_TYPES.items():
        json_type = F.when(kind == name, plain).otherwise(json_type)
    found = fields.groupBy(F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("events"), F.min("consumed_at").alias("first_seen"), F.max("consumed_at").alias("last_seen"))
    return found.select("field", "json_type", F.col("field").isin(*PLAY_FIELD_NAMES).alias("in_schema"), "events",
                        (F.col("events") / total).alias("share"), "first_seen", "last_seen")


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def landing_reconciliation(topic_events: DataFrame, raw_events: DataFrame, before: Column) -> DataFrame:
    """Per UTC hour of the topic: distinct ids, ids never landed, ids landed more than once.

    Only topic messages with arrival_time before `before` and a non-empty
    event_id count; raw-only ids are ignored. Raw ids are counted once per id
    (combined map-side) before the join, so the join sees one row per id.
    """
    topic_ids = (
        topic_events.filter(has_id(F.col("event_id")) & (F.col("arrival_time") < before))
        .select(F.date_trunc("hour", F.col("arrival_time")).alias("hour_start"), "event_id")
        .distinct()
    )
    landed = raw_events.filter(has_id(F.col("event_id"))).groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = topic_ids.join(landed, "event_id", "left")
    return joined.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("topic_ids"),
        F.count_if(F.col("_n").isNull()).alias("missing"),
        F.count_if(F.col("_n") > 1).alias("repeated"),
    )


def peek(messages: DataFrame, n: int = 5) -> DataFrame:
    """The n messages with the smallest (offset, partition), key and value as text."""
    head = messages.orderBy("offset", "partition").limit(n)
    return head.select("partition", "offset", "timestamp",
                       utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, bounds, gaps and time span."""
    stats = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")
    return stats.select("topic", "partition", "rows", "distinct_offsets", "min_offset", "max_offset",
                        gaps.alias("gaps"), "first_time", "last_time")
