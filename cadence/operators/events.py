"""Play-event operators: decode, type, derive, encode and route.

All of them are DataFrame-to-DataFrame functions over the message envelope
(`key`, `value`, `topic`, `partition`, `offset`, `timestamp`, ...). They use
only built-in expressions, so the same function serves a batch table and a
stream, and the whole chain stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.numeric import ratio_half_up
from cadence.functions.text import ends_with_its_object, is_json_object, utf8_text
from cadence.functions.timeparse import parse_iso_instant
from cadence.schema import PLAY_FIELD_NAMES, PLAY_SCHEMA, PLAY_TOPIC, SKIP_TOPIC, STORED_FIELD_NAMES

_MALFORMED = "_malformed_record"
_PARSE_SCHEMA = T.StructType(PLAY_SCHEMA.fields + [T.StructField(_MALFORMED, T.StringType(), True)])
# Permissive per field, strict about JSON itself: no single-quoted strings
# and no bare NaN or Infinity, which Spark's reader accepts by default.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _MALFORMED,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Envelope columns kept next to the decoded fields. The broker time is renamed
# so that it does not clash with the event's own `timestamp` text.
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "arrival_time", "key", "value"]


def parse_payload(text: Column) -> Column:
    """JSON text typed by the play schema; fields that do not fit their type are null."""
    return F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_object_payload(text: Column, payload: Column) -> Column:
    """True when `text` is one JSON object and nothing else, given its parsed `payload`.

    Only values that failed the typed parse, or hold a closing brace before
    their end, are re-checked, so ordinary events are parsed once.
    """
    return (
        F.when(text.isNull() | payload.isNull(), F.lit(False))
        .when(payload[_MALFORMED].isNull(), ends_with_its_object(text))
        .otherwise(is_json_object(text) & ends_with_its_object(text))
    )


_STRING_FIELDS = [n for n, t in zip(PLAY_FIELD_NAMES, PLAY_SCHEMA.fields) if isinstance(t.dataType, T.StringType)]
# A string field followed by a number, boolean, object or array: Spark's reader
# would keep that token's text, while only JSON strings belong in the column.
_NON_STRING_TOKEN = '"(' + "|".join(_STRING_FIELDS) + r')"\s*:\s*[-0-9tf{\[]'
# The text Spark keeps for such a token: a plain number, true, false, or an object or array.
_TOKEN_SHAPED = r"^(-?[0-9][0-9.eE+-]*|true|false|[{\[].*)$"


def non_string_in_string_field(text: Column, payload: Column) -> Column:
    """True when a string field of the text is followed by a number, boolean, object or array.

    Spark's reader keeps such a token's text, so the parsed value then looks
    like one: a plain number, true or false, or text starting with a brace or
    bracket. Only rows with a string field of that shape are searched with
    the regular expression, which keeps the check off the common path.
    """
    shaped = [F.coalesce(payload[n].rlike(_TOKEN_SHAPED), F.lit(False)) for n in _STRING_FIELDS]
    any_shaped = shaped[0]
    for c in shaped[1:]:
        any_shaped = any_shaped | c
    return any_shaped & F.coalesce(text.rlike(_NON_STRING_TOKEN), F.lit(False))


def typed_field(payload: Column, suspect: Column, doc: Column, name: str) -> Column:
    """Field `name` of the typed payload, null when a string field holds a non-string.

    `suspect` marks rows whose text shows a string field followed by a
    non-string token, and `doc` is their JSON document (null elsewhere, see
    `with_payload`); only those rows are checked again on the document's own
    types.
    """
    value = payload[name]
    if name not in _STRING_FIELDS:
        return value
    kind = F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant"))
    return F.when(~suspect, value).when(kind == F.lit("STRING"), value)


def with_payload(df: DataFrame, text_col: str) -> DataFrame:
    """Adds `_payload`, the 14 typed fields of `text_col` as a struct, and `is_event`.

    Each row is parsed once. Filters on parsed fields would otherwise be
    pushed below the parse and repeat it, so the parse sits behind a
    one-element generator, a boundary filter pushdown does not cross. A
    second one does the same for the string-field check, whose JSON document
    is only built for the rare rows it flags.
    """
    text = F.col(text_col)
    parsed = df.select("*", F.explode_outer(F.array(parse_payload(text))).alias("_raw"))
    checked = parsed.withColumn("_suspect", non_string_in_string_field(text, F.col("_raw"))).withColumn(
        "_doc", F.when(F.col("_suspect"), F.try_parse_json(text))
    )
    fields = [typed_field(F.col("_raw"), F.col("_suspect"), F.col("_doc"), n).alias(n) for n in PLAY_FIELD_NAMES]
    row = F.struct(F.struct(*fields).alias("payload"), is_object_payload(text, F.col("_raw")).alias("is_event"))
    out = checked.select(*df.columns, F.explode_outer(F.array(row)).alias("_row"))
    return out.select(*df.columns, F.col("_row.payload").alias("_payload"), F.col("_row.is_event").alias("is_event"))


def decode_messages(messages: DataFrame, text_col: Column | None = None) -> DataFrame:
    """Envelope columns, `is_event` and the 14 typed play fields of each message.

    `is_event` is true when the value is UTF-8 text of one JSON object; the
    play fields are null for every other message.
    """
    text = text_col if text_col is not None else utf8_text(F.col("value"))
    envelope = [c for c in ENVELOPE_COLUMNS if c != "arrival_time"]
    staged = messages.select(
        *[F.col(c) for c in envelope if c in messages.columns],
        *([F.col("timestamp").alias("arrival_time")] if "timestamp" in messages.columns else []),
        text.alias("_text"),
    )
    keep = [c for c in staged.columns if c != "_text"]
    parsed = with_payload(staged, "_text")
    fields = [F.when(F.col("is_event"), F.col("_payload")[n]).alias(n) for n in PLAY_FIELD_NAMES]
    return parsed.select(*keep, "is_event", *fields)


def parse_events(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset and the 14 typed fields (null if not an event)."""
    return decode_messages(messages).select("partition", "offset", *PLAY_FIELD_NAMES)


def with_event_time(events: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Adds `event_time`, the UTC instant of the ISO 8601 text, or null."""
    return events.withColumn("event_time", parse_iso_instant(F.col(text_col)))


def play_events(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, typed and with `event_time`.

    The shared starting point of the event analytics: envelope columns
    (`arrival_time` is the broker time), the 14 play fields and `event_time`.
    """
    decoded = decode_messages(messages)
    return with_event_time(decoded.filter(F.col("is_event")).drop("is_event"))


def events_from_json_text(df: DataFrame, text_col: str = "raw_data") -> DataFrame:
    """Rows of a table holding JSON text whose text is an object, typed, with `event_time`."""
    staged = with_payload(df, text_col)
    fields = [F.col("_payload")[n].alias(n) for n in PLAY_FIELD_NAMES]
    typed = staged.filter(F.col("is_event")).select(*df.columns, *fields)
    return with_event_time(typed)


def completion_rate(played_ms: Column, duration_ms: Column) -> Column:
    """played / duration rounded half up to 3 places; 0.0 for a zero duration."""
    return (
        F.when(played_ms.isNull() | duration_ms.isNull(), F.lit(None).cast("double"))
        .when(duration_ms == 0, F.lit(0.0))
        .otherwise(ratio_half_up(played_ms, duration_ms))
    )


def with_completion_rate(events: DataFrame, name: str = "rate") -> DataFrame:
    """Adds the completion rate recomputed from played and track duration."""
    return events.withColumn(name, completion_rate(F.col("played_ms"), F.col("duration_ms")))


def encoded_value() -> Column:
    """UTF-8 JSON of the 13 stored fields plus a recomputed completion_rate.

    Nulls are written as null and non-ASCII text is not escaped.
    """
    fields = [F.col(n) for n in STORED_FIELD_NAMES]
    rate = completion_rate(F.col("played_ms"), F.col("duration_ms")).alias("completion_rate")
    doc = F.to_json(F.struct(*fields, rate), {"ignoreNullFields": "false"})
    return doc.cast("binary")


def encode_events(events: DataFrame) -> DataFrame:
    """Message key (user_id bytes) and JSON value of each event, as the producer sends them."""
    return events.select(F.col("user_id").cast("binary").alias("key"), encoded_value().alias("value"))


def skip_events(events: DataFrame) -> DataFrame:
    """Events whose `skipped` is true: the content of the skip topic."""
    return events.filter(F.col("skipped") == F.lit(True))


def route_events(events: DataFrame, value: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fan-out to topics in one scan: every event to the play topic, skips also to the skip topic.

    Output columns are topic, key (user_id bytes) and value, by default the
    message's own bytes, then the columns to `keep`, such as those that order a
    user's events.
    """
    payload = value if value is not None else F.col("value")
    topics = F.when(
        F.col("skipped") == F.lit(True), F.array(F.lit(PLAY_TOPIC), F.lit(SKIP_TOPIC))
    ).otherwise(F.array(F.lit(PLAY_TOPIC)))
    return events.select(
        F.explode(topics).alias("topic"),
        F.col("user_id").cast("binary").alias("key"),
        payload.alias("value"),
        *keep,
    )


def play_outcome(skipped: Column, played_ms: Column) -> Column:
    """The simulator's outcome: early_skip, mid_skip, full_listen, or null if undecidable."""
    return (
        F.when(skipped == F.lit(False), F.lit("full_listen"))
        .when((skipped == F.lit(True)) & (played_ms <= 30000), F.lit("early_skip"))
        .when((skipped == F.lit(True)) & (played_ms > 30000), F.lit("mid_skip"))
    )


def classify_plays(events: DataFrame) -> DataFrame:
    """Adds `outcome`, the simulator's label of a play."""
    return events.withColumn("outcome", play_outcome(F.col("skipped"), F.col("played_ms")))


def has_id(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def with_event_id(events: DataFrame, basis: tuple[str, ...] = ("user_id", "track_id", "timestamp", "played_ms")) -> DataFrame:
    """Fills missing or empty event ids with a stable id of the `basis` columns.

    Equal basis tuples give equal ids and re-runs agree. The filled form,
    `gen-` and a SHA-256 of the tuple as JSON, cannot be confused with a UUID.
    `filled` tells which ids were generated.
    """
    tuple_json = F.to_json(F.struct(*[F.col(c) for c in basis]), {"ignoreNullFields": "false"})
    generated = F.concat(F.lit("gen-"), F.sha2(tuple_json, 256))
    present = has_id(F.col("event_id"))
    return events.withColumn("filled", ~present).withColumn(
        "event_id", F.when(present, F.col("event_id")).otherwise(generated)
    )


def dedupe_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-empty event_id; id-less events all pass.

    The kept copy has the earliest event_time (nulls last), then the earliest
    arrival (arrival_time, partition, offset). The choice is a `min` over a
    struct, so it combines map-side and a redelivery storm on one id never
    gathers its copies in one place. Id-less rows are grouped by their whole
    content (equal rows are copies), counted and given back as many times,
    so the job is one pass and one shuffle.
    """
    order = [F.col("event_time").isNull().alias("_late"), "event_time", "arrival_time", "partition", "offset"]
    payload = [c for c in columns if c not in ("event_time", "arrival_time", "partition", "offset", "event_id")]
    keyed = has_id(F.col("event_id"))
    whole_row = F.struct(*[F.col(c) for c in events.columns])
    group = F.struct(
        F.when(keyed, F.col("event_id")).alias("id"),
        F.when(~keyed, whole_row).alias("row"),
    )
    best = events.groupBy(group.alias("_g")).agg(
        F.min(F.struct(*order, F.col("event_id"), *[F.col(c) for c in payload])).alias("_b"),
        F.count(F.lit(1)).alias("_n"),
    )
    copies = F.when(F.col("_g.id").isNotNull(), F.lit(1)).otherwise(F.col("_n"))
    spread = best.select("_b", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("_copy"))
    return spread.select(*[F.col("_b")[c].alias(c) for c in columns])


_ACCEPTED_KEYS = STORED_FIELD_NAMES + ["completion_rate"]
_REQUIRED_KEYS = [n for n in STORED_FIELD_NAMES if n != "source"]
DEFAULT_SOURCE = "simulator"


def strict_decode(messages: DataFrame) -> DataFrame:
    """Strict decoding of each message, as the producer's record class reads it.

    Adds `reason`, null for an accepted message, else the first failure:
    'not_json' (not UTF-8, empty, not JSON or not an object), 'unknown_field'
    (a key outside the 13 stored fields and completion_rate) or
    'missing_field' (one of the 12 fields other than source absent). Accepted
    rows carry the 13 stored fields, typed as in `decode_messages`, with an
    absent source defaulted; the sent completion rate is dropped. `raw` is the
    value as text.
    """
    decoded = decode_messages(messages)
    text = utf8_text(F.col("value"))
    keys = F.json_object_keys(F.col("raw"))
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in _ACCEPTED_KEYS]))) > 0
    missing = F.size(F.array_except(F.array(*[F.lit(k) for k in _REQUIRED_KEYS]), keys)) > 0
    reason = (
        F.when(~F.col("is_event"), F.lit("not_json"))
        .when(unknown, F.lit("unknown_field"))
        .when(missing, F.lit("missing_field"))
    )
    source = F.when(F.array_contains(keys, F.lit("source")), F.col("source")).otherwise(F.lit(DEFAULT_SOURCE))
    return (
        decoded.withColumn("raw", text)
        .withColumn("reason", reason)
        .withColumn("source", F.when(F.col("reason").isNull(), source))
    )
