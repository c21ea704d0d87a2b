"""Clean plays from topic and raw history, and what is built on them: charts, suggestions and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import utf8_text
from cadence.operators.events import has_id, with_event_time, with_payload
from cadence.schema import KNOWN_DEVICES, PLAY_FIELD_NAMES, SESSION_GAP_SECONDS

PLAY_COLUMNS = ["event_id", "user_id", "track_id", "track_name", "artist_id", "artist_name", "duration_ms", "played_ms", "skipped",
                "device", "country", "source", "completion_rate", "event_time", "play_date"]

# Where a row came from, in the order in which copies of an event are trusted.
TOPIC_TABLE, RAW_TABLE = "play_messages", "landed_events"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def decoded_sources(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Every row of both sources with its place in the order of trust, its typed fields, and whether it is an event.

    `_order` sorts copies: topic before raw history, then by arrival, then by
    topic position or by text. `raw` is the row's text and `raw_bytes` its
    bytes where they aren't text; both are kept for rows that can't be read.
    """
    text = utf8_text(F.col("value"))
    topic = messages.select(
        F.struct(F.lit(0).alias("source"), F.unix_micros("timestamp").alias("at"), F.col("partition"), F.col("offset"), F.lit("").alias("text")).alias("_order"),
        text.alias("raw"), F.when(text.isNull(), F.col("value")).alias("raw_bytes"))
    history = landed.select(
        F.struct(F.lit(1).alias("source"), F.unix_micros(F.col("consumed_at").cast("timestamp")).alias("at"), F.lit(0).alias("partition"),
                 F.lit(0).cast("long").alias("offset"), F.col("raw_data").alias("text")).alias("_order"),
        F.col("raw_data").alias("raw"), F.lit(None).cast("binary").alias("raw_bytes"))
    rows = with_payload(topic.unionByName(history), "raw")
    fields = [F.when(F.col("is_event"), F.col("_payload")[name]).alias(name) for name in PLAY_FIELD_NAMES]
    unread = [F.when(~F.col("is_event"), F.col(c)).alias(c) for c in ("raw", "raw_bytes")]
    return with_event_time(rows.select("_order", "is_event", *unread, *fields)).drop("timestamp")


def known_device(device: Column) -> Column:
    """The device in the form that players send it in, null if it is none of theirs."""
    plain = F.translate(F.trim(device), UPPER, LOWER)
    return F.when(plain.isin(*KNOWN_DEVICES), plain)


def country_code(country: Column) -> Column:
    """The country as two capital letters, null if it isn't two ASCII letters."""
    plain = F.trim(country)
    return F.when(plain.rlike(r"^[A-Za-z]{2}\z"), F.upper(plain))


def clean_plays(decoded: DataFrame) -> DataFrame:
    """One row per play from the rows of `decoded_sources`.

    Of the events that share an id, the first in the order of trust stays. That
    is a `min` over a struct, so copies are settled before the shuffle and a
    redelivery storm on one id never meets in one task. Events without an id
    are each their own play.
    """
    events = decoded.where("is_event")
    payload = F.struct(*[c for c in events.columns if c not in ("_order", "is_event", "raw", "raw_bytes")])
    keyed = has_id(F.col("event_id"))
    unique = events.where(keyed).groupBy("event_id").agg(F.min(F.struct("_order", payload.alias("play"))).alias("first"))
    plays = unique.select("first.play.*").unionByName(events.where(~F.coalesce(keyed, F.lit(False))).select(payload.alias("play")).select("play.*"))
    return (
        plays.withColumn("device", known_device(F.col("device"))).withColumn("country", country_code(F.col("country")))
        .withColumn("play_date", F.to_date("event_time")).select(*PLAY_COLUMNS)
    )


def unreadable_rows(decoded: DataFrame) -> DataFrame:
    """Rows of `decoded_sources` that are no events, with the table they came from, as they came."""
    source = F.when(F.col("_order.source") == 0, TOPIC_TABLE).otherwise(RAW_TABLE)
    return decoded.where("NOT is_event").select(
        source.alias("source_table"), F.timestamp_micros("_order.at").alias("arrived_at"), "_order.partition", "_order.offset", "raw", "raw_bytes")


def daily_track_charts(plays: DataFrame) -> DataFrame:
    """Every track's plays, listeners and rank per day, its move since the day before and its best rank so far.

    Equal plays share a rank, and the ranks after them are skipped. A day's
    ranks come from how many tracks have each number of plays, a small table,
    so no task has to sort all tracks of a day. Moves and best ranks follow a
    single track through its days.
    """
    per_listener = plays.where("play_date IS NOT NULL AND track_id IS NOT NULL").groupBy("play_date", "track_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    tracks = per_listener.groupBy("play_date", "track_id").agg(F.sum("n").alias("plays"), F.count("user_id").alias("listeners"))
    ahead = Window.partitionBy("play_date").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = tracks.groupBy("play_date", "plays").agg(F.count(F.lit(1)).alias("tracks")).select(
        "play_date", "plays", (F.coalesce(F.sum("tracks").over(ahead), F.lit(0)) + 1).cast("int").alias("chart_rank"))
    days = Window.partitionBy("track_id").orderBy("play_date")
    was_yesterday = F.lag("play_date").over(days) == F.date_sub("play_date", 1)
    return tracks.join(ranks, ["play_date", "plays"]).withColumn("previous_rank", F.when(was_yesterday, F.lag("chart_rank").over(days))).select(
        "play_date", "track_id", "plays", "listeners", "chart_rank", "previous_rank",
        (F.col("previous_rank") - F.col("chart_rank")).alias("rank_change"), F.min("chart_rank").over(days).alias("peak_rank"))


def track_transitions(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often a play is followed by one of another track, at most `gap_seconds` later, per pair of tracks.

    A user's plays are ordered by time, then track. They are cut into slices as
    long as the gap, so that a busy user is many tasks; the first play of
    each slice also stands at the end of the one before, where the two meet.
    """
    gap = gap_seconds * 1_000_000
    timed = plays.where("user_id IS NOT NULL AND track_id IS NOT NULL AND event_time IS NOT NULL").select(
        "user_id", "track_id", F.unix_micros("event_time").alias("at"))
    sliced = timed.withColumn("slice", F.floor(F.col("at") / F.lit(gap)))
    heads = sliced.groupBy("user_id", "slice").agg(F.min(F.struct("at", "track_id")).alias("head")).select(
        "user_id", F.col("head.track_id").alias("track_id"), F.col("head.at").alias("at"), (F.col("slice") - 1).alias("slice"), F.lit(True).alias("borrowed"))
    order = Window.partitionBy("user_id", "slice").orderBy("borrowed", "at", "track_id")
    rows = sliced.withColumn("borrowed", F.lit(False)).unionByName(heads)
    pairs = rows.withColumn("next_track_id", F.lead("track_id").over(order)).withColumn("next_at", F.lead("at").over(order))
    followed = pairs.where(~F.col("borrowed") & (F.col("next_at") - F.col("at") <= gap) & (F.col("track_id") != F.col("next_track_id")))
    return followed.groupBy("track_id", "next_track_id").agg(F.count(F.lit(1)).alias("transitions"))


def next_track_suggestions(plays: DataFrame, k: int = 10) -> DataFrame:
    """The k tracks that most often follow each track, with their share of all that follow it."""
    counted = track_transitions(plays)
    totals = counted.groupBy("track_id").agg(F.sum("transitions").alias("total"))
    order = Window.partitionBy("track_id").orderBy(F.desc("transitions"), "next_track_id")
    best = counted.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return best.join(totals, "track_id").select(
        "track_id", F.col("position").cast("int"), "next_track_id", "transitions", (F.col("transitions") / F.col("total")).alias("share"))


def listener_retention(plays: DataFrame) -> DataFrame:
    """By the day of a listener's first play, how many still play on each later day.

    Everything follows from the set of days on which each listener played, one
    row per listener and day however much they play.
    """
    days = plays.where("user_id IS NOT NULL AND play_date IS NOT NULL").select("user_id", "play_date").distinct()
    first = F.min("play_date").over(Window.partitionBy("user_id"))
    counted = days.withColumn("first_date", first).groupBy("first_date", F.date_diff("play_date", "first_date").alias("days_later")).agg(
        F.count(F.lit(1)).alias("returned"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_date"))
    return counted.withColumn("cohort", cohort).select(
        "first_date", "days_later", "cohort", "returned", (F.col("returned") / F.col("cohort")).alias("retention"))


HOUR, MINUTE = 3_600_000_000, 60_000_000


def listening_spans(plays: DataFrame) -> DataFrame:
    """When each listener listens, hour by hour: user_id, hour, and start and end in microseconds.

    Plays are cut at full hours first. Overlapping ones are then merged among
    one listener's plays of one hour, which stay few even for a listener that
    never stops.
    """
    start = F.unix_micros("event_time")
    timed = plays.where("user_id IS NOT NULL AND event_time IS NOT NULL AND played_ms > 0").select(
        "user_id", start.alias("start"), (start + F.col("played_ms").cast("long") * 1000).alias("end"))
    hours = F.sequence(F.col("start") - F.pmod("start", F.lit(HOUR)), F.col("end") - 1, F.lit(HOUR))
    cut = timed.withColumn("hour", F.explode(hours)).select(
        "user_id", "hour", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + HOUR).alias("end"))
    by_start = Window.partitionBy("user_id", "hour").orderBy("start", "end")
    covered = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new_parts = cut.withColumn("start", F.greatest("start", F.coalesce(covered, F.col("start"))))
    return new_parts.where(F.col("start") < F.col("end"))


def peak_listeners(plays: DataFrame) -> DataFrame:
    """The most listeners at one moment of each hour, the first such moment, and the mean over the hour.

    Listeners come and go; the number present is a running sum of that. Sums of
    whole minutes give the number at the start of each minute, so the running
    sums themselves only span a minute.
    """
    spans = listening_spans(plays)
    changes = spans.select("hour", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                     F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    moments = changes.groupBy("hour", "c.at").agg(F.sum("c.change").alias("change")).where(F.col("at") < F.col("hour") + HOUR)
    moments = moments.withColumn("minute", F.floor(F.col("at") / F.lit(MINUTE)))
    before = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("hour", "minute").agg(F.sum("change").alias("total")).select(
        "hour", "minute", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("present"))
    within = Window.partitionBy("hour", "minute").orderBy("at")
    present = moments.withColumn("risen", F.sum("change").over(within)).join(minutes, ["hour", "minute"]).withColumn("present", F.col("present") + F.col("risen"))
    peaks = present.groupBy("hour").agg(F.max(F.struct("present", (-F.col("at")).alias("early"))).alias("top"))
    means = spans.groupBy("hour").agg((F.sum(F.col("end") - F.col("start")) / F.lit(HOUR)).alias("average"))
    return peaks.join(means, "hour").select(
        F.timestamp_micros("hour").cast("timestamp_ntz").alias("hour_start"), F.col("top.present").alias("peak"),
        F.timestamp_micros(-F.col("top.early")).alias("peak_at"), "average")
