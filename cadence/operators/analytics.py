"""Rankings, sessions and per-entity summaries built on play events and window tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.numeric import ratio_half_up
from cadence.operators.events import has_id, play_outcome
from cadence.operators.windows import TRACK_KEYS, tumbling_window
from cadence.schema import SESSION_GAP_SECONDS, WINDOW


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_tracks_per_window(events: DataFrame, k: int = 10, duration: str = WINDOW) -> DataFrame:
    """The k most played track groups of each window, ranked 1..k.

    Ties go to track_id, track_name, artist_name ascending with nulls last.
    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so only k candidates per window and task travel.
    """
    counts = (
        tumbling_window(events, duration)
        .groupBy("window_start", "window_end", *TRACK_KEYS)
        .agg(F.count(F.lit(1)).alias("play_count"))
    )
    return rank_within_windows(counts, k)


def rank_within_windows(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k rows of each window_start by play_count, ties by the track keys."""
    order = Window.partitionBy("window_start").orderBy(F.col("play_count").desc(), *_asc(TRACK_KEYS))
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), *TRACK_KEYS, "play_count")


def top_rows(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first k rows in a total order, with `rank` 1..k.

    The limit is a distributed top-k (each task keeps k rows), and the rank is
    numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Listening sessions per user: plays at most `gap_seconds` apart.

    A gap of exactly the limit merges. One row per session with its first
    play, last play plus the gap, plays, skips and listened milliseconds.

    Time is cut into buckets as long as the gap, so a user's plays in one
    bucket always share a session. They are summed up before any window: the
    sessions are found over one row per user and bucket, whose number is
    bounded by elapsed time, not by plays.
    """
    gap_us = gap_seconds * 1_000_000
    timed = events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", F.unix_micros(F.col("event_time")).alias("t"), "skipped", "played_ms"
    )
    buckets = timed.groupBy("user_id", F.floor(F.col("t") / F.lit(gap_us)).alias("bucket")).agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("skipped") == F.lit(True)).alias("skips"),
        F.sum(F.col("played_ms").cast("long")).alias("listened"),
    )
    by_time = Window.partitionBy("user_id").orderBy("bucket")
    opens = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap_us, F.lit(True))
    numbered = buckets.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(by_time))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("plays").alias("plays"),
        F.sum("skips").alias("skips"),
        F.coalesce(F.sum("listened"), F.lit(0)).alias("listened_ms"),
    )
    return sessions.select(
        "user_id",
        F.timestamp_micros(F.col("first")).alias("session_start"),
        F.timestamp_micros(F.col("last") + F.lit(gap_us)).alias("session_end"),
        "plays",
        "skips",
        "listened_ms",
    )


def skip_analysis(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Plays split into early skips, mid skips, full listens and undecided, with skip rate."""
    by = by or ["device"]
    outcome = play_outcome(F.col("skipped"), F.col("played_ms"))
    stats = events.withColumn("_o", outcome).groupBy(*by).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("_o") == "early_skip").alias("early_skips"),
        F.count_if(F.col("_o") == "mid_skip").alias("mid_skips"),
        F.count_if(F.col("_o") == "full_listen").alias("full_listens"),
        F.count_if(F.col("_o").isNull()).alias("undecided"),
    )
    return stats.withColumn(
        "skip_rate", ratio_half_up(F.col("early_skips") + F.col("mid_skips"), F.col("plays"))
    )


def completion_histogram(events: DataFrame) -> DataFrame:
    """Plays per device and completion-rate tenth (below 0 in 0, 1.0 and above in 10)."""
    rated = events.filter(F.col("completion_rate").isNotNull() & ~F.isnan("completion_rate"))
    raw = F.floor(F.col("completion_rate") * F.lit(10.0))
    bucket = F.when(F.col("completion_rate") < 0, F.lit(0)).when(F.col("completion_rate") >= 1.0, F.lit(10)).otherwise(raw)
    return rated.groupBy("device", bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("plays"))


def user_listening_summary(events: DataFrame) -> DataFrame:
    """Per listener: plays, distinct tracks and artists, skips, listened time, first and last play.

    Plays are summed up per listener, track and artist first: two distinct
    counts at once multiply the rows they run over, so these should be few.
    """
    per_track = events.filter(F.col("user_id").isNotNull()).groupBy("user_id", "track_id", "artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("skipped") == F.lit(True)).alias("skips"),
        F.sum(F.col("played_ms").cast("long")).alias("listened_ms"),
        F.min("event_time").alias("first_play"),
        F.max("event_time").alias("last_play"),
    )
    return per_track.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("artist_id").alias("artists"),
        F.sum("skips").alias("skips"),
        F.coalesce(F.sum("listened_ms"), F.lit(0).cast("long")).alias("listened_ms"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
    )


def artist_name_conflicts(events: DataFrame) -> DataFrame:
    """Artist ids seen under two or more names (null counts as a name).

    Names are pre-aggregated per (id, name) so an id's rows never gather in
    one place; only its few distinct names do.
    """
    per_name = events.filter(F.col("artist_id").isNotNull()).groupBy("artist_id", "artist_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = per_name.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_list("artist_name")).alias("names"),
        F.sum("n").alias("plays"),
    )
    return per_id.filter(F.col("variants") >= 2).select("artist_id", "names", "plays")


def duplicate_delivery_report(events: DataFrame) -> DataFrame:
    """Event ids delivered in more than one row, with copy counts and arrival span."""
    keyed = events.filter(has_id(F.col("event_id")))
    report = keyed.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
    return report.filter(F.col("copies") > 1).select(
        "event_id", "copies", "distinct_values", (F.col("distinct_values") == 1).alias("identical"),
        "first_arrival", "last_arrival",
    )


# Session length bands, in minutes from first to last play: lower bounds and labels.
SESSION_BANDS = [(0, "under 5 min"), (5, "5-15 min"), (15, "15-30 min"), (30, "30-60 min"), (60, "1-2 h"), (120, "2 h and more")]


def session_length_distribution(sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions and plays per session-length band, with mean plays per session.

    Length is the time from a session's first play to its last (session_end
    minus the gap). Bands without sessions give no row.
    """
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start") - F.lit(gap_seconds * 1_000_000)) / F.lit(60e6)
    band = F.lit(SESSION_BANDS[0][1])
    order = F.lit(0)
    for i, (lower, label) in enumerate(SESSION_BANDS[1:], start=1):
        band = F.when(minutes >= lower, F.lit(label)).otherwise(band)
        order = F.when(minutes >= lower, F.lit(i)).otherwise(order)
    grouped = sessions.groupBy(order.alias("band_order"), band.alias("length_band")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("plays").alias("plays")
    )
    return grouped.withColumn("plays_per_session", ratio_half_up(F.col("plays"), F.col("sessions"))).select(
        "band_order", "length_band", "sessions", F.col("plays").cast("long"), "plays_per_session"
    )
