"""Artist windows that late events still correct, and a record of the events that came too late.

Both are writers for micro-batches. What they must remember between batches lies
in tables beside their results, each row under the batch that wrote it: a batch
tried again reads only what earlier batches left and supersedes its own first
attempt, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.numeric import exact_rate, large_rate
from cadence.operators.windows import ARTIST_KEYS, finish_measures, tumbling_window
from cadence.schema import ARTIST_STATS_COLUMNS, LATENESS_SECONDS, PLAY_FIELD_NAMES, WINDOW
from cadence.sources.sinks import read_written_batches, write_micro_batch

BatchWriter = Callable[[DataFrame, int], None]

PART_KEYS = ["window_start", "window_end", *ARTIST_KEYS]
# What window statistics need of an event.
COUNTED_COLUMNS = ["event_time", *ARTIST_KEYS, "user_id", "completion_rate", "skipped"]
CLOCK_SCHEMA = "newest timestamp"


def newest_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The greatest event time, in microseconds, that batches before this one have left in the clock table."""
    clock = read_written_batches(spark, path, spark.createDataFrame([], CLOCK_SCHEMA))
    return clock.where(F.col("batch_id") < batch_id).agg(F.unix_micros(F.max("newest"))).first()[0]


def advance_clock(events: DataFrame, path: str, batch_id: int, query_id: str) -> int | None:
    """Notes a batch's greatest event time and returns it, in microseconds."""
    newest = events.agg(F.max("event_time").alias("newest")).where(F.col("newest").isNotNull()).persist()
    write_micro_batch(newest, batch_id, path, query_id)
    found = newest.agg(F.unix_micros(F.max("newest"))).first()[0]
    newest.unpersist()
    return found


def watermark(newest: int) -> Column:
    """The UTC wall time up to which windows have closed, given the newest event time in microseconds."""
    return F.timestamp_micros(F.lit(newest - LATENESS_SECONDS * 1_000_000)).cast("timestamp_ntz")


def closed_by(newest: int | None) -> Column:
    """Windows that end at or before the watermark of this newest event time; none without one."""
    if newest is None:
        return F.lit(False)
    return F.col("window_end") <= watermark(newest)


def late_rows(events: DataFrame, newest: int | None) -> DataFrame:
    """Events whose window had closed by the watermark of the events before them."""
    late = tumbling_window(events).where(closed_by(newest))
    return late.select("partition", "offset", *PLAY_FIELD_NAMES, "event_time", "window_start")


def keep_late_rows(root: str, query_id: str) -> BatchWriter:
    """A batch writer that appends late events to `root/late_events` in the batch that a window stream drops them in.

    A batch is held against the watermark that all earlier ones have set,
    as the window stream does it.
    """

    def write(events: DataFrame, batch_id: int) -> None:
        events.persist()
        try:
            newest = newest_before(events.sparkSession, f"{root}/clock", batch_id)
            write_micro_batch(late_rows(events, newest), batch_id, f"{root}/late_events", query_id)
            advance_clock(events, f"{root}/clock", batch_id, query_id)
        finally:
            events.unpersist()

    return write


def ahead_of_arrival() -> Column:
    """True for events of clocks that run ahead: over two minutes later than their arrival."""
    ahead = F.unix_micros("event_time") - F.unix_micros("arrival_time") > LATENESS_SECONDS * 1_000_000
    return F.coalesce(ahead, F.lit(False))


def told_apart(events: DataFrame) -> DataFrame:
    """Events with `ahead`: those of clocks that run ahead are whole, of all others only what windows count is left.

    A batch is kept in memory while it is written, and hardly any event is ahead.
    """
    marked = events.withColumn("ahead", ahead_of_arrival())
    return marked.select("ahead", *[F.col(c) if c in COUNTED_COLUMNS else F.when(F.col("ahead"), F.col(c)).alias(c) for c in events.columns])


def listener_parts(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """What one batch adds to each window, artist and listener; parts of several batches can be summed up."""
    exact, large = exact_rate(F.col("completion_rate")), large_rate(F.col("completion_rate"))
    return tumbling_window(events, duration).groupBy(*PART_KEYS, "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact).alias("rate_sum"),
        F.sum(large).alias("rate_large"),
        (F.count(exact) + F.count(large)).alias("rate_n"),
        F.count_if(F.col("skipped") == F.lit(True)).alias("skips"),
    )


def windows_from_parts(parts: DataFrame) -> DataFrame:
    """Artist window statistics from the parts of all batches."""
    per_user = parts.groupBy(*PART_KEYS, "user_id").agg(*[F.sum(c).alias(c) for c in ("n", "rate_sum", "rate_large", "rate_n", "skips")])
    per_artist = per_user.groupBy(*PART_KEYS).agg(
        F.sum("n").alias("play_count"),
        F.count("user_id").alias("unique_listeners"),
        F.sum("rate_sum").alias("_rate_sum"),
        F.sum("rate_large").alias("_rate_large"),
        F.sum("rate_n").alias("_rate_n"),
        F.sum("skips").alias("skip_count"),
    )
    return finish_measures(per_artist, completion=True, skip_rate=True).select(*ARTIST_STATS_COLUMNS)


def of_same_artists(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """The stored parts of those windows and artists that `touched` has parts of; a missing id or name is one like any other."""
    keys = ["window_start", *ARTIST_KEYS]
    wanted = touched.select(*[F.col(c).alias(f"_{c}") for c in keys]).distinct()
    return stored.join(wanted, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left_semi")


def correct_windows(root: str, query_id: str) -> BatchWriter:
    """A batch writer that keeps `root/artist_windows` right however late events arrive.

    Every batch adds its parts to `root/parts`, a folder per day. It then
    writes the windows that have just closed and, of those closed before, anew
    the artists that late events have touched, from the parts of their days, so
    the topic is never read again. A window is in the table once it has closed.
    Events of clocks that run ahead go to `root/set_aside` and count nowhere,
    so they can't close a window early.
    """

    def write(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        events = told_apart(events).persist()
        try:
            write_micro_batch(events.where("ahead").drop("ahead"), batch_id, f"{root}/set_aside", query_id)
            counted = events.where(~F.col("ahead"))
            parts = listener_parts(counted).withColumn("window_date", F.to_date("window_start")).persist()
            write_micro_batch(parts, batch_id, f"{root}/parts", query_id, partition_by=("window_date",))
            before = newest_before(spark, f"{root}/clock", batch_id)
            now = max(filter(None, (before, advance_clock(counted, f"{root}/clock", batch_id, query_id))), default=None)
            if now is None:
                return
            days = {row[0] for row in parts.select("window_date").distinct().collect()}
            span = F.col("window_date").isin(*days)
            if before is not None:
                # A window that closes now ended after the last watermark, so its parts lie on these days.
                span = span | F.col("window_date").between(F.to_date(watermark(before) - F.expr(f"INTERVAL {WINDOW}")), F.to_date(watermark(now)))
            stored = read_written_batches(spark, f"{root}/parts", parts, where=span)
            due = stored.where(closed_by(now) & ~closed_by(before))
            if before is not None:
                due = due.unionByName(of_same_artists(stored.where(closed_by(before)), parts.where(closed_by(before))))
            windows = windows_from_parts(due).persist()
            write_micro_batch(windows, batch_id, f"{root}/artist_windows", query_id)
            windows.unpersist()
            parts.unpersist()
        finally:
            events.unpersist()

    return write


def read_corrected_windows(spark: SparkSession, root: str) -> DataFrame:
    """The artist windows as the latest batch that wrote them left them."""
    like = windows_from_parts(spark.createDataFrame([], (
        "window_start timestamp_ntz, window_end timestamp_ntz, artist_id string, artist_name string, user_id string, "
        "n long, rate_sum decimal(38,18), rate_large double, rate_n long, skips long")))
    measures = [c for c in ARTIST_STATS_COLUMNS if c not in PART_KEYS]
    table = read_written_batches(spark, f"{root}/artist_windows", like)
    return table.groupBy(*PART_KEYS).agg(*[F.max_by(c, "batch_id").alias(c) for c in measures]).select(*ARTIST_STATS_COLUMNS)
