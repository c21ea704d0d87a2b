"""Event-time windows and the window statistics of the artist, track and device tables.

Windows are epoch-aligned and half-open; bounds are reported as zoneless UTC
wall times. Statistics are exact: distinct listeners use Spark's distinct
aggregation, which first groups by (keys, user) and so spreads a hot artist's
audience over many tasks before the final merge; means and ratios are exact
half-up roundings (see `cadence.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.numeric import exact_rate, large_rate, mean_half_up, ratio_half_up
from cadence.schema import WINDOW

ARTIST_KEYS = ["artist_id", "artist_name"]
TRACK_KEYS = ["track_id", "track_name", "artist_name"]
DEVICE_KEYS = ["device", "country"]


def tumbling_window(events: DataFrame, duration: str = WINDOW, time_col: str = "event_time") -> DataFrame:
    """Adds `window_start` and `window_end` of each event; rows without time drop out."""
    w = F.window(F.col(time_col), duration)
    return (
        events.withColumn("_w", w)
        .filter(F.col("_w").isNotNull())
        .withColumn("window_start", F.col("_w.start").cast("timestamp_ntz"))
        .withColumn("window_end", F.col("_w.end").cast("timestamp_ntz"))
        .drop("_w")
    )


def play_measures(listeners: str | None = "unique_listeners", completion: bool = True, skips: bool = True) -> list[Column]:
    """Aggregates of the window tables.

    play_count counts rows; listeners count distinct non-null user ids;
    completion is carried as sums of rates and a count, so that it can be
    merged before it is rounded.
    """
    aggs = [F.count(F.lit(1)).alias("play_count")]
    if listeners:
        aggs.append(F.count_distinct(F.col("user_id")).alias(listeners))
    if completion:
        exact, large = exact_rate(F.col("completion_rate")), large_rate(F.col("completion_rate"))
        aggs += [F.sum(exact).alias("_rate_sum"), F.sum(large).alias("_rate_large"), (F.count(exact) + F.count(large)).alias("_rate_n")]
    if skips:
        aggs.append(F.count_if(F.col("skipped") == F.lit(True)).alias("skip_count"))
    return aggs


def finish_measures(df: DataFrame, completion: bool = True, skip_rate: bool = False) -> DataFrame:
    """Turns carried sums into rounded rates."""
    if completion:
        df = df.withColumn(
            "avg_completion_rate", mean_half_up(F.col("_rate_sum"), F.col("_rate_large"), F.col("_rate_n"))
        ).drop("_rate_sum", "_rate_large", "_rate_n")
    if skip_rate:
        df = df.withColumn("skip_rate", ratio_half_up(F.col("skip_count"), F.col("play_count")))
    return df


def _window_stats(events: DataFrame, keys: list[str], columns: list[str], duration: str, **kw) -> DataFrame:
    completion = kw.get("completion", True)
    listeners = kw.get("listeners", "unique_listeners")
    skips = kw.get("skips", True)
    grouped = tumbling_window(events, duration).groupBy("window_start", "window_end", *keys)
    stats = grouped.agg(*play_measures(listeners, completion, skips))
    stats = finish_measures(stats, completion=completion, skip_rate=kw.get("skip_rate", False))
    return stats.select(*columns)


def artist_window_stats(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Per window and (artist_id, artist_name): plays, listeners, completion, skips, skip rate."""
    cols = ["window_start", "window_end", *ARTIST_KEYS, "play_count", "unique_listeners",
            "avg_completion_rate", "skip_count", "skip_rate"]
    return _window_stats(events, ARTIST_KEYS, cols, duration, skip_rate=True)


def track_window_stats(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Per window and (track_id, track_name, artist_name): plays, listeners, completion, skips."""
    cols = ["window_start", "window_end", *TRACK_KEYS, "play_count", "unique_listeners",
            "avg_completion_rate", "skip_count"]
    return _window_stats(events, TRACK_KEYS, cols, duration)


def device_country_window_stats(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Per window and (device, country): plays and distinct users."""
    cols = ["window_start", "window_end", *DEVICE_KEYS, "play_count", "unique_users"]
    return _window_stats(events, DEVICE_KEYS, cols, duration, listeners="unique_users",
                         completion=False, skips=False)


def track_skip_rate(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Per window and track: plays, skips and skip rate."""
    cols = ["window_start", "window_end", *TRACK_KEYS, "play_count", "skip_count", "skip_rate"]
    return _window_stats(events, TRACK_KEYS, cols, duration, listeners=None, completion=False,
                         skip_rate=True)


def hourly_artist_rollup(events: DataFrame) -> DataFrame:
    """Per hour and artist, with listeners counted over the hour, not summed from windows."""
    stats = artist_window_stats(events, "1 hour")
    return stats.withColumnRenamed("window_start", "hour_start").drop("window_end")


def daily_country_listeners(events: DataFrame) -> DataFrame:
    """Per UTC day and country: plays, distinct listeners and listened milliseconds."""
    dated = events.filter(F.col("event_time").isNotNull()).withColumn(
        "day", F.to_date(F.col("event_time"))
    )
    return dated.groupBy("day", "country").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.col("user_id")).alias("listeners"),
        F.coalesce(F.sum(F.col("played_ms").cast("long")), F.lit(0).cast("long")).alias("listened_ms"),
    )
