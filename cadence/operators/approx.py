"""Bounded-memory summaries for dashboards: sketches instead of exact state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.windows import ARTIST_KEYS, tumbling_window
from cadence.schema import WINDOW

# HLL sketch size: 2^12 registers, about 1.6% relative standard error, and
# exact small counts; sketches merge, so windows can be rolled up later.
HLL_LG_K = 12


def listener_sketches(events: DataFrame, keys: list[str] = ARTIST_KEYS, duration: str = WINDOW) -> DataFrame:
    """Per window and key group: exact plays and a mergeable HLL sketch of listeners."""
    return tumbling_window(events, duration).groupBy("window_start", *keys).agg(
        F.count(F.lit(1)).alias("play_count"),
        F.hll_sketch_agg(F.col("user_id"), HLL_LG_K).alias("listeners_sketch"),
    )


def approx_unique_listeners(events: DataFrame, keys: list[str] = ARTIST_KEYS, duration: str = WINDOW) -> DataFrame:
    """Per window and key group: exact plays and estimated distinct listeners."""
    sketches = listener_sketches(events, keys, duration)
    estimate = F.round(F.hll_sketch_estimate(F.col("listeners_sketch"))).cast("long")
    return sketches.select("window_start", *keys, "play_count", estimate.alias("listeners_estimate"))


def approx_completion_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per track id: rated plays and approximate median and 90th percentile of completion rate.

    percentile_approx keeps a mergeable summary per group, so a popular
    track's rates are never gathered in one place; ranks err by at most
    plays / accuracy (0.1% by default), and the summary stays small.
    """
    rated = events.filter(F.col("completion_rate").isNotNull() & ~F.isnan("completion_rate"))
    q = F.percentile_approx(F.col("completion_rate"), [0.5, 0.9], accuracy)
    return rated.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q")).select(
        "track_id", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# Counters a day's heavy-hitter sketch keeps. Its counts are never too low, and
# too high by at most 3.5 times the plays divided by the counters.
TRACKED_ITEMS = 8192


def top_tracks_per_day(events: DataFrame, min_share: float = 0.01, tracked_items: int = TRACKED_ITEMS) -> DataFrame:
    """Tracks with at least `min_share` of a UTC day's events, with estimated play counts.

    Each task sums a day's tracks up in a frequent-items sketch of fixed size,
    and the sketches of a day are merged, so memory doesn't grow with the
    number of tracks. Estimates are never below the true counts and, with the
    default size, at most 0.05% of the day's events above them, so no track
    with the share is missed.
    """
    most = int(1 / min_share) + 1
    dated = events.filter(F.col("event_time").isNotNull()).withColumn("day", F.to_date("event_time"))
    per_day = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("day_events"),
        F.expr(f"approx_top_k(track_id, {2 * most}, {tracked_items}) FILTER (WHERE track_id IS NOT NULL)").alias("top"),
    )
    tracks = per_day.select("day", "day_events", F.explode("top").alias("track"))
    return tracks.filter(F.col("track.count") >= F.col("day_events") * F.lit(min_share)).select(
        "day", F.col("track.item").alias("track_id"), F.col("track.count").alias("plays_estimate")
    )


def rollup_listener_sketches(sketches: DataFrame, keys: list[str] = ARTIST_KEYS, duration: str = "1 hour") -> DataFrame:
    """Merges window listener sketches into longer periods without reading events again.

    Plays add up; the listener sketches are unioned, so a listener active in
    several windows of the period counts once in the estimate.
    """
    period = F.window(F.col("window_start").cast("timestamp"), duration).start.cast("timestamp_ntz")
    merged = sketches.groupBy(period.alias("period_start"), *keys).agg(
        F.sum("play_count").alias("play_count"),
        F.hll_union_agg(F.col("listeners_sketch")).alias("listeners_sketch"),
    )
    estimate = F.round(F.hll_sketch_estimate(F.col("listeners_sketch"))).cast("long")
    return merged.select("period_start", *keys, "play_count", estimate.alias("listeners_estimate"))
