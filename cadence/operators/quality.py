"""Data-quality rules and lateness analysis of the event stream."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.ordering import count_at_most
from cadence.functions.timeparse import is_strict_iso_instant
from cadence.operators.events import has_id
from cadence.operators.windows import tumbling_window
from cadence.schema import KNOWN_DEVICES, LATENESS_SECONDS, WINDOW, WINDOW_SECONDS
from cadence.session import shared_root

log = logging.getLogger(__name__)

RULES = [
    "unparseable", "missing_id", "repeated_id", "unknown_device", "bad_country",
    "bad_time", "rate_out_of_range", "skip_mismatch",
]


def unknown_device(device: Column) -> Column:
    return F.coalesce(~device.isin(*KNOWN_DEVICES), F.lit(True))


def bad_country(country: Column) -> Column:
    return F.coalesce(~country.rlike(r"^[A-Z]{2}\z"), F.lit(True))


def rate_out_of_range(rate: Column) -> Column:
    return F.coalesce((rate < 0) | (rate > 1) | F.isnan(rate), F.lit(False))


def skip_mismatch(skipped: Column, played: Column, duration: Column) -> Column:
    """skipped disagrees with stopping before 80% of the track (checked in integers)."""
    applies = skipped.isNotNull() & played.isNotNull() & (duration > 0)
    early = played.cast("long") * 5 < duration.cast("long") * 4
    return F.coalesce(applies & (skipped != early), F.lit(False))


def check_event_quality(decoded: DataFrame) -> DataFrame:
    """Violations per rule, in one pass over decoded messages.

    `decoded` holds every message with `is_event` and the typed fields (see
    `decode_messages`). 'unparseable' looks at every row, 'repeated_id' at
    events with an id, the other rules at every event.
    """
    ev = F.col("is_event")
    with_id = ev & has_id(F.col("event_id"))
    stats = decoded.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ev).alias("events"),
        F.count_if(~ev).alias("unparseable"),
        F.count_if(ev & ~has_id(F.col("event_id"))).alias("missing_id"),
        F.count_if(with_id).alias("with_id"),
        F.count_distinct(F.when(with_id, F.col("event_id"))).alias("distinct_ids"),
        F.count_if(ev & unknown_device(F.col("device"))).alias("unknown_device"),
        F.count_if(ev & bad_country(F.col("country"))).alias("bad_country"),
        F.count_if(ev & ~is_strict_iso_instant(F.col("timestamp"))).alias("bad_time"),
        F.count_if(ev & rate_out_of_range(F.col("completion_rate"))).alias("rate_out_of_range"),
        F.count_if(ev & skip_mismatch(F.col("skipped"), F.col("played_ms"), F.col("duration_ms"))).alias("skip_mismatch"),
    )
    checked = {r: "events" for r in RULES}
    checked.update(unparseable="rows", repeated_id="with_id")
    violations = {r: F.col(r) for r in RULES}
    violations["repeated_id"] = F.col("with_id") - F.col("distinct_ids")
    per_rule = F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(checked[r]).alias("checked"), violations[r].alias("violations"))
        for r in RULES
    ])
    return stats.select(F.inline(per_rule)).select(
        "rule", F.col("checked").cast("long"), F.col("violations").cast("long")
    )


def enforce_quality(report: DataFrame, thresholds: dict[str, float], fail: bool = False) -> list[str]:
    """Compares each rule's violation share with the user's threshold.

    The report has one row per rule, so collecting it is safe. Breaches are
    logged as warnings, or raised when `fail` is set; they are also returned.
    """
    breaches = []
    for row in report.collect():
        limit = thresholds.get(row["rule"])
        if limit is None or not row["checked"]:
            continue
        share = row["violations"] / row["checked"]
        if share > limit:
            breaches.append(f"{row['rule']}: {row['violations']} of {row['checked']} ({share:.4f} > {limit})")
    for b in breaches:
        log.warning("quality rule breached: %s", b)
    if fail and breaches:
        raise ValueError("quality rules breached: " + "; ".join(breaches))
    return breaches


def window_quality_counts(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Per 5-minute window: events and the per-event rule violations.

    Groups on the window struct of event_time, so on a watermarked stream the
    counts are emitted once per closed window.
    """
    counts = events.groupBy(F.window("event_time", duration).alias("window")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~has_id(F.col("event_id"))).alias("missing_id"),
        F.count_if(unknown_device(F.col("device"))).alias("unknown_device"),
        F.count_if(bad_country(F.col("country"))).alias("bad_country"),
        F.count_if(rate_out_of_range(F.col("completion_rate"))).alias("rate_out_of_range"),
    )
    return counts.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "events", "missing_id", "unknown_device", "bad_country", "rate_out_of_range",
    )


ARRIVAL_ORDER = ["arrival_time", "partition", "offset"]
MAX_SLICES = 65536


def arrival_cuts(arrivals: DataFrame, slices: int) -> list[float]:
    """slices-1 cut points that split `arrival_time` into ranges of about equal row counts.

    Approximate quantiles over the one arrival column (a narrow scan, no
    decoding); only the cut points reach the driver.
    """
    if slices <= 1:
        return []
    keyed = arrivals.select(F.unix_micros(F.col("arrival_time")).cast("double").alias("_us"))
    cuts = keyed.approxQuantile("_us", [i / slices for i in range(1, slices)], 1.0 / (10 * slices))
    return sorted(c for c in cuts if c is not None)


def _slice_count(events: DataFrame, slices: int | None) -> int:
    """Slices requested, else the larger of the shuffle width and four per core."""
    spark = events.sparkSession
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return max(1, min(MAX_SLICES, n))


def with_arrival_watermark(events: DataFrame, lateness_seconds: int = LATENESS_SECONDS,
                           window_seconds: int = WINDOW_SECONDS, slices: int | None = None,
                           arrivals: DataFrame | None = None) -> DataFrame:
    """Adds `watermark` and `late` as a stream receiving one event at a time would see them.

    W is the greatest event_time among events strictly earlier in arrival
    order (arrival_time, partition, offset); watermark = W minus the lateness;
    a row is late when its window ends at or before the watermark.

    The running maximum is computed without one global sort task: events are
    cut into arrival-time slices of about equal size (`arrival_cuts`, from
    `arrivals` if given, a cheaper source of the same arrival times), each
    slice takes the maximum of all earlier slices from a small per-slice
    table and adds its own running maximum. Slice ids come from the data,
    so every branch of the plan agrees on them.
    """
    cuts = arrival_cuts(arrivals if arrivals is not None else events, _slice_count(events, slices))
    arrival_us = F.unix_micros(F.col("arrival_time")).cast("double")
    ordered = events.withColumn("_slice", count_at_most(cuts, arrival_us))
    within = Window.partitionBy("_slice").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_slice")
    running = ordered.withColumn("_within", F.max("event_time").over(within)).withColumn(
        "_slice_max", F.max("event_time").over(whole)
    )
    # Both the per-slice table and the rows read this pass; a reliable
    # checkpoint of it (in the shared checkpoint folder) keeps the events from
    # being decoded twice. Callers select only the columns they need first.
    shared_root(events.sparkSession)
    running = running.checkpoint(eager=True)
    per_slice = running.groupBy("_slice").agg(F.max("_slice_max").alias("_slice_max"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = per_slice.select("_slice", F.max("_slice_max").over(earlier).alias("_before"))
    # One row per slice: bounded by the slice count, so broadcasting it is safe.
    joined = running.join(F.broadcast(before), "_slice", "left")
    top = F.greatest(F.col("_within"), F.col("_before"))
    watermark = top - F.make_dt_interval(secs=F.lit(lateness_seconds))
    window_end_us = (F.floor(F.unix_micros("event_time") / F.lit(window_seconds * 1_000_000)) + 1) * F.lit(window_seconds * 1_000_000)
    late = F.coalesce(window_end_us <= F.unix_micros(watermark), F.lit(False))
    return joined.withColumn("watermark", watermark).withColumn("late", late).drop(
        "_slice", "_within", "_before", "_slice_max")


def late_window_corrections(flagged: DataFrame, keys: list[str]) -> DataFrame:
    """Per window and key group: all plays, late plays and what a stream keeps."""
    per = tumbling_window(flagged).groupBy("window_start", *keys).agg(
        F.count(F.lit(1)).alias("batch_plays"),
        F.count_if(F.col("late")).alias("late_rows"),
    )
    return per.filter(F.col("late_rows") > 0).withColumn(
        "streamed_plays", F.col("batch_plays") - F.col("late_rows")
    )


def number_in_arrival_order(events: DataFrame, slices: int | None = None) -> DataFrame:
    """Adds `position`, 1-based, in arrival order (arrival_time, partition, offset).

    Distributed like `with_arrival_watermark`: arrival-time slices, a running
    count within each slice, and the count of all earlier slices from a
    one-row-per-slice table.
    """
    shared_root(events.sparkSession)
    cuts = arrival_cuts(events, _slice_count(events, slices))
    arrival_us = F.unix_micros(F.col("arrival_time")).cast("double")
    ordered = events.withColumn("_slice", count_at_most(cuts, arrival_us))
    within = Window.partitionBy("_slice").orderBy(*ARRIVAL_ORDER)
    local = ordered.withColumn("_local", F.row_number().over(within)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("_slice"))
    ).checkpoint(eager=True)
    per_slice = local.groupBy("_slice").agg(F.max("_n").alias("_n"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = per_slice.select("_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per slice: bounded by the slice count, so broadcasting it is safe.
    joined = local.join(F.broadcast(before), "_slice")
    return joined.withColumn("position", F.col("_before") + F.col("_local")).drop("_slice", "_before", "_local", "_n")
