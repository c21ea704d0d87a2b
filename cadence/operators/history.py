"""The track dimension with history: every version of a track, with the dates between which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.catalog import normalize_entries, unique_tracks

VERSION_VALUES = ["track_name", "artist_id", "artist_name", "duration_ms"]
HISTORY_COLUMNS = ["track_id", "valid_from", "valid_to", *VERSION_VALUES]
SNAPSHOT_PATH = r"^tracks/([0-9]{4}-[0-9]{2}-[0-9]{2})/tracks\.json\z"


def dated_tracks(entries: DataFrame) -> DataFrame:
    """The tracks of each dated snapshot, normalised, one row per snapshot and track (smallest entry_no)."""
    date = F.try_to_date(F.regexp_extract("path", SNAPSHOT_PATH, 1), "yyyy-MM-dd")
    given = normalize_entries(entries).where(~F.col("generated")).withColumn("snapshot", date).where("snapshot IS NOT NULL")
    keyed = given.select(F.struct("snapshot", "track_id").alias("track_id"), "entry_no", *VERSION_VALUES)
    return unique_tracks(keyed).select("track_id.snapshot", "track_id.track_id", *VERSION_VALUES)


def snapshot_dates(entries: DataFrame) -> DataFrame:
    """Each dated snapshot with its number and the date of the next, from the few different paths."""
    date = F.try_to_date(F.regexp_extract("path", SNAPSHOT_PATH, 1), "yyyy-MM-dd")
    order = Window.orderBy("snapshot")
    return entries.select("path").distinct().select(date.alias("snapshot")).where("snapshot IS NOT NULL").distinct().select(
        "snapshot", F.row_number().over(order).alias("number"), F.lead("snapshot").over(order).alias("next_snapshot"))


def track_history(entries: DataFrame) -> DataFrame:
    """Every version of every track, from all snapshots at once.

    A version is a run of successive snapshots that hold the track with the
    same values. Runs are found along one track's snapshots: the number of the
    snapshot less the row's place among rows with the same values stays equal
    within a run.
    """
    tracks = dated_tracks(entries).join(F.broadcast(snapshot_dates(entries)), "snapshot")
    alike = Window.partitionBy("track_id", *VERSION_VALUES).orderBy("number")
    runs = tracks.withColumn("run", F.col("number") - F.row_number().over(alike)).groupBy("track_id", *VERSION_VALUES, "run").agg(
        F.min("snapshot").alias("valid_from"), F.max_by("next_snapshot", "number").alias("valid_to"))
    return runs.select(*HISTORY_COLUMNS)


def changed_versions(history: DataFrame, entries: DataFrame, snapshot: dt.date) -> DataFrame:
    """The rows that a new snapshot adds to a history or changes in it: versions that end with it, and new ones.

    `history` must know all older snapshots and none from this date on;
    `entries` are the new snapshot's. Only versions still open are compared.
    """
    current = history.where("valid_to IS NULL").select(F.col("track_id").alias("known_id"), "valid_from", F.struct(*VERSION_VALUES).alias("known"))
    new = dated_tracks(entries).where(F.col("snapshot") == F.lit(snapshot)).select("track_id", F.struct(*VERSION_VALUES).alias("values"))
    both = current.join(new, F.col("known_id") == F.col("track_id"), "full").where(~F.col("known").eqNullSafe(F.col("values")))
    date = F.lit(snapshot)
    ended = both.where("known IS NOT NULL").select(F.col("known_id").alias("track_id"), "valid_from", date.alias("valid_to"), "known.*")
    begun = both.where("values IS NOT NULL").select("track_id", date.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "values.*")
    return ended.unionByName(begun).select(*HISTORY_COLUMNS)
