"""Each listener's recently played tracks, kept up to date as plays arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.sinks import read_written_batches, write_micro_batch

RECENT_TRACKS = 50
# Listeners are kept in so many folders, so that a batch with few of them reads few.
BUCKETS = 64

LIST_SCHEMA = "user_id string, tracks array<struct<before: bigint, track_id: string>>, bucket int"


def bucket_of(user: str = "user_id"):
    return F.pmod(F.hash(user), F.lit(BUCKETS)).alias("bucket")


def latest_plays(events: DataFrame) -> DataFrame:
    """The last time each listener played each track.

    An event of a clock that runs ahead, or without a time, counts as played when it arrived.
    """
    played_at = F.least(F.col("event_time"), F.col("arrival_time"))
    return events.where("user_id IS NOT NULL AND track_id IS NOT NULL").groupBy("user_id", "track_id").agg(F.max(F.unix_micros(played_at)).alias("at"))


def newest_tracks(plays: DataFrame, k: int) -> DataFrame:
    """One list per listener of the k tracks played last, the latest first, ties by track."""
    latest = plays.groupBy("user_id", "track_id").agg(F.max("at").alias("at"))
    entry = F.struct((-F.col("at")).alias("before"), "track_id")
    return latest.groupBy("user_id").agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("tracks")).select("user_id", "tracks", bucket_of())


def current_lists(spark: SparkSession, path: str, before_batch: int | None = None, where=None) -> DataFrame:
    """Each listener's list as the latest batch left it, or the latest before a given one."""
    table = read_written_batches(spark, path, spark.createDataFrame([], LIST_SCHEMA), where=where)
    if before_batch is not None:
        table = table.where(F.col("batch_id") < before_batch)
    return table.groupBy("user_id").agg(F.max_by("tracks", "batch_id").alias("tracks"))


def keep_recent_tracks(path: str, query_id: str, k: int = RECENT_TRACKS) -> Callable[[DataFrame, int], None]:
    """A batch writer that merges new plays into the stored lists of the listeners they belong to.

    A list of k tracks is all that has to be remembered: a track that fell off
    can only come back by a newer play. Late plays take their place. A batch
    tried again starts from what earlier batches left, so it changes nothing.
    """

    def write(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        new = latest_plays(events).persist()
        try:
            buckets = [row[0] for row in new.select(bucket_of()).distinct().collect()]
            stored = current_lists(spark, path, batch_id, F.col("bucket").isin(buckets)).join(new.select("user_id").distinct(), "user_id", "left_semi")
            known = stored.select("user_id", F.explode("tracks").alias("t")).select("user_id", "t.track_id", (-F.col("t.before")).alias("at"))
            write_micro_batch(newest_tracks(new.unionByName(known), k), batch_id, path, query_id, partition_by=("bucket",))
        finally:
            new.unpersist()

    return write


def recent_tracks(spark: SparkSession, path: str) -> DataFrame:
    """The stored lists as rows: user_id, position from 1, track_id and played_at."""
    lists = current_lists(spark, path).select("user_id", F.posexplode("tracks").alias("place", "t"))
    return lists.select("user_id", (F.col("place") + 1).cast("int").alias("position"), "t.track_id", F.timestamp_micros(-F.col("t.before")).alias("played_at"))
