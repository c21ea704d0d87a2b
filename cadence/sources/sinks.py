"""Writers: layer tables, idempotent micro-batch writes, upserts and topics.

Every writer takes its destination as an argument and only ever adds files
there. Retries and re-runs are made harmless on the read side: each write is
an attempt (or version) in its own partition, and the readers here keep the
latest attempt of each micro-batch, or the latest version of each key.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

LAYERS = ("raw", "staging", "streaming", "marts")


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 options: dict[str, str] | None = None) -> None:
    """Appends a DataFrame to a table of any Spark format (Parquet by default, JDBC with options)."""
    writer = df.write.format(fmt).mode("append").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "jdbc":
        writer.save()
    else:
        writer.save(path)


def with_loaded_at(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stamps rows with their load time, zoneless UTC; the clock is injectable."""
    stamp = clock if clock is not None else F.current_timestamp().cast("timestamp_ntz")
    return df.withColumn("loaded_at", stamp)


def attempt_stamp() -> str:
    """A stamp that sorts by write time and is unique per write."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_micro_batch(df: DataFrame, batch_id: int, path: str, query_id: str, clock: Column | None = None,
                      fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> int:
    """Writes one micro-batch so that a retried batch supersedes its earlier attempt.

    Empty batches write nothing. Rows are stamped with loaded_at and appended
    under the partition (query_id, batch_id, attempt); `read_micro_batches`
    keeps only the latest attempt of each (query_id, batch_id). A new run has
    a new query id, so it never supersedes another run's rows. Folders of
    `partition_by` columns lie above those of the batches, so that readers of
    a day, say, list that day's batches only. Returns the row count, observed
    during the write rather than by a second pass, and logs it with the batch id.
    """
    if df.isEmpty():
        log.info("batch %s of %s is empty; nothing written", batch_id, query_id)
        return 0
    obs = Observation(f"batch_{query_id}_{batch_id}_{uuid.uuid4().hex[:6]}")
    stamped = (
        with_loaded_at(df, clock)
        .withColumn("query_id", F.lit(query_id))
        .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .withColumn("attempt", F.lit(attempt_stamp()))
    )
    observed = stamped.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.format(fmt).mode("append").partitionBy(*partition_by, "query_id", "batch_id", "attempt").save(path)
    rows = obs.get.get("rows", 0)
    log.info("wrote batch %s of %s: %d rows", batch_id, query_id, rows)
    return rows


def read_micro_batches(spark: SparkSession, path: str, fmt: str = "parquet", where: Column | None = None) -> DataFrame:
    """A micro-batch table as written by `write_micro_batch`, latest attempt of each batch only.

    The latest attempts come from the partition values alone; the table is
    then semi-joined with them, so superseded attempts are never read past
    the file listing. The list of attempts goes to every task: all rows of a
    batch share one key, so a join by shuffle would gather them in one task.
    `where` limits both to some partitions.
    """
    table = spark.read.format(fmt).load(path)
    if where is not None:
        table = table.where(where)
    latest = table.groupBy("query_id", "batch_id").agg(F.max("attempt").alias("attempt"))
    return table.join(F.broadcast(latest), ["query_id", "batch_id", "attempt"], "left_semi")


def _or_empty(read: Callable[[], DataFrame], like: DataFrame) -> DataFrame:
    """What `read` returns, or an empty table like the one given if its folder was never written or holds no files."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return like.sparkSession.createDataFrame([], like.schema)


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A folder of Parquet files, empty if writing `like` left none because it had no rows."""
    return _or_empty(lambda: spark.read.parquet(path), like)


def read_written_batches(spark: SparkSession, path: str, like: DataFrame, where: Column | None = None) -> DataFrame:
    """A micro-batch table, empty if no batch of rows like the ones given has been written."""
    stamped = like.select("*", F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.lit("").alias("query_id"), F.lit(0).cast("long").alias("batch_id"))
    return _or_empty(lambda: read_micro_batches(spark, path, where=where), stamped)


def upsert_table(spark: SparkSession, new_rows: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Upserts rows into a table by `keys`, appending them as a new version.

    Each call appends its rows under (`partition_col`, version); `read_upserted`
    keeps, for every key, the rows of its latest version. Writing again, or
    after a partial earlier write, leaves exactly the latest rows per key, and
    nothing already in the table is rewritten or removed. Rows are gathered by
    `partition_col` first, so that a folder gets a few large files, not one from
    every task.
    """
    version = attempt_stamp()
    (
        new_rows.withColumn("version", F.lit(version)).hint("rebalance", partition_col)
        .write.mode("append").partitionBy(partition_col, "version").parquet(path)
    )


def read_upserted(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of an upserted table: for each key, its latest version's row."""
    table = spark.read.parquet(path)
    latest = table.groupBy(*keys).agg(F.max("version").alias("_latest")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_latest"
    )
    match = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)] + [F.col("version") == F.col("_latest")]
    cond = match[0]
    for c in match[1:]:
        cond = cond & c
    return table.join(latest, cond, "left_semi").drop("version")


def compact(table: DataFrame, out_path: str, partition_by: list[str] | None = None) -> None:
    """Writes the current rows of an append-only table (as `read_micro_batches` or
    `read_upserted` return them) into a new folder; fails if the folder exists.

    The old folder is left as it is, for the owner to retire.
    """
    writer = table.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out_path)


def kafka_producer_options(bootstrap_servers: str) -> dict[str, str]:
    """Producer settings of the play topics: all replicas acknowledge, retries
    are idempotent so they never reorder a user's events, small lingering and
    gzip batches."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.retries": "5",
        "kafka.max.in.flight.requests.per.connection": "5",
        "kafka.linger.ms": "10",
        "kafka.compression.type": "gzip",
    }


def in_topic_order(df: DataFrame, order_by: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """The (topic, key, value) rows with each user's events together in one partition, in the order given.

    A producer sends a partition's rows one after another, so a user's events
    reach the topic in order. Rows without a key have none to keep and are
    spread by their value.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartition(n, "topic", F.coalesce("key", F.sha2("value", 256).cast("binary")))
    return spread.sortWithinPartitions("topic", "key", *order_by).select("topic", "key", "value")


def write_topic(df: DataFrame, bootstrap_servers: str, order_by: tuple[str, ...] = ()) -> None:
    """Publishes (topic, key, value) rows to Kafka, each user's in order; needs the Kafka connector on the classpath."""
    in_topic_order(df, order_by).write.format("kafka").options(**kafka_producer_options(bootstrap_servers)).save()


def write_topic_files(df: DataFrame, path: str, partitions: int | None = None, order_by: tuple[str, ...] = ()) -> None:
    """Writes (topic, key, value) rows as files, one folder per topic, each user's in order within one file."""
    in_topic_order(df, order_by, partitions).write.mode("append").partitionBy("topic").parquet(path)


def write_dimension(df: DataFrame, path: str, key: str) -> DataFrame:
    """Writes a dimension table to a new folder and returns it, unless a key is null or comes twice.

    The check reads what was written, so the rows are computed once and no
    reader of the returned table sees a key that the check didn't.
    """
    df.write.mode("errorifexists").parquet(path)
    table = df.sparkSession.read.parquet(path)
    bad = table.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).orderBy(F.desc("count"), key).limit(5).collect()
    if bad:
        raise ValueError(f"{key} must be unique and present in {path}, but these rows are not: {[tuple(row) for row in bad]}")
    return table


def create_layers(spark: SparkSession, location: str, prefix: str = "music",
                  layers: tuple[str, ...] = LAYERS) -> list[str]:
    """Creates one database per layer under `location`; safe to re-run.

    The session catalog takes one-part names, so the project name is a prefix:
    music_raw, music_staging, music_streaming, music_marts. A custom layer
    name is trimmed and used as given.
    """
    names = []
    for layer in layers:
        name = f"{prefix}_{layer.strip()}" if prefix else layer.strip()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location.rstrip('/')}/{name}'")
        names.append(name)
    return names


# Tables by layer and name. Raw bytes are kept where a value isn't text.
TABLE_DDL = {
    ("raw", "play_events"): "topic STRING, `partition` INT, `offset` BIGINT, raw_text STRING, raw_bytes BINARY, raw_json VARIANT, consumed_at TIMESTAMP_NTZ",
    ("streaming", "agg_artist_plays"):
        "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, artist_id STRING, artist_name STRING, play_count BIGINT, "
        "unique_listeners BIGINT, avg_completion_rate DOUBLE, skip_count BIGINT, skip_rate DOUBLE, loaded_at TIMESTAMP_NTZ",
    ("streaming", "agg_track_plays"):
        "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, track_id STRING, track_name STRING, artist_name STRING, "
        "play_count BIGINT, unique_listeners BIGINT, avg_completion_rate DOUBLE, skip_count BIGINT, loaded_at TIMESTAMP_NTZ",
    ("streaming", "agg_device_stats"):
        "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, device STRING, country STRING, play_count BIGINT, "
        "unique_users BIGINT, loaded_at TIMESTAMP_NTZ",
}


def create_tables(spark: SparkSession, location: str, prefix: str = "music") -> dict[str, str]:
    """Creates the layers, the raw table and the three window tables if absent; returns their full names by name.

    The tables lie at fixed places under `location`. A session with a catalog
    of its own that creates them again finds the rows already there.
    """
    create_layers(spark, location, prefix)
    names = {}
    for (layer, table), columns in TABLE_DDL.items():
        database = f"{prefix}_{layer}"
        names[table] = f"{database}.{table}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {names[table]} ({columns}) USING parquet LOCATION '{location.rstrip('/')}/{database}/{table}'")
    return names
