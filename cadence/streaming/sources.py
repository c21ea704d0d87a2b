"""Streaming sources with the message envelope of the play-events topic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.schema import LANDED_SCHEMA, MESSAGE_SCHEMA, PLAY_TOPIC


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = PLAY_TOPIC,
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None, flush_rows: int | None = None,
                      flush_interval: str = "30s") -> DataFrame:
    """Subscribes to a topic; rows have the message envelope (key, value, topic, partition, ...).

    `max_offsets_per_trigger` caps each micro-batch; without it a batch takes all
    that has arrived. Set it, if at all, well above what arrives per trigger
    interval, or the stream falls behind the topic. `min_partitions` splits
    topic partitions into more Spark tasks (by default one per core), so a
    topic with few partitions still decodes on every core. With `flush_rows`, a
    trigger starts a micro-batch only when that many messages wait, or when
    `flush_interval` has passed since the last one. Needs the Kafka connector
    on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if flush_rows:
        reader = reader.option("minOffsetsPerTrigger", str(flush_rows)).option("maxTriggerDelay", flush_interval)
    reader = reader.option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
    return reader.load()


def read_message_file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                             max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stored messages (Parquet files in `folder`) as a stream with the same envelope.

    New files are picked up as they appear; `max_files_per_trigger` or
    `max_bytes_per_trigger` caps a micro-batch as the offset cap does for Kafka.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def read_message_table_stream(spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """One stored table of messages as a stream, whether `path` is a single Parquet file or a folder of them.

    The file source takes a plain path for a folder; a pattern that only this
    name matches stands for either.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    return read_message_file_stream(spark, f"{folder}/{{{name}}}", max_bytes_per_trigger=max_bytes_per_trigger)


def read_landed_file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw-layer files (raw_data, consumed_at) as a stream."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def deliver_in_runs(messages: DataFrame, folder: str, hours: int = 6) -> Iterator[str]:
    """Adds a stored topic to `folder` run by run, as messages arrive that are fetched every few hours.

    A run holds the messages that arrived in one block of `hours`, counted from
    midnight UTC, and is complete before its start is yielded. Only the blocks'
    start times pass through the driver. Each run filters the scan by arrival
    time; topics are stored in that order, so it reads little else. For the same
    reason a run comes from few tasks, so it is dealt out anew before it is
    written, and its files can be decoded on all cores.
    """
    seconds = hours * 3600
    block = F.floor(F.unix_seconds("timestamp") / F.lit(seconds)) * seconds
    starts = sorted(row[0] for row in messages.select(block.alias("start")).distinct().collect())
    for start in starts:
        since, until = F.timestamp_seconds(F.lit(start)), F.timestamp_seconds(F.lit(start + seconds))
        messages.where((F.col("timestamp") >= since) & (F.col("timestamp") < until)).hint("rebalance").write.mode("append").parquet(folder)
        yield dt.datetime.fromtimestamp(start, dt.timezone.utc).isoformat()


def replay_in_order(df: DataFrame, folder: str, order_col: str, chunks: int, files_per_chunk: int) -> str:
    """Writes a stored table as `chunks` files in `order_col` order, for a stream to read one per batch.

    The file source takes files by modification time, so the chunks are
    written one after another: chunk i holds the rows between the i-th and
    (i+1)-th approximate quantile of `order_col` (a numeric or timestamp
    column). Only the chunks-1 cut points pass through the driver. Each chunk
    is `files_per_chunk` files, so a stream reading that many files per
    trigger takes one chunk per micro-batch, in order. This costs one scan
    per chunk; it is a replay tool for diagnostics and tests of lateness, not
    a production path. Returns `folder`.
    """
    key = F.col(order_col).cast("double") if dict(df.dtypes)[order_col] not in ("timestamp", "timestamp_ntz") \
        else F.unix_micros(F.col(order_col).cast("timestamp")).cast("double")
    keyed = df.withColumn("_k", key)
    cuts = keyed.approxQuantile("_k", [i / chunks for i in range(1, chunks)], 0.001) if chunks > 1 else []
    edges = [None, *cuts, None]
    for i in range(chunks):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_k") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("_k") < F.lit(hi))
        keyed.filter(cond).drop("_k").repartition(files_per_chunk).write.mode("append").parquet(folder)
    return folder
