"""Batch readers of the stored tables.

Every reader names its columns so that Parquet scans read only what a job
uses; Catalyst prunes further and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "play_messages"
LANDED = "landed_events"
CATALOG = "catalog_entries"
CHART = "chart_pages"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table `name` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads a scan that yields fewer partitions than cores (one large row group, say).

    JSON decoding is the costly step of every job, so it should use all
    cores. A large table already has a split per file or row group and is
    returned unchanged; only a narrow scan pays the extra shuffle.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored play-events messages: key, value, topic, partition, offset, timestamp, timestampType."""
    return spread(read_table(spark, tables_dir, MESSAGES))


def read_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landing table: raw_data text and consumed_at."""
    return spread(read_table(spark, tables_dir, LANDED))


def read_catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog snapshot elements: path, entry_no and the track fields with their aliases."""
    return read_table(spark, tables_dir, CATALOG)


def read_chart_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored chart service responses: fetched_at, page, status, body."""
    return read_table(spark, tables_dir, CHART)
