"""Command line: list the jobs, run one over stored tables, or start a live job.

    python -m cadence list
    python -m cadence run artist_window_stats --tables /data/tables --out /data/marts/artist_windows
    python -m cadence stream windows --kafka broker:9092 --out /data/live
    python -m cadence stream raw --messages /data/messages --out /data/raw

A live job fills the tables of the raw and streaming layers under --out. It runs
until it is stopped, and goes on from there when it is started again with the
same --out. With --once it ends when it has read what is there.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadence.plans import analytics, catalog, events, marts, raw, streams, windows
from cadence.session import apply_scale_settings, use_utc
from cadence.sources.sinks import create_tables
from cadence.streaming.jobs import BOUNDED, LIVE, await_all
from cadence.streaming.pipeline import run_window_pipeline, start_raw_landing
from cadence.streaming.sources import read_kafka_stream, read_message_file_stream

# Raw landing writes when this many messages wait, or after half a minute.
FLUSH_ROWS = 1_000_000

MODULES = (windows, events, analytics, catalog, raw, marts, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of `cadence.plans`: public functions taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def run_live(spark: SparkSession, job: str, messages: Callable[[], DataFrame], out: str, once: bool) -> None:
    """Fills the window tables ('windows') or the table of whole messages ('raw') until the streams end or fail."""
    use_utc(spark)
    trigger, tables = BOUNDED if once else LIVE, create_tables(spark, out)
    if job == "windows":
        run_window_pipeline(spark, messages, out, trigger=trigger, tables=tables)
    else:
        await_all([start_raw_landing(messages(), tables["play_events"], out, trigger=trigger)], live=not once)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cadence", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding play_messages.parquet and the other tables")
    run.add_argument("--out", required=True, help="new folder for the result; it must not exist")
    stream = sub.add_parser("stream", help="start a live job, or go on with it")
    stream.add_argument("job", choices=["windows", "raw"], help="window tables, or whole messages as raw documents")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the cluster that holds the play-events topic")
    source.add_argument("--messages", help="folder to which Parquet files of messages are added")
    stream.add_argument("--out", required=True, help="folder for the tables and their checkpoints")
    stream.add_argument("--once", action="store_true", help="end after reading what has arrived")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.command == "stream":
        spark = SparkSession.builder.appName(f"cadence-{args.job}").getOrCreate()
        apply_scale_settings(spark)

        def messages() -> DataFrame:
            if args.messages:
                return read_message_file_stream(spark, args.messages)
            flush = FLUSH_ROWS if args.job == "raw" and not args.once else None
            return read_kafka_stream(spark, args.kafka, starting_offsets="earliest", flush_rows=flush)

        run_live(spark, args.job, messages, args.out, args.once)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see `python -m cadence list`")
    spark = SparkSession.builder.appName(f"cadence-{args.job}").getOrCreate()
    apply_scale_settings(spark)
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
