"""Writers: retried micro-batches supersede earlier attempts, new runs add, upserts are idempotent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadence.sources.sinks import compact, read_micro_batches, read_upserted, upsert_table, write_micro_batch


def test_retried_batch_supersedes_and_new_run_adds(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert write_micro_batch(batch, 0, table, "run-1") == 2
    write_micro_batch(batch.filter("k = 1"), 0, table, "run-1")
    assert sorted(r["k"] for r in read_micro_batches(spark, table).collect()) == [1]
    write_micro_batch(batch, 0, table, "run-1")
    assert read_micro_batches(spark, table).count() == 2
    write_micro_batch(batch, 0, table, "run-2")
    assert read_micro_batches(spark, table).count() == 4
    assert write_micro_batch(batch.filter("k > 5"), 1, table, "run-1") == 0
    out = read_micro_batches(spark, table)
    assert out.count() == 4 and out.filter(F.col("loaded_at").isNull()).count() == 0


def test_empty_batch_writes_nothing(spark, scratch_dir):
    table = f"{scratch_dir}/never"
    empty = spark.createDataFrame([], "k int")
    assert write_micro_batch(empty, 0, table, "run") == 0
    assert not os.path.exists(table)


def test_upsert_after_partial_write_leaves_exact_rows(spark, scratch_dir):
    table = f"{scratch_dir}/upsert"
    rows = spark.createDataFrame([("d1", "x", 1), ("d1", "y", 2), ("d2", "x", 3)], "day string, key string, n int")
    partial = spark.createDataFrame([("d1", "x", 99), ("d3", "z", 5)], "day string, key string, n int")
    upsert_table(spark, partial, table, ["day", "key"], "day")
    upsert_table(spark, rows, table, ["day", "key"], "day")
    upsert_table(spark, rows, table, ["day", "key"], "day")
    got = sorted(tuple(r) for r in read_upserted(spark, table, ["day", "key"]).select("day", "key", "n").collect())
    assert got == [("d1", "x", 1), ("d1", "y", 2), ("d2", "x", 3), ("d3", "z", 5)]


def test_compaction_writes_current_rows_to_a_new_folder(spark, scratch_dir):
    table = f"{scratch_dir}/batches"
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_micro_batch(batch, 0, table, "run")
    write_micro_batch(batch, 0, table, "run")
    compact(read_micro_batches(spark, table).drop("attempt"), f"{scratch_dir}/compacted", ["query_id", "batch_id"])
    assert spark.read.parquet(f"{scratch_dir}/compacted").count() == 2
    assert spark.read.parquet(table).count() == 4
    try:
        compact(read_micro_batches(spark, table), f"{scratch_dir}/compacted")
        raise AssertionError("an existing folder must not be written over")
    except Exception as err:
        assert "already exists" in str(err) or "PATH_ALREADY_EXISTS" in str(err)


def test_rows_of_one_batch_are_read_without_a_shuffle(spark, scratch_dir):
    write_micro_batch(spark.range(10), 0, f"{scratch_dir}/t", "q")
    joins = [line for line in read_micro_batches(spark, f"{scratch_dir}/t")._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and all("strategy=broadcast" in line for line in joins)
