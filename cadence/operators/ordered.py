"""Running totals over a whole table without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.ordering import count_at_most
from cadence.session import shared_root

MAX_SLICES = 65536


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str, slices: int | None = None) -> DataFrame:
    """Adds `out_col`, the sum of `value_col` over all rows up to this one in `order_col` order.

    The rows are cut into slices of about equal size at approximate quantiles
    of `order_col` (only the cut points reach the driver); each slice sums
    within itself and adds the totals of the slices before it, taken from a
    one-row-per-slice table. `order_col` should be unique.
    """
    spark = df.sparkSession
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    n = max(1, min(MAX_SLICES, n))
    key = F.col(order_col).cast("double")
    cuts = []
    if n > 1:
        found = df.select(key.alias("_k")).approxQuantile("_k", [i / n for i in range(1, n)], 1.0 / (10 * n))
        cuts = sorted(c for c in found if c is not None)
    sliced = df.withColumn("_slice", count_at_most(cuts, key))
    upto = Window.partitionBy("_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_local", F.sum(value_col).over(upto)).withColumn(
        "_slice_total", F.sum(value_col).over(Window.partitionBy("_slice"))
    )
    # Both the slice table and the rows read this pass: checkpoint it once.
    shared_root(spark)
    local = local.checkpoint(eager=True)
    per_slice = local.groupBy("_slice").agg(F.max("_slice_total").alias("_t"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = per_slice.select("_slice", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"))
    # One row per slice, bounded by MAX_SLICES: safe to broadcast.
    joined = local.join(F.broadcast(before), "_slice")
    return joined.withColumn(out_col, F.col("_before") + F.col("_local")).drop("_slice", "_local", "_slice_total", "_before")


def numbered(df: DataFrame, column: str) -> DataFrame:
    """Rows with a `number` that sorts as `column` does; numbers have gaps. Checkpointed, so that they stay the same."""
    return df.repartitionByRange(column).sortWithinPartitions(column).withColumn("number", F.monotonically_increasing_id()).checkpoint()
