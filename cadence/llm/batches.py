"""Running a numpy function over the rows of a DataFrame, a few rows at a time."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import cadence

ROWS = 256
SLICE_BYTES = 32 << 20

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<boolean>": pa.list_(pa.bool_()),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application, so that it needn't be installed there."""
    context, folder = spark.sparkContext, os.path.dirname(os.path.abspath(cadence.__file__))
    if context.applicationId not in _shared_with and os.path.isdir(folder):
        archive = os.path.join(tempfile.mkdtemp(prefix="cadence-"), "cadence")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), os.path.basename(folder)))
        _shared_with.add(context.applicationId)


def map_columns(df: DataFrame, output: dict[str, str], work: Callable[..., list], arrow: bool = False, rows: int = ROWS) -> DataFrame:
    """Applies `work` to slices of at most `rows` rows and, on average, 32 MB.

    `work` gets one list per column of `df` and returns one list (or array)
    per column of `output`, whose values are Spark type names. It may return
    more or fewer rows than it got. With `arrow`, it gets Arrow arrays instead
    of lists, for columns of long arrays. Short slices bound a task's memory
    when texts are long.
    """
    share_package(df.sparkSession)
    names = list(output)
    types = [ARROW_TYPES[kind] for kind in output.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, min(rows, SLICE_BYTES * batch.num_rows // max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                made = work(*(part.columns if arrow else [column.to_pylist() for column in part.columns]))
                arrays = [values if isinstance(values, pa.Array) else pa.array(values, type=kind) for values, kind in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in output.items()))
