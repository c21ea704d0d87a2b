"""Catalog snapshots stored as files: `<dir>/<date>/tracks.json`, each one JSON array of tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields a snapshot element may carry, main names and aliases.
SNAPSHOT_ELEMENT = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("primary_artist_id", T.StringType()),
    T.StructField("primary_artist_name", T.StringType()),
    T.StructField("artist", T.StringType()),
])


def read_snapshot_files(spark: SparkSession, root: str, file_name: str = "tracks.json") -> tuple[DataFrame, DataFrame]:
    """(entries, paths) of the snapshot files named `file_name` anywhere under `root`.

    Each file is read whole (a snapshot is one JSON array) and its elements
    are numbered from 0, giving rows shaped like the catalog_entries table
    with `path` relative to `root`. `paths` lists every file found, empty ones
    included, so an empty newest snapshot can still be chosen.
    """
    base = root.rstrip("/")
    reader = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
    files = reader.option("pathGlobFilter", file_name).text(base).select(
        F.regexp_replace(F.input_file_name(), rf"^.*?{_escape(base.split('://')[-1])}/", "").alias("path"),
        F.col("value"),
    )
    parsed = files.select("path", F.from_json("value", T.ArrayType(SNAPSHOT_ELEMENT)).alias("_items"))
    entries = parsed.select("path", F.posexplode("_items").alias("entry_no", "_e")).select(
        "path", F.col("entry_no").cast("int"), *[F.col("_e")[f.name].alias(f.name) for f in SNAPSHOT_ELEMENT.fields]
    )
    return entries, files.select("path")


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)
