"""Token ids of a corpus in Parquet files laid out for partial reads.

One row per document, in ascending doc_id order over all files: doc_id,
n_tokens and the ids as a list column. Ids repeat a lot, so pages are
dictionary-encoded and fall back to delta encoding where the dictionary grows
too large. Small row groups and pages with their indexes let a reader fetch a
range of documents, or only the lengths, without the rest of the ids.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns
from cadence.llm.tokens import DOCUMENTS, broadcast_file, library_encoder, shared_encoder, words_of
from cadence.session import new_run_dir
from cadence.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# The second writer version brings delta encoding; page indexes are always written.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 20),
    "compression": "zstd",
}


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encodes every document, appends `end_id`, and writes the ids to a new folder.

    `documents` needs doc_id (unique) and text; other columns are ignored.
    Null and empty texts hold the end id alone. The tokenizer has to drop
    white space, so that words can be encoded one by one. Documents are dealt
    out by ranges of doc_id and sorted, so the files follow each other.
    """
    model = broadcast_file(documents.sparkSession, tokenizer_path)

    def work(ids, texts):
        encoded = shared_encoder(model, library_encoder)(words_of(texts))
        bounds = np.asarray(encoded.offsets)
        ended = np.insert(np.asarray(encoded.values), bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds), dtype=np.int32)
        return [ids, pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(bounds, ended)]

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = map_columns(ordered, {"doc_id": "long", "n_tokens": "long", "ids": "array<int>"}, work, arrow=True, rows=DOCUMENTS)
    encoded.write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens and ids; a filter on doc_id skips row groups and pages, and unread columns stay on disk."""
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(path)


def with_start(tokens: DataFrame, file: str = "file") -> DataFrame:
    """Adds `start`, the number of ids in all documents before this one.

    Every file holds a range of documents, so a running total per file and
    one over the files' totals suffice. `file` names the column with the file.
    """
    within = Window.partitionBy(file).orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    files = tokens.groupBy(file).agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total"))
    offsets = files.select(file, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    local = tokens.withColumn("local", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return local.join(offsets, file).withColumn("start", F.col("offset") + F.col("local")).drop("offset", "local")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """doc_id, file, n_tokens and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def work(ids, files, lists):
        values, bounds = np.asarray(lists.flatten()).astype("<u4"), np.asarray(lists.offsets) - lists.offsets[0].as_py()
        sums = [zlib.crc32(values[start:end]) for start, end in zip(bounds, bounds[1:])]
        return [ids, files, pa.array(np.diff(bounds), pa.int64()), sums]

    output = {"doc_id": "long", "file": "string", "n_tokens": "long", "ids_crc32": "long"}
    return map_columns(tokens.select("doc_id", "file", "ids"), output, work, arrow=True)


def token_file_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the documents' token files under the shared folder, reads them back, and returns each document's place and checksum.

    The tokenizer files are looked for in `tokenizer_dir`, by default the
    folder in the environment variable TOKENIZER_DIR.
    """
    path = new_run_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    stored = read_token_files(spark, path).withColumn("file", F.col("_metadata.file_path"))
    return with_start(with_checksum(stored)).select("doc_id", "start", "n_tokens", "ids_crc32")
