"""What a corpus holds for every context length, from one exact histogram of token counts.

Documents are counted by encoded length. Running sums over that small table
then answer, for any context limit, how many documents fit, how many tokens
are left when longer ones are cut, and which length a given share of the
documents stays below.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns
from cadence.llm.tokens import DOCUMENTS, broadcast_file, library_encoder, shared_encoder, words_of
from cadence.session import shared_root
from cadence.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
# Lengths per band: sums run within bands and over the bands' totals, so no task gets all lengths.
BAND = 1024


def document_lengths(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and n_tokens of every document; a null or empty text has none.

    The tokenizer has to drop white space, so that words can be encoded one by one.
    """
    model = broadcast_file(documents.sparkSession, tokenizer_path)

    def work(ids, texts):
        encoded = shared_encoder(model, library_encoder)(words_of(texts))
        return [ids, pc.cast(pc.list_value_length(encoded), pa.int64())]

    return map_columns(documents.select("doc_id", "text"), {"doc_id": "long", "n_tokens": "long"}, work, arrow=True, rows=DOCUMENTS)


def context_table(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, each read as a context limit.

    `lengths` needs n_tokens. Columns: context_limit; documents of exactly that
    length; documents_longer; tokens_longer, what the longer ones hold in all;
    truncated_tokens, the corpus total when longer documents are cut to the
    limit; and share_fitting, the share of documents of at most that length.
    An empty input gives no rows. The histogram, one row per length, is saved
    under the shared checkpoint folder, so documents are measured once.
    """
    shared_root(lengths.sparkSession)
    histogram = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents")).checkpoint()
    histogram = histogram.withColumn("band", F.floor(F.col("n_tokens") / BAND)).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    longer = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = histogram.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "band",
        F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(everywhere).alias("all_documents"),
        F.sum("t").over(everywhere).alias("all_tokens"),
    )
    inside = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = histogram.withColumn("documents_inside", F.coalesce(F.sum("documents").over(inside), F.lit(0))).withColumn(
        "tokens_inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    )
    documents_longer = F.col("documents_above") + F.col("documents_inside")
    tokens_longer = F.col("tokens_above") + F.col("tokens_inside")
    return summed.join(bands, "band").select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        documents_longer.alias("documents_longer"),
        tokens_longer.alias("tokens_longer"),
        (F.col("all_tokens") - tokens_longer + F.col("n_tokens") * documents_longer).alias("truncated_tokens"),
        (1 - documents_longer / F.col("all_documents")).alias("share_fitting"),
    )


def length_at_share(table: DataFrame, share: float) -> int | None:
    """The smallest length that at least `share` of the documents don't exceed; null for no documents."""
    return table.where(F.col("share_fitting") >= share - 1e-12).agg(F.min("context_limit")).first()[0]


def tokens_at_limit(table: DataFrame, limit: int) -> int:
    """The corpus total when every document is cut to `limit` tokens, also for limits no document has."""
    longer = F.col("context_limit") > limit
    kept = F.when(longer, F.lit(limit)).otherwise(F.col("context_limit"))
    return table.agg(F.coalesce(F.sum(kept * F.col("documents")), F.lit(0))).first()[0]


def context_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The context table of all documents, with the tokenizer in `tokenizer_dir` (by default that of TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return context_table(document_lengths(read_table(spark, tables_dir, "documents"), path))
