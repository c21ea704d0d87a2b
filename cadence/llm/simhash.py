"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into blocks. Two of them that differ in at most two bits
agree on at least three of five blocks, so pairs are looked for only among
fingerprints equal in three blocks, and each pair found is checked by its
Hamming distance. Equal fingerprints are one node from the start, however many
documents share them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns
from cadence.llm.components import component_of
from cadence.session import shared_root
from cadence.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
# A block shared by more fingerprints than this isn't compared pair by pair.
PAIRWISE_LIMIT = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    Words are runs of non-space characters with A-Z lower-cased. Shingles are
    hashed with XXH64, seed 42, repeats included. A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - size].tolist()]
    stops = (ends[size - 1:] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[start:stop], SEED) for start, stop in zip(starts, stops)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    ones = np.ones(len(bits), np.float32) @ bits if len(bits) < 1 << 23 else bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed long."""

    def work(ids, texts):
        marks = np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64)
        return [ids, marks.view(np.int64)]

    return map_columns(documents.select("doc_id", "text"), {"doc_id": "long", "fingerprint": "long"}, work)


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def block_masks(max_bits: int) -> list[int]:
    """Masks that each keep three blocks (or one, for equal fingerprints), so that close pairs agree under one of them."""
    count = max_bits + 3
    edges = [BITS * i // count for i in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [signed(sum(kept)) for kept in combinations(blocks, count - max_bits)]


def flipped(mark: Column, bits: int) -> Column:
    """The fingerprint and every variant of it with up to `bits` bits flipped."""
    flips = [signed(sum(1 << i for i in chosen)) for n in range(bits + 1) for chosen in combinations(range(BITS), n)]
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: mark.bitwiseXOR(flip))


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between nodes whose fingerprints differ in at most `max_bits` bits.

    `marks` has one row per distinct fingerprint: fingerprint and node. Links
    (a, b) connect exactly the nodes that close pairs connect, though for
    crowded blocks not every close pair is listed: fingerprints of a block with
    more than `PAIRWISE_LIMIT` members meet on their variants instead. Two
    fingerprints differ in at most 2n bits if and only if flipping up to n
    bits in each can make them equal, so linking the nodes of each variant to
    its smallest node loses no connection, and the work grows with the number
    of members, not its square. `max_bits` has to be even for that.
    """
    if max_bits % 2:
        raise ValueError("max_bits has to be even")
    masks = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(mask).alias("mask")) for i, mask in enumerate(block_masks(max_bits))])
    blocks = marks.select("fingerprint", "node", F.explode(masks).alias("m")).select(
        "fingerprint", "node", F.col("m.part").alias("part"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("block")
    )
    sizes = blocks.groupBy("part", "block").count().where("count > 1")
    shared = blocks.join(sizes, ["part", "block"])
    shared = shared.checkpoint()
    few = shared.where(F.col("count") <= PAIRWISE_LIMIT)
    left = few.select("part", "block", F.col("fingerprint").alias("x"), F.col("node").alias("a"))
    right = few.select("part", "block", F.col("fingerprint").alias("y"), F.col("node").alias("b"))
    close = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits
    pairs = left.join(right, ["part", "block"]).where((F.col("a") < F.col("b")) & close).select("a", "b")
    crowded = shared.where(F.col("count") > PAIRWISE_LIMIT).select("fingerprint", "node").distinct()
    variants = crowded.select("node", F.explode(flipped(F.col("fingerprint"), max_bits // 2)).alias("variant"))
    least = variants.groupBy("variant").agg(F.min("node").alias("b"), F.max("node").alias("top")).where("b < top")
    return pairs.union(variants.join(least, "variant").where("node != b").select(F.col("node").alias("a"), "b")).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents that fingerprint links connect, directly or through others.

    `documents` needs doc_id (unique) and text; other columns are ignored.
    Returns doc_id, fingerprint (signed long) and component_id, the smallest
    doc_id of the group. Null, empty and blank texts share fingerprint 0 and
    are linked like any others.
    """
    shared_root(documents.sparkSession)
    marked = with_fingerprints(documents, shingle_words).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = component_of(fingerprint_links(nodes, max_bits)).withColumnRenamed("id", "node")
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hex and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group, with all its columns."""
    firsts = near_duplicate_groups(documents).where("doc_id = component_id").select("doc_id")
    return documents.join(firsts, "doc_id", "left_semi").select(documents.columns)
