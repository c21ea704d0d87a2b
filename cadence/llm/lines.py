"""Removal of boilerplate lines: lines that many different sites carry.

Sites per line are estimated with HyperLogLog sketches, which merge like sums,
so a line on a third of all pages is as cheap as any other. Only lines whose
estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

MIN_SITES = 5
# Lines under so many words are often ordinary text, such as a short answer: they have to stand on so many times as many sites.
MIN_LINE_WORDS = 3
SHORT_LINE_FACTOR = 2
SKETCH_BITS = 10
# Estimates within this share of the threshold, or one site, get exact counts: three standard errors of such a sketch.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
WORD = r"[^\x20\x09-\x0D]+"
# Copies of one line meet its entry in so many tasks, however common it is.
SHARES = 32


def text_lines(documents: DataFrame) -> DataFrame:
    """doc_id, source, line_no, a 96-bit key and whether it is short, of every line with a word."""
    lines = documents.select("doc_id", "source", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    long_enough = F.col("line").rlike(rf"{WORD}(?:[\x20\x09-\x0D]+{WORD}){{{MIN_LINE_WORDS - 1}}}")
    return lines.where(F.col("line").rlike(WORD)).select(
        "doc_id", "source", "line_no", F.xxhash64("line").alias("key"), F.hash("line").alias("check"), (~long_enough).alias("short")
    )


def joined_by_line(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The lines whose key is among the `chosen`, with the latter's columns.

    Each chosen key stands once per share and the lines are dealt to the
    shares by document, so the copies of a line that a third of all documents
    carry don't meet in one task.
    """
    dealt = lines.withColumn("share", F.pmod(F.xxhash64("doc_id", "line_no"), F.lit(SHARES)))
    repeated = chosen.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<long>")))
    return dealt.join(repeated, ["key", "check", "share"]).drop("share")


def widespread_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines that at least `min_sites` distinct sources carry (short lines: `SHORT_LINE_FACTOR` times as many), with the smallest doc_id that has each."""
    lines = text_lines(documents)
    spread = lines.groupBy("key", "check").agg(
        F.hll_sketch_agg("source", SKETCH_BITS).alias("sketch"), F.min("doc_id").alias("first_id"), F.count("source").alias("copies"),
        (min_sites * F.when(F.bool_or("short"), SHORT_LINE_FACTOR).otherwise(1)).alias("needed"),
    )
    slack = F.greatest(F.lit(1.0), F.col("needed") * MARGIN)
    estimated = (
        spread.where(F.col("copies") >= F.col("needed"))
        .withColumn("sites", F.hll_sketch_estimate("sketch"))
        .where(F.col("sites") >= F.col("needed") - slack)
        .select("key", "check", "first_id", "needed", "sites")
    )
    near = estimated.where(F.col("sites") <= F.col("needed") + slack).drop("sites")
    exact = joined_by_line(lines, near).groupBy("key", "check", "first_id", "needed").agg(F.count_distinct("source").alias("sites"))
    sure = estimated.where(F.col("sites") > F.col("needed") + slack).select("key", "check", "first_id")
    return sure.union(exact.where(F.col("sites") >= F.col("needed")).select("key", "check", "first_id"))


def without_lines(text: Column, lines: Column, removed: Column) -> Column:
    """The text without the lines at the sorted positions in `removed`: the stretches between them, joined again."""
    before, after = F.concat(F.array(F.lit(-1)), removed), F.concat(removed, F.array(F.size(lines)))
    stretches = F.zip_with(before, after, lambda last, following: F.slice(lines, last + 2, following - last - 1))
    return F.when(removed.isNull(), text).otherwise(F.array_join(F.flatten(stretches), "\n"))


def remove_boilerplate_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Removes lines that at least `min_sites` distinct sources carry.

    `documents` needs doc_id, text and source; a doc_id may only repeat with
    the same text, and each of its rows is returned. Returns its columns with
    the new text, and n_removed_lines. The document with the smallest
    doc_id keeps its copy of the line, so that a document copied to many
    sites survives once. Lines under `MIN_LINE_WORDS` words only go from
    `SHORT_LINE_FACTOR` times as many sources on. Blank lines stay, as do null
    and empty texts; a null source is no site. A text whose lines all go
    becomes empty. A column n_chars gets the new length of changed texts, and
    one named n_removed_lines is replaced.
    """
    doomed = joined_by_line(text_lines(documents), widespread_lines(documents, min_sites)).where("doc_id != first_id")
    removed = doomed.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    # All of a document's own columns travel in one, so that their names can't clash with those needed here.
    whole = documents.select("doc_id", F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"))
    joined = whole.join(removed, "doc_id", "left").withColumn("lines", F.split("document.text", "\n"))
    text = without_lines(F.col("document.text"), F.col("lines"), F.col("removed"))
    changed = {"text": text}
    if "n_chars" in documents.columns:
        kept = F.col("document.n_chars")
        changed["n_chars"] = F.when(F.col("removed").isNull(), kept).otherwise(F.length(text).cast(documents.schema["n_chars"].dataType))
    own = [changed.get(name, F.col("document")[name]).alias(name) for name in documents.columns if name != "n_removed_lines"]
    return joined.select(*own, F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed_lines"))


def line_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its boilerplate lines, and how many it lost."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate_lines(documents).select("doc_id", "text", "n_removed_lines")


def drop_boilerplate_lines(documents: DataFrame) -> DataFrame:
    """The documents without boilerplate lines, with their columns."""
    return remove_boilerplate_lines(documents).select(documents.columns)
