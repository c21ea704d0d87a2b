"""Tracks found by their names, for plays whose track id the catalog doesn't know.

Live versions, remasters and imports come under ids of their own, but with
much the same name and the same artist. Names are compared by the words they
share. An artist may have very many tracks, and missing artists share one
placeholder name, so tracks aren't compared one by one: two names that share
half of their words share one of their rarest words, and only names with such
a word in common are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Share of the words of either name that both have to hold.
MIN_SIMILARITY = 0.5


def folded(text: Column) -> Column:
    """The text without accents, case and surrounding spaces, for comparing names."""

    # Defined in here so that it travels with the job and executors need no copy of this package.
    def fold(texts: pd.Series) -> pd.Series:
        def plain(text: str | None) -> str | None:
            if text is None:
                return None
            return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn").lower().strip()

        return texts.map(plain)

    return F.pandas_udf(fold, "string")(text)


def with_name_words(names: DataFrame) -> DataFrame:
    """Adds `artist`, the folded artist_name, and `words`, the distinct words of the folded track_name in order."""
    plain = names.withColumn("artist", folded(F.col("artist_name"))).withColumn("words", folded(F.col("track_name")))
    return plain.withColumn("words", F.array_sort(F.array_distinct(F.regexp_extract_all("words", F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)))))


def rarest_words(names: DataFrame, uses: DataFrame) -> DataFrame:
    """Each name (artist, words) with just so many of its rarest words that it shares one with every similar name."""
    each = names.withColumn("word", F.explode("words")).join(uses, ["artist", "word"], "left")
    order = Window.partitionBy("artist", "words").orderBy(F.coalesce("uses", F.lit(0)), "word")
    enough = F.size("words") - F.ceil(MIN_SIMILARITY * F.size("words")) + 1
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= enough).drop("rank", "uses")


def similar_tracks(asked: DataFrame, tracks: DataFrame) -> DataFrame:
    """The most similar track of the same artist for each name in `asked` (artist, words), with the similarity.

    `tracks` has track_id, artist and words. Of equally similar tracks the one
    with the smallest id is taken. Names without a similar track are left out.
    """
    names = tracks.where(F.size("words") > 0).groupBy("artist", "words").agg(F.min("track_id").alias("matched_track_id"))
    uses = names.withColumn("word", F.explode("words")).groupBy("artist", "word").agg(F.count(F.lit(1)).alias("uses"))
    offered = rarest_words(names, uses).withColumnRenamed("words", "track_words")
    pairs = rarest_words(asked.select("artist", "words").distinct(), uses).join(offered, ["artist", "word"])
    similarity = F.size(F.array_intersect("words", "track_words")) / F.size(F.array_union("words", "track_words"))
    scored = pairs.withColumn("similarity", similarity).where(F.col("similarity") >= MIN_SIMILARITY)
    best = scored.groupBy("artist", "words").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "matched_track_id")).alias("best"))
    return best.select("artist", "words", "best.matched_track_id", (-F.col("best.distance")).alias("similarity"))


def resolve_unknown_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tracks of events whose id isn't in the catalog, with their plays and the catalog track that their names mean.

    `catalog` has track_id, track_name and artist_name, and may name a track
    more than once. The match and its similarity are null where no track of
    the artist shares half of the words, and for null names.
    """
    counted = events.where("track_id IS NOT NULL").groupBy("track_id", "track_name", "artist_name").agg(F.count(F.lit(1)).alias("plays"))
    unknown = with_name_words(counted.join(catalog.select("track_id").distinct(), "track_id", "left_anti"))
    found = similar_tracks(unknown.where(F.size("words") > 0), with_name_words(catalog))
    return unknown.join(found, ["artist", "words"], "left").select("track_id", "track_name", "artist_name", "plays", "matched_track_id", "similarity")
