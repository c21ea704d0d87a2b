"""Artists that share an audience."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.ordered import numbered
from cadence.session import shared_root

# Artists that one task compares with all others.
FEW_ARTISTS = 4096

CLOSEST_SCHEMA = "number long, position int, other long, common_listeners long, similarity double"


def closest_artists(k: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the k most similar artists for each of one group of artists.

    A row is a listener: `own` are the artists of the group that they play,
    `heard` all that they play, and `sizes` how many listeners those have.
    """

    def find(listeners: pa.Table) -> pa.Table:
        own, heard, sizes = (listeners[name].combine_chunks() for name in ("own", "heard", "sizes"))
        numbers, first, heard_at = np.unique(heard.flatten().to_numpy(), return_index=True, return_inverse=True)
        size = sizes.flatten().to_numpy()[first]
        ends = np.cumsum(heard.value_lengths().to_numpy())
        starts = ends - heard.value_lengths().to_numpy()
        played = np.searchsorted(numbers, own.flatten().to_numpy())
        by_artist = np.argsort(played, kind="stable")
        listener = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())[by_artist]
        artists, begin = np.unique(played[by_artist], return_index=True)
        found = []
        for artist, audience in zip(artists, np.split(listener, begin[1:])):
            common = np.zeros(len(numbers), dtype=np.int64)
            for part in np.array_split(audience, len(audience) // 10_000 + 1):
                common += np.bincount(np.concatenate([heard_at[starts[i]:ends[i]] for i in part]), minlength=len(numbers))
            common[artist] = 0
            others = np.flatnonzero(common)
            similarity = common[others] / (size[artist] + size[others] - common[others])
            if len(others) > k:
                near = similarity >= np.partition(similarity, -k)[-k]
                others, similarity = others[near], similarity[near]
            best = np.lexsort((others, -similarity))[:k]
            others = others[best]
            found.append((np.full(len(best), numbers[artist]), np.arange(1, len(best) + 1, dtype=np.int32), numbers[others], common[others], similarity[best]))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["number", "position", "other", "common_listeners", "similarity"])

    return find


def similar_artists(plays: DataFrame, k: int = 10, few: int = FEW_ARTISTS) -> DataFrame:
    """For each artist the k others whose listeners overlap most with its own.

    Similarity is the number of common listeners divided by the number of
    listeners of either artist; ties go to the lesser artist_id. Artists are
    dealt into groups of about `few`. A group gets each of its listeners once,
    with all that they play, so pairs of artists are counted where they meet
    and never shuffled.
    """
    shared_root(plays.sparkSession)
    audience = plays.where("user_id IS NOT NULL AND artist_id IS NOT NULL").select("artist_id", "user_id").distinct()
    artists = numbered(audience.groupBy("artist_id").agg(F.count(F.lit(1)).alias("size")), "artist_id")
    groups = artists.count() // max(few, 1) + 1
    heard = audience.join(artists, "artist_id").groupBy("user_id").agg(F.collect_list(F.struct("number", F.col("size").cast("int").alias("size"))).alias("artists"))
    dealt = heard.select(
        F.col("artists.number").alias("heard"), F.col("artists.size").alias("sizes"),
        F.explode(F.array_distinct(F.transform("artists.number", lambda number: F.pmod(F.hash(number), F.lit(groups))))).alias("group"))
    listeners = dealt.select("group", "heard", "sizes", F.filter("heard", lambda number: F.pmod(F.hash(number), F.lit(groups)) == F.col("group")).alias("own"))
    found = listeners.groupBy("group").applyInArrow(closest_artists(k), CLOSEST_SCHEMA)
    names, other_names = artists.select("number", "artist_id"), artists.select(F.col("number").alias("other"), F.col("artist_id").alias("similar_artist_id"))
    return found.join(names, "number").join(other_names, "other").select(
        "artist_id", "position", "similar_artist_id", "common_listeners", "similarity")
