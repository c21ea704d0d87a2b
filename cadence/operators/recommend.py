"""A personal mix for each listener, learned from what all listeners play and skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.ordered import numbered
from cadence.operators.plays import next_track_suggestions
from cadence.session import shared_root

# Tracks that a liked track may suggest, and the length of a mix.
NEIGHBOURS = 50
MIX_LENGTH = 20
# Parts that a listener's candidates are summed and ranked in, so that one who plays very much is several tasks.
LISTENER_PARTS = 4


def listener_tastes(plays: DataFrame) -> DataFrame:
    """How much each listener likes each track they played: above 0 if they heard it out more often than they skipped it."""
    skipped = F.coalesce("skipped", F.lit(False))
    heard = plays.where("user_id IS NOT NULL AND track_id IS NOT NULL").groupBy("user_id", "track_id").agg(
        F.count_if(~skipped).alias("kept"), F.count_if(skipped).alias("skips"))
    return heard.select("user_id", "track_id", (F.log1p("kept") - F.log1p("skips")).alias("liking"))


def recommend_tracks(plays: DataFrame, length: int = MIX_LENGTH, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Tracks that each listener hasn't played yet but will probably like, best first.

    A track that a listener likes speaks for the tracks that listeners go on to
    after it without skipping either. What it says is weighted by how much the
    listener likes it, summed over their tracks, and scaled by the share of a
    candidate's listeners who like it. Each track speaks for a fixed number of
    others, so the work grows with the number of tracks that listeners know, not
    with its square. Suggestions travel to a listener as one list for each liked
    track and are summed there. Returns user_id, position, track_id and score;
    listeners who like nothing, or know all that is suggested, get a shorter mix
    or none.
    """
    shared_root(plays.sparkSession)
    tastes = listener_tastes(plays)
    # One listener more for and one against, so that few listeners decide little.
    tracks = numbered(tastes.groupBy("track_id").agg(
        ((F.count_if(F.col("liking") > 0) + 1) / (F.count(F.lit(1)) + 2)).alias("appeal")), "track_id")
    part = F.pmod("number", F.lit(LISTENER_PARTS)).alias("part")
    candidates = tracks.select(F.col("track_id").alias("next_track_id"), "number", "appeal", part)
    follows = next_track_suggestions(plays.where("NOT coalesce(skipped, false)"), neighbours).join(candidates, "next_track_id")
    lists = follows.groupBy("track_id", "part").agg(F.collect_list(F.struct("number", (F.col("share") * F.col("appeal")).alias("weight"))).alias("said")).select(
        "track_id", "part", F.col("said.number").alias("numbers"), F.col("said.weight").alias("weights"))
    said = tastes.where("liking > 0").join(lists, "track_id").select("user_id", "part", "liking", "numbers", "weights")
    # A track that the listener knows comes without a weight.
    known = tastes.join(tracks, "track_id").select(
        "user_id", part, "liking", F.array("number").alias("numbers"), F.array(F.lit(None).cast("double")).alias("weights"))
    met = said.unionByName(known).repartition("user_id", "part").select(
        "user_id", "part", "liking", F.explode(F.arrays_zip("numbers", "weights")).alias("track"))
    summed = met.groupBy("user_id", "part", F.col("track.numbers").alias("number")).agg(
        F.sum(F.col("liking") * F.col("track.weights")).alias("score"), F.count_if(F.col("track.weights").isNull()).alias("known"))
    # Sums of doubles depend on their order; rounding keeps ties and so the result the same in every run.
    scored = summed.where("known = 0").select("user_id", "part", "number", F.round("score", 9).alias("score"))
    best = scored
    for keys in (["user_id", "part"], ["user_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "number")
        best = best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= length)
    return best.join(tracks.select("number", "track_id"), "number").select("user_id", "position", "track_id", "score")
