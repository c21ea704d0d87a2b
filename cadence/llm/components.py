"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import shared_root


def component_of(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    `links` has two long columns, `a` and `b`; order, repeats and self-links
    don't matter. Returns id and component_id for every id that can reach a
    smaller one; the smallest id of a component has no row. Alternates two steps until nothing changes: every id passes
    its smallest neighbour to its larger ones, then to its smaller ones. The
    number of steps grows with the logarithm of the longest chain, and the
    links never outgrow the input. Each step is saved under the shared
    checkpoint folder, so a lost executor costs one step at most.
    """
    shared_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(down, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = inward.union(down.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
