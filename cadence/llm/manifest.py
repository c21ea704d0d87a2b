"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

Every document is a leaf. The leaves of a language form a binary tree in doc_id
order, and the languages' digests another one, whose top is the digest of the
dataset. A document's proof lists the digests next to its path to the top, so
anyone who holds the top digest can check a single document.

Trees are cut into superblocks of 4096 neighbours. Each superblock is reduced on
its own to one node, the nodes of all superblocks are treated the same way, and
so on to the top. On the way back, the paths above a superblock are cogrouped
with its members, which then finish their own part of the tree, join the two
parts of their proofs and fold them. No task holds more than a superblock.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import share_package
from cadence.operators.catalog import broadcast_if_small
from cadence.session import shared_root

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RECEIVED = "received_"
BLOCK_LEVELS = 12

NODE = "tree string, position long, size long, digest string"
# The nodes beside a path, level by level upwards: a parent is the digest of left, own and right. One of the two is empty, or both.
PATH = "tree string, position long, lefts array<string>, rights array<string>, subroot string, root string"
PROOF = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(columns: dict[str, str]):
    """The digest of a row: for each field its length in bytes, a colon and the value, or a dash for null."""
    parts = []
    for field in FIELDS:
        value = F.col(columns[field]).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's position within its `tree` by `order`, and the tree's size.

    Rows are sorted over all tasks at once; a small table of how many rows of
    each tree each task holds then gives where every run begins.
    """
    placed = (
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id()).checkpoint()
        .withColumn("part", F.shiftright("place", 33))
    )
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    return placed.join(broadcast_if_small(runs), ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def block(height: int):
    return F.shiftright("position", height).alias("block")


def reduced(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The levels of a superblock, from its nodes to the one on top; `size` counts the nodes of the whole tree."""
    levels = [digests]
    while len(levels) <= height and size > 1:
        below = levels[-1]
        levels.append([digest_of("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
        size = (size + 1) // 2
    return levels


def superblock_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each superblock."""

    def run(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        size = int(members["size"].iloc[0])
        top = reduced(members.sort_values("position")["digest"].tolist(), size, height)[-1]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [-(-size >> height)], "digest": top})

    return nodes.select(*[name.split()[0] for name in NODE.split(", ")]).groupBy("tree", block(height)).applyInPandas(run, NODE)


def levels_above(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, those of their superblocks, and so on up to a single one for each tree."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(superblock_nodes(levels[-1], height).checkpoint())
        size = -(-size >> height)
    return levels


def neighbours(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What lies left and right of the path from one node to the top of its superblock."""
    lefts, rights = [], []
    for level in levels[:-1]:
        lefts.append(level[place - 1] if place % 2 else "")
        rights.append(level[place + 1] if place % 2 == 0 and place + 1 < len(level) else "")
        place //= 2
    return lefts, rights


def folded(digest: str, lefts: list[str], rights: list[str]) -> str:
    """The top digest that follows from a node and what lies beside its path."""
    for left, right in zip(lefts, rights):
        digest = digest_of(left + digest + right)
    return digest


def paths_below(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """The path of every node, given those of the superblocks."""

    def run(members: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        members, over = members.sort_values("position"), outer.iloc[0]
        levels = reduced(members["digest"].tolist(), int(members["size"].iloc[0]), height)
        paths = [neighbours(levels, place) for place in range(len(members))]
        return pd.DataFrame({
            "tree": members["tree"], "position": members["position"],
            "lefts": [[*lefts, *over["lefts"]] for lefts, _ in paths], "rights": [[*rights, *over["rights"]] for _, rights in paths],
            "subroot": over["subroot"], "root": over["root"],
        })

    return nodes.groupBy("tree", block(height)).cogroup(above.groupBy("tree", "position")).applyInPandas(run, PATH)


def proofs(leaves: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Each leaf's proof and what it proves, given the paths of the superblocks."""

    def run(members: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        members, over = members.sort_values("position"), outer.iloc[0]
        levels = reduced(members["digest"].tolist(), int(members["size"].iloc[0]), height)
        outer_proof = "".join(left + right for left, right in zip(over["lefts"], over["rights"]))
        tops: dict[str, str] = {}
        proof, root = [], []
        for place, received in enumerate(members["received"]):
            lefts, rights = neighbours(levels, place)
            proof.append(digest_of("".join(left + right for left, right in zip(lefts, rights)) + outer_proof))
            top = folded(received, lefts, rights)
            if top not in tops:
                tops[top] = folded(top, over["lefts"], over["rights"])
            root.append(tops[top])
        return pd.DataFrame({
            "doc_id": members["doc_id"], "leaf": members["digest"], "subroot": over["subroot"], "root": over["root"],
            "proof_sha256": proof, "folded_root": root, "verified": [found == over["root"] for found in root],
        })

    # Ids travel as text, since pandas would turn a column of numbers and nulls into floats.
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))
    found = leaves.groupBy("tree", block(height)).cogroup(above.groupBy("tree", "position")).applyInPandas(run, PROOF)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def dataset_manifest(documents: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, tree digests and proof of every document, and whether what was received matches them.

    `documents` has doc_id, source, lang, n_chars and text, each of which may
    be null. A column named `received_` and a field's name holds that field as
    somebody received it; fields without one were received as they are. Other
    columns are ignored.

    Digests are SHA-256 in lower-case hex. A language's leaves are ordered by
    doc_id (nulls first; equal ones by digest, so copies of a row are leaves of
    their own) and paired up level by level; a last one without a partner is
    digested alone. `subroot` is the top of that tree, a lone leaf itself.
    The subroots, by language (null first, then by bytes), give `root` in the same way.
    `proof_sha256` is the digest of the leaf's proof, `folded_root` what the
    received leaf and the proof lead to, and `verified` tells whether that is
    the root. An empty table gives no rows. A superblock holds two to the power
    of `height` nodes; the result doesn't depend on it.
    """
    shared_root(documents.sparkSession)
    share_package(documents.sparkSession)
    received = {field: RECEIVED + field if RECEIVED + field in documents.columns else field for field in FIELDS}
    changed = F.lit(False)
    for field, name in received.items():
        changed = changed | ~F.col(name).eqNullSafe(F.col(field))
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("."), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long"),
        leaf_digest({field: field for field in FIELDS}).alias("digest"), F.when(changed, leaf_digest(received)).alias("received"),
    ).withColumn("received", F.coalesce("received", "digest"))
    levels = levels_above(numbered(leaves.checkpoint(), ["doc_id", "digest"]), height)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest")
    subroots = numbered(subroots, ["lang"])
    upper = levels_above(subroots, height)
    nothing = F.array().cast("array<string>")
    path = upper[-1].select("tree", "position", nothing.alias("lefts"), nothing.alias("rights"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        path = paths_below(nodes.select("tree", "position", "size", "digest"), path, height)
    path = path.join(subroots.select("position", "lang", "digest"), "position").select(
        F.col("lang").alias("tree"), F.lit(0).cast("long").alias("position"), "lefts", "rights", F.col("digest").alias("subroot"), "root"
    ).checkpoint()
    for nodes in reversed(levels[1:-1]):
        path = paths_below(nodes, path, height).checkpoint()
    return proofs(levels[0], path, height)
