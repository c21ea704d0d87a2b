"""The dataset manifest against one built from plain lists, and what it finds out about received copies."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from cadence.llm.manifest import dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, received_text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(doc_id, source, lang, n_chars, text) -> str:
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, source, lang, n_chars, text)))


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top digest and, for each node, the digests beside its path, joined."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            proofs[i] += "".join(nodes[j] for j in (place - place % 2, place - place % 2 + 1) if j != place and j < len(nodes))
            places[i] = place // 2
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> set[tuple]:
    languages = {}
    for row in rows:
        languages.setdefault(row[2], []).append((row[0] if row[0] is not None else -1, plain_leaf(*row[:5]), row))
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [plain_tree([leaf for _, leaf, _ in sorted(languages[lang], key=lambda leaf: leaf[:2])]) for lang in order]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    found = set()
    for lang, (subroot, proofs), above in zip(order, trees, upper):
        for (_, leaf, row), proof in zip(sorted(languages[lang], key=lambda leaf: leaf[:2]), proofs):
            found.add((row[0], leaf, subroot, root, digest(proof + above), row[4] == row[6]))
    return found


def made_rows(count: int) -> list[tuple]:
    """Made-up documents: several languages of very different size, nulls, an empty and a long text, and texts changed on the way."""
    rng = random.Random(count)
    rows = []
    for doc_id in rng.sample(range(10_000), count):
        text = rng.choice([None, "", "ä\n", "word " * rng.randint(1, 9)])
        lang = rng.choice(["en"] * 20 + ["de", "é", "zz", "", None]) if doc_id % 50 else f"rare{doc_id}"
        rows.append((doc_id, rng.choice([None, "a", "b:1"]), lang, rng.choice([None, 0, 12]), text, 1, text if doc_id % 5 else "changed"))
    return rows


@pytest.mark.parametrize("count, height", [(1, 12), (2, 12), (7, 1), (300, 2), (300, 12)])
def test_manifest_matches_plain_lists(spark, count, height):
    rows = made_rows(count) + ([(None, None, None, None, "x" * 100_000, 1, "x" * 100_000)] if count > 2 else [])
    found = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), height).collect()
    assert len(found) == len(rows)
    assert {(*row[:5], row.verified) for row in found} == plain_manifest(rows)
    assert all((row.folded_root == row.root) == row.verified for row in found)


def test_copies_of_a_row_are_leaves_of_their_own(spark):
    row = (1, "a", "en", 3, "abc", 1, "abc")
    found = dataset_manifest(spark.createDataFrame([row, row, row], SCHEMA)).collect()
    assert len(found) == 3 and all(row.verified for row in found)
    leaf = plain_leaf(*row[:5])
    assert found[0].root == digest(digest(leaf + leaf) + digest(leaf))


def test_manifest_of_an_empty_table(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
