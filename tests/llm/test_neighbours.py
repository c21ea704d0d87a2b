"""Nearest vectors against comparing every query with every vector."""

from __future__ import annotations

import math
import random

import pytest

from cadence.llm import neighbours
from cadence.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, vector array<double>, pivot string, bound int"


def brute_force(vectors: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    def whole(vector):
        ok = vector is not None and all(x is not None and math.isfinite(x) for x in vector)
        return [math.floor(64 * x) for x in vector] if ok else None

    rows = [(vec_id, whole(vector)) for vec_id, vector, *_ in vectors]
    found = set()
    for query_id, vector, *_ in queries:
        asked = whole(vector)
        if asked is not None:
            scored = sorted((-sum(a * b for a, b in zip(asked, row)), vec_id) for vec_id, row in rows if row is not None and vec_id != query_id)
            found |= {(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scored[:k], 1)}
    return found


def made_vectors(count: int, size: int = 6) -> list[tuple]:
    """Made-up vectors in clusters, with copies, ties, short, empty and unusable ones."""
    rng = random.Random(count)
    centres = [[rng.gauss(0, 2) for _ in range(size)] for _ in range(5)]
    vectors = [[x + rng.gauss(0, 0.2) for x in rng.choice(centres)] for _ in range(count)]
    vectors += [vectors[0]] * (count // 3) + [[0.0] * size, [1.5], [], None, [1.0, None], [float("nan")], [1.0, float("-inf")], [3e6] * size]
    ids = rng.sample(range(-50, 10 * len(vectors)), len(vectors))
    return [(vec_id, vector, "x", 1) for vec_id, vector in zip(ids, vectors)]


@pytest.mark.parametrize("count, ring_rows", [(3, 1 << 16), (600, 1 << 16), (600, 16)])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, count, ring_rows):
    monkeypatch.setattr(neighbours, "RING_ROWS", ring_rows)
    monkeypatch.setattr(neighbours, "PIVOT_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 50)
    vectors = made_vectors(count)
    queries = [row for row in vectors if row[0] % 5 == 0] + [vectors[-8], vectors[-1]]
    table = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    found = nearest_vectors(table, spark.createDataFrame(queries, SCHEMA), 7).collect()
    assert {tuple(row) for row in found} == brute_force(vectors, queries, 7)


def test_far_rings_are_not_visited(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PIVOT_ROWS", 50)
    seen = spark.sparkContext.accumulator(0)
    plain = neighbours.compared
    monkeypatch.setattr(neighbours, "compared", lambda asked, filed, *rest: (seen.add(len(asked) * len(filed)), plain(asked, filed, *rest))[1])
    vectors = [row for row in made_vectors(900) if row[1] and len(row[1]) == 6 and None not in row[1] and max(row[1]) < 100]
    table = spark.createDataFrame(vectors, SCHEMA)
    nearest_vectors(table, table, 3).count()
    assert 0 < seen.value < len(vectors) ** 2 / 2


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1.0], "x", 1)], SCHEMA)
    assert nearest_vectors(none, some).collect() == nearest_vectors(some, none).collect() == nearest_vectors(some, some).collect() == []
