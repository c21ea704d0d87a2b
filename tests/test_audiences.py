"""Artists with a common audience against brute force."""

from __future__ import annotations

import random

import pytest

from cadence.operators.audiences import similar_artists


def brute_force(rows, k):
    heard = {}
    for user, artist in rows:
        if user is not None and artist is not None:
            heard.setdefault(artist, set()).add(user)
    found = set()
    for artist, mine in heard.items():
        others = [(-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs)) for other, theirs in heard.items() if other != artist and mine & theirs]
        found |= {(artist, i, other, common, -score) for i, (score, other, common) in enumerate(sorted(others)[:k], 1)}
    return found


def similar(spark, rows, **options):
    return {tuple(r) for r in similar_artists(spark.createDataFrame(rows, "user_id string, artist_id string"), **options).collect()}


def test_listeners_count_once_and_the_measure_is_symmetric(spark):
    rows = [(u, "x") for u in "aabc"] + [(u, "y") for u in "bcd"] + [("e", "alone"), (None, "x"), ("a", None)]
    assert similar(spark, rows) == {("x", 1, "y", 2, 0.5), ("y", 1, "x", 2, 0.5)}
    assert similar(spark, rows[:0]) == set()


@pytest.mark.parametrize("few", [0, 6, 500])
def test_busy_listeners_change_the_way_but_not_the_result(spark, few):
    rng = random.Random(few)
    # Fans keep to a scene of artists, one listener plays everything, some play much, and many artists have only the first.
    rows = [(f"fan{u}", f"a{5 * (u % 8) + rng.randint(0, 6)}") for u in range(60) for _ in range(5)]
    rows += [("all", f"a{i}") for i in range(45)] + [("all", f"only{i:02}") for i in range(20)]
    rows += [(f"busy{u}", f"a{rng.randint(0, 44)}") for u in range(6) for _ in range(25)] + [("", "a1"), ("", "")]
    assert similar(spark, rows, k=4, few=few) == brute_force(rows, 4)


def test_pairs_of_artists_never_meet_in_a_join(spark):
    plan = similar_artists(spark.createDataFrame([("a", "x"), ("a", "y")], "user_id string, artist_id string"))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("user_id" in line for line in joins)
