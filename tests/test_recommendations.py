"""Tracks found by name, and personal mixes, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata

from cadence.operators.recommend import recommend_tracks
from cadence.operators.track_names import resolve_unknown_tracks
from cadence.session import use_utc

NAMES = "track_id string, track_name string, artist_name string"
PLAYS = "user_id string, track_id string, event_time timestamp, skipped boolean"


def test_names_of_unknown_tracks(spark):
    catalog = [("t2", "echo", "Été Noir"), ("t1", "Echo", "ETE NOIR "), ("t3", "Echo", "Other"), ("t4", "!!!", "Été Noir"), ("t5", "one two three", "Été Noir")]
    events = [("x", "Écho (Live)", "ete noir")] * 2 + [("x", "Echo live in Rome", "ete noir"), ("x", None, "ete noir"), ("x", "Echo", None), ("", "?", "ete noir"),
                                                      ("t3", "Echo", "ete noir"), (None, "Echo", "ete noir"), ("y", "three: TWO; one", " Été Noir")]
    found = {tuple(row) for row in resolve_unknown_tracks(spark.createDataFrame(events, NAMES), spark.createDataFrame(catalog, NAMES)).collect()}
    assert found == {
        ("x", "Écho (Live)", "ete noir", 2, "t1", 0.5), ("x", "Echo live in Rome", "ete noir", 1, None, None), ("x", None, "ete noir", 1, None, None),
        ("x", "Echo", None, 1, None, None), ("", "?", "ete noir", 1, None, None), ("y", "three: TWO; one", " Été Noir", 1, "t5", 1.0),
    }


def test_names_match_a_comparison_of_all_tracks(spark):
    rng = random.Random(8)

    def name():
        return " ".join(rng.choices(["Night", "day", "Été", "live", "remix", "7", "Sea", "sky"], weights=[1, 1, 1, 6, 6, 1, 1, 1], k=rng.randint(1, 6)))

    def words(text):
        plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
        return set(re.findall(r"\w+", plain.lower()))

    catalog = [(f"t{i:03}", name(), rng.choice("AB")) for i in range(80)]
    events = [(f"u{i}", name(), rng.choice("ABC")) for i in range(120)]
    expected = {}
    for track, title, artist in events:
        scores = [(-len(words(title) & words(other)) / len(words(title) | words(other)), known) for known, other, by in catalog if by == artist]
        best = min(scores, default=(0, None))
        expected[track] = (best[1], -best[0]) if best[0] <= -0.5 else (None, None)
    found = resolve_unknown_tracks(spark.createDataFrame(events, NAMES), spark.createDataFrame(catalog, NAMES)).collect()
    assert {row.track_id: (row.matched_track_id, row.similarity) for row in found} == expected


def test_mixes_hold_what_listeners_of_the_same_taste_like(spark):
    use_utc(spark)
    rng, start, rows = random.Random(3), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), []
    # Four tastes with 30 tracks each; a tenth of the plays are strays. Everyone skips the first track of their taste.
    for user in range(80):
        for i in range(40):
            taste = user % 4 if rng.random() < 0.9 else rng.randrange(4)
            number = rng.randrange(30)
            rows.append((f"u{user}", f"{taste}-{number}", start + dt.timedelta(minutes=3 * i), number == 0))
    rows += [(None, "0-1", start, False), ("u0", None, start, False), ("quiet", "0-0", start, True), ("timeless", "1-1", None, None)]
    mixes = recommend_tracks(spark.createDataFrame(rows, PLAYS), length=5).collect()
    played = {(user, track) for user, track, _, _ in rows}
    assert not any((row.user_id, row.track_id) in played or row.track_id.endswith("-0") for row in mixes)
    assert {row.user_id for row in mixes} == {f"u{i}" for i in range(80)} | {"timeless"}
    hits = [row.track_id[0] == str(int(row.user_id[1:]) % 4) for row in mixes if row.user_id != "timeless"]
    assert len(hits) == 400 and sum(hits) >= 0.9 * len(hits)
    assert recommend_tracks(spark.createDataFrame([], PLAYS)).collect() == []
