"""Conversation repair against trying out every way to edit a conversation."""

from __future__ import annotations

import itertools
import random
import re

from cadence.llm.repair import edited, lightest_edits, repair_conversations

SOUND_ROLES = re.compile(r"(s?(ua)+)?")
PARTS = ["", "blank", "duplicate", "truncated"]


def tried_out(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The cheapest edits among all with up to three insertions in any gap."""
    best = None

    def choices(initial, fault):
        yield 3, "D", ""
        if fault not in ("blank", "duplicate"):
            extra = int(fault == "truncated")
            yield extra, "K", initial
            for role in "ua":
                yield 2 + extra, "R", role

    gaps = [[(2 * len(roles), "I" * len(roles), "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]] * (len(turns) + 1)
    steps = [gaps[0]]
    for turn in turns:
        steps += [list(choices(*turn)), gaps[0]]
    for made in itertools.product(*steps):
        if SOUND_ROLES.fullmatch("".join(roles or "" for _, _, roles in made)):
            found = sum(cost for cost, _, _ in made), "".join(letters for _, letters, _ in made)
            best = min(best or found, found)
    return best


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(3)
    cases = [()] + [((role, fault),) for role in "suat " for fault in PARTS]
    cases += [tuple((rng.choice("suuaat"), rng.choice(["", "", *PARTS])) for _ in range(rng.choice([2, 2, 3]))) for _ in range(60)]
    for turns in cases:
        assert lightest_edits(turns) == tried_out(turns), turns


def test_edits_of_a_long_conversation():
    turns = (("s", ""),) + (("u", ""), ("a", "truncated")) * 20_000
    assert lightest_edits(turns) == (20_000, "K" * 40_001)


def test_edits_give_the_turns_their_roles():
    said = [("system", "Be brief."), ("user", "Hello."), ("user", "Hi."), ("user", " "), ("assistant", "Bye.")]
    assert edited(said, "KKRDID") == [("system", "Be brief."), ("user", "Hello."), ("assistant", "Hi."), ("user", "")]


def test_repaired_conversations_with_odd_rows(spark):
    # Made up for the test: chat turns with missing numbers, copies, nulls and blanks.
    rows = [
        (1, 0, "user", "Hello.", 1), (1, 1, "assistant", "Hi there", 1), (1, 1, "assistant", "Hi there", 1), (1, 5, "user", "Bye!", 1),
        (2, None, None, None, 1), (2, None, "user", "\t\n", 1),
        (3, 7, "assistant", "x" * 200_000 + ".", 1),
        (None, 0, "user", "Who?", 1), (None, 1, "assistant", "You.", 1),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    listed = spark.createDataFrame([(1,), (1,), (4,)], "conv_id long")
    found = {row["conv_id"]: tuple(row)[1:] for row in repair_conversations(turns, listed).collect()}
    assert found[1] == (3, 0, 1, 1, 1, 6, "KKDKI", ["user", "assistant", "user", "assistant"], ["Hello.", "Hi there", "Bye!", ""])
    assert found[2] == (0, 2, 0, 0, 1, 6, "DD", [], [])
    assert found[3][5:8] == (2, "IK", ["user", "assistant"])
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK", ["user", "assistant"], ["Who?", "You."])
    assert found[4] == (0, 0, 0, 0, 0, 0, "", [], [])


def test_repair_of_an_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
