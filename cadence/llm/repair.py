"""Repair of damaged conversations with the fewest and lightest edits.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn. Repairing is a lightest derivation: an item stands for
"the turns from here on, given which turn has to come next", and each edit
deduces an item about one turn more from an item that is already final. Items
leave the agenda in order of weight, so the first derivation of an item to leave
it is the lightest, and the work ends when the item for the whole conversation
does (Knuth 1977, "A generalization of Dijkstra's algorithm").

An item's weight is its cost, then the letters of its edits. No edit lowers the
cost or takes back a turn, and a letter put in front of two lists of letters
keeps their order. Two derivations of one item always differ in their first
letter, because a letter fixes which item comes next, so it alone settles ties.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
SOUND, BLANK, DUPLICATE, TRUNCATED = "", "blank", "duplicate", "truncated"

# What has to come next: START (nothing said yet), USER (after the system turn), ASSISTANT, or PAIR (another pair or the end).
START, USER, ASSISTANT, PAIR = range(4)
ENDINGS = (START, PAIR)
# For each state, the states that lead to it and the role initial that does so.
LEADS_TO = {START: [], USER: [(START, "s")], ASSISTANT: [(START, "u"), (USER, "u"), (PAIR, "u")], PAIR: [(ASSISTANT, "a")]}
ROLE_OF = {"u": "user", "a": "assistant"}
AFTER = {(before, role): state for state, ways in LEADS_TO.items() for before, role in ways}

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
FOLLOWING = {"su", "ua", "au"}


def fault_of(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    """The first fault of a turn, given the turns before it."""
    words = text.strip(SPACES)
    if not words:
        return BLANK
    if (role, text) in seen:
        return DUPLICATE
    return SOUND if words[-1] in SENTENCE_ENDS else TRUNCATED


@lru_cache(maxsize=1 << 14)
def lightest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the lightest edits that make a conversation sound.

    `turns` holds each turn's role initial and fault. The letters are K (keep),
    R (give another role), D (delete) and I (insert an empty turn), in order;
    of equally light edits, the least letters in ASCII order.
    """
    count = len(turns)
    # Entries: cost, turns covered, letter, state, state after the letter. An item is (turns covered, state).
    agenda = [(0, 0, "", state, state) for state in ENDINGS]
    final: dict[tuple[int, int], tuple[str, int]] = {}
    while True:
        cost, covered, letter, state, after = heapq.heappop(agenda)
        if (covered, state) in final:
            continue
        final[covered, state] = letter, after
        if (covered, state) == (count, START):
            break
        for before, role in LEADS_TO[state]:
            if role in ROLE_OF:
                heapq.heappush(agenda, (cost + INSERT_COST, covered, "I", before, state))
        if covered < count:
            initial, fault = turns[count - covered - 1]
            heapq.heappush(agenda, (cost + DELETE_COST, covered + 1, "D", state, state))
            if fault in (BLANK, DUPLICATE):
                continue
            kept = cost + (TRUNCATED_COST if fault == TRUNCATED else 0)
            for before, role in LEADS_TO[state]:
                if role == initial:
                    heapq.heappush(agenda, (kept, covered + 1, "K", before, state))
                elif role in ROLE_OF:
                    heapq.heappush(agenda, (kept + REROLE_COST, covered + 1, "R", before, state))
    total, letters, covered, state = cost, [], count, START
    while final[covered, state][0]:
        letter, after = final[covered, state]
        letters.append(letter)
        covered, state = covered - (letter != "I"), after
    return total, "".join(letters)


def edited(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The roles and texts that remain after the edits."""
    rest, state, made = iter(turns), START, []
    for letter in letters:
        role, text = next(rest) if letter != "I" else ("", "")
        if letter == "D":
            continue
        initial = role[:1] if letter == "K" else "a" if state == ASSISTANT else "u"
        made.append((role if letter == "K" else ROLE_OF[initial], text))
        state = AFTER[state, initial]
    return made


def repair_conversations(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the lightest edits, and the repaired turns.

    `turns` has a row per turn: conv_id, turn, role and text; other columns are
    ignored. Turns are ordered by number (nulls first), then role and text.
    Null roles and texts count as a single space. Conversations of `listed` (a
    table with conv_id) without turns get a row of zeros and empty lists.
    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate and truncated (turns by first fault), illegal (neighbours
    whose roles can't follow each other), cost, audit (a letter per edit, see
    `lightest_edits`), and roles and texts of the repaired conversation.

    Edits depend on what comes later, so a conversation is repaired in one
    task; different conversations never meet there.
    """

    def repaired(conversation: list[dict]) -> tuple:
        said = [(turn["role"], turn["text"]) for turn in conversation]
        seen: set[tuple[str, str]] = set()
        faults = []
        for role, text in said:
            faults.append(fault_of(role, text, seen))
            seen.add((role, text))
        initials = [role[:1] for role, _ in said]
        illegal = sum(a + b not in FOLLOWING for a, b in zip(initials, initials[1:]))
        numbers = {turn["turn"] for turn in conversation} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        cost, audit = lightest_edits(tuple(zip(initials, faults)))
        made = edited(said, audit)
        return (gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit, [role for role, _ in made], [text for _, text in made])

    def work(ids, conversations):
        return [ids, *zip(*map(repaired, conversations))]

    space = F.lit(" ")
    turn = F.struct("turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = turns.select("conv_id", turn.alias("said"))
    if listed is not None:
        rows = rows.unionByName(listed.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    output = {
        "conv_id": "long", "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
        "cost": "long", "audit": "string", "roles": "array<string>", "texts": "array<string>",
    }
    return map_columns(grouped, output, work)
