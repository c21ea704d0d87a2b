"""Chat conversations as training text, with a mask over what the model should learn to say.

The template is a black box: a function from messages to text. Each
conversation is rendered turn by turn. While every output starts with the one
before, what was added is the new turn's span. A template that changes earlier
text when a turn is added is detected, since spans taken from it would be wrong.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

TRAINED_ROLE = "assistant"

# A backslash goes before every backslash, and into the middle of each control string.
CONTROL = re.compile(r"\\|(?<=#)#(?=#)|(?<=<)/(?=turn>)")
ROLE_CONTROL = re.compile(CONTROL.pattern + "|:")
ESCAPE = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"### ((?:\\.|[^\\:])*): (.*) </turn>\n", re.DOTALL)


@lru_cache(maxsize=4096)
def marked_turn(role: str, text: str) -> str:
    return f"### {ROLE_CONTROL.sub(r'\\\g<0>', role)}: {CONTROL.sub(r'\\\g<0>', text)} </turn>\n"


def marked_turns(messages: list[Message]) -> str:
    """The built-in template: `### role: text </turn>` and a line break for each turn.

    Control strings inside roles and texts are escaped, so `unescaped` and
    `read_turn` give back exactly what went in.
    """
    return "".join([marked_turn(role, text) for role, text in messages])


def unescaped(text: str) -> str:
    return ESCAPE.sub(r"\1", text)


def read_turn(span: str) -> Message:
    """Role and text of one turn formatted by `marked_turns`."""
    role, text = TURN.fullmatch(span).groups()
    return unescaped(role), unescaped(text)


def turn_spans(messages: list[Message], template: Template) -> tuple[str, list[int], list[tuple[int, int]]] | None:
    """Renders growing prefixes of a conversation and compares each output with the last.

    Returns the full text, where each turn ends in it, and the span of each
    trained turn's own text. The latter is found by rendering the turn once
    more with a single unused character for its text. Returns None if the
    template rewrites what it has already said.
    """
    used = {character for message in messages for character in "".join(message)}
    stand_in = next(chr(code) for code in range(0xE000, 0x110000) if chr(code) not in used)
    rendered, ends, trained = template([]), [], []
    for count, (role, _) in enumerate(messages, 1):
        longer = template(messages[:count])
        if not longer.startswith(rendered):
            return None
        if role == TRAINED_ROLE:
            blank = template([*messages[:count - 1], (role, stand_in)])
            before = blank.find(stand_in, len(rendered))
            if before < 0:
                return None
            trained.append((before, len(longer) - (len(blank) - before - 1)))
        rendered = longer
        ends.append(len(rendered))
    return rendered, ends, trained


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One training text per conversation.

    `conversations` has a row per turn: conv_id, turn, role and text; other
    columns are ignored. Turns are ordered by number, then role and text, so
    repeated turns have a fixed place; null roles and texts count as empty.
    Returns conv_id, formatted, turn_ends (end of each turn in the text),
    loss_starts and loss_ends (spans of the assistant's texts), all in code
    points, and rewrites_history. Where the template rewrites history, the
    text is complete but the arrays are null.

    A conversation is one row of the result, so its turns meet in one task;
    different conversations never do.
    """

    def work(ids, turns):
        rows = []
        for conv_id, listed in zip(ids, turns):
            messages = [(turn["role"], turn["text"]) for turn in listed]
            spans = turn_spans(messages, template)
            if spans is None:
                rows.append((conv_id, template(messages), None, None, None, True))
            else:
                text, ends, trained = spans
                rows.append((conv_id, text, ends, [start for start, _ in trained], [end for _, end in trained], False))
        return list(zip(*rows))

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    output = {
        "conv_id": "long", "formatted": "string", "turn_ends": "array<int>", "loss_starts": "array<int>",
        "loss_ends": "array<int>", "rewrites_history": "boolean",
    }
    return map_columns(grouped, output, work)
