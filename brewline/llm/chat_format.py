"""Conversations rendered as training text, with a loss flag for every segment.

A declarative template names each role's markers and which roles may follow
which. A finite-state machine over the roles reads every conversation's turns
in order and emits its segments. Control strings inside a text are broken up
by a backslash, so that only the template's own markers are whole, and
``read_turns`` restores roles and texts from the rendered output.

Turns are sorted by Spark and then read as a stream: a task keeps the state of
one conversation, never its turns, so one conversation can be of any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BATCH_ROWS = 5_000
START = "start"


@dataclass(frozen=True)
class Turn:
    """Markers around a role's text, whether it is learned, and the roles that may come next."""

    opens: str
    closes: str
    learned: bool
    then: tuple[str, ...]


@dataclass(frozen=True)
class ChatTemplate:
    turns: dict[str, Turn]
    first: tuple[str, ...]
    last: tuple[str, ...]
    # Any other role is written by name between these.
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def controls(self) -> list[str]:
        markers = [m for turn in self.turns.values() for m in (turn.opens, turn.closes)] + [*self.other]
        return sorted({m.strip() for m in markers}, key=lambda m: (-len(m), m))

    def allows(self, state: str, role: str) -> bool:
        return role in (self.first if state == START else self.turns[state].then if state in self.turns else ())


INSTRUCT = ChatTemplate(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>", False, ("user",)),
        "user": Turn("[INST]", "[/INST]", False, ("assistant",)),
        "assistant": Turn("<s>", "</s>", True, ("user",)),
    },
    first=("system", "user"), last=("assistant",))

SEGMENTS = "conv_id long, turn_no long, part int, text string, loss boolean, valid boolean"


class Escaper:
    """Breaks control strings inside texts, reversibly."""

    def __init__(self, template: ChatTemplate):
        tails = {}
        for control in template.controls():
            tails.setdefault(control[0], []).append(re.escape(control[1:]))
        self.broken = re.compile(r"\\|" + "|".join(
            f"{re.escape(first)}(?={'|'.join(rest)})" for first, rest in tails.items()))

    def escape(self, text: str) -> str:
        return self.broken.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Segments of every conversation: opening marker, text and closing marker of each turn.

    ``turns`` has conv_id, turn, role and text. Turns are taken by number, then
    by role and text where numbers repeat; repeated rows are turns of their
    own, null turn numbers come first and null conversation ids form one
    conversation. A null text or role is empty. ``loss`` marks the texts that
    are learned. ``valid`` tells whether the template's order of roles allowed
    all turns so far; conversations that break it are still written in full.
    """
    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escaper, current, state, valid, number = Escaper(template), object(), START, True, 0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                out = []
                for conv, role, text in zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns[:3])):
                    if conv != current:
                        current, state, valid, number = conv, START, True, 0
                    valid, state = valid and template.allows(state, role), role
                    turn = template.turns.get(role)
                    if turn:
                        opens, closes, learned = turn.opens, turn.closes, turn.learned
                    else:
                        opens, closes, learned = template.other[0] + escaper.escape(role) + template.other[1], template.other[2], False
                    out += [(conv, number, 0, opens, False, valid), (conv, number, 1, escaper.escape(text), learned, valid),
                            (conv, number, 2, closes, False, valid)]
                    number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()))],
                    names=["conv_id", "turn_no", "part", "text", "loss", "valid"])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.col("turn").alias("turn"))
    return _in_order(rows, "turn", "role", "text").mapInArrow(rendered, SEGMENTS)


def read_turns(text: str, template: ChatTemplate = INSTRUCT) -> tuple[str, str]:
    """Role and text of one rendered turn."""
    for role, turn in template.turns.items():
        if text.startswith(turn.opens) and text.endswith(turn.closes):
            return role, Escaper.unescape(text[len(turn.opens):len(text) - len(turn.closes)])
    role, _, rest = text[len(template.other[0]):].partition(template.other[1])
    return Escaper.unescape(role), Escaper.unescape(rest[:len(rest) - len(template.other[2])])


def chat_digests(segments: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its segments say when read back.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the learned text.
    """
    fields = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, valid boolean")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in fields.split(", ")]
        done, conv, open_turn = [], None, ""
        turns = learned = None
        n_turns = loss_chars = chars = 0
        valid = True

        def row() -> tuple:
            ends = valid and role in template.last
            return conv, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars, ends

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                for this, part, text, loss, valid_now in zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns[:5])):
                    if turns is None or this != conv:
                        if turns is not None:
                            done.append(row())
                        conv, turns, learned = this, hashlib.sha256(), hashlib.sha256()
                        n_turns = loss_chars = chars = 0
                    open_turn = text if part == 0 else open_turn + text
                    valid, chars = valid_now, chars + len(text)
                    if loss:
                        plain = Escaper.unescape(text)
                        loss_chars += len(plain)
                        learned.update(plain.encode())
                    if part == 2:
                        role, said = read_turns(open_turn, template)
                        turns.update(f"{role}\n{said}\n".encode())
                        n_turns += 1
                if done:
                    yield batch_of(done)
                    done = []
        if turns is not None:
            yield batch_of([row()])

    return _in_order(segments.select("conv_id", "part", "text", "loss", "valid", "turn_no"), "turn_no", "part").mapInArrow(
        digested, fields)
