"""Chat training texts from a declarative template, with a loss mask.

A finite-state machine over the roles checks the order of the turns while a
conversation streams by, so that a conversation of any length needs no more
memory than one turn.
"""

from __future__ import annotations

import dataclasses
import hashlib
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """``turns`` maps a role to the marks around its text. ``{role}`` in
    ``other`` stands for any role without marks of its own. ``follows`` maps a
    role to the roles that may come next; the empty role is the start.

    Marks never occur inside a text: a backslash is put behind the first
    character of each one found there, and of each one that already has
    backslashes at that place. Taking one backslash away gives the text back.
    """

    turns: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained: frozenset[str]
    follows: Mapping[str, frozenset[str]]

    def __post_init__(self):
        marks = self.marks
        if any(len(m) < 2 or "\\" in m for m in marks):
            raise ValueError("marks need two characters or more and no backslash")
        for a in marks:
            for b in marks:
                if any(a[i:] == b[: len(a) - i] for i in range(1, len(a))) or (a != b and a in b):
                    raise ValueError(f"marks {a!r} and {b!r} overlap")

    @property
    def marks(self) -> tuple[str, ...]:
        return tuple(sorted({m for pair in self.turns.values() for m in pair} | set(self.other)))

    def escaping(self) -> re.Pattern:
        return re.compile("|".join(f"(?<={re.escape(m[0])})(?=\\\\*{re.escape(m[1:])})" for m in self.marks))

    def plain(self, text: str) -> str:
        """The text that was escaped as ``text``."""
        return re.sub("|".join(f"(?<={re.escape(m[0])})\\\\(?=\\\\*{re.escape(m[1:])})" for m in self.marks), "", text)


INSTRUCTIONS = ChatTemplate(
    turns={"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
    trained=frozenset({"assistant"}),
    follows={"": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}), "assistant": frozenset({"user"})},
)


def format_turns(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` (from 0), ``segments`` and ``in_order``.

    The texts of all segments of a conversation, in order, are its formatted
    text; segments with ``loss`` are trained on. ``in_order`` is false for a
    turn whose role may not follow the one before it. Turns are ordered by
    turn (null first), role and text, so equal turn numbers have one order;
    repeated rows are repeated turns. Null roles and texts are empty. Rows of
    one conversation come out in order, in one partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escape = template.escaping()
        current, before, position = object(), "", 0
        for batch in batches:
            positions, segments, in_order = [], [], []
            for key, name, words in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if key != current:
                    current, before, position = key, "", 0
                if name in template.turns:
                    opening, closing = template.turns[name]
                else:
                    opening, closing = template.other[0] + escape.sub(r"\\", name) + template.other[1], template.other[2]
                segments.append([{"text": opening, "loss": False}, {"text": escape.sub(r"\\", words), "loss": name in template.trained}, {"text": closing, "loss": False}])
                in_order.append(name in template.follows.get(before, ()))
                positions.append(position)
                before, position = name, position + 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(positions, pa.int64()), pa.array(segments, _SEGMENTS), pa.array(in_order, pa.bool_())], names=["conv_id", "position", "segments", "in_order"])

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = conversations.select(F.col(conversation).cast("long").alias("conv_id"), *filled, F.col(turn).alias("turn"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return rows.mapInArrow(run, "conv_id long, position long, segments array<struct<text: string, loss: boolean>>, in_order boolean")


def parse_turns(formatted: str, template: ChatTemplate) -> list[tuple[str, str]]:
    """The roles and texts of a formatted text of one or more turns."""
    opening = {pair[0]: (name, pair[1]) for name, pair in template.turns.items()}
    marks = re.compile("|".join(map(re.escape, template.marks)))
    found, at = [], 0
    while at < len(formatted):
        mark = marks.match(formatted, at)
        if not mark:
            raise ValueError(f"no turn starts at character {at}")
        if mark[0] == template.other[0]:
            split = marks.search(formatted, mark.end())
            name, closing = template.plain(formatted[mark.end() : split.start()]), template.other[2]
            mark = split
        else:
            name, closing = opening[mark[0]]
        end = marks.search(formatted, mark.end())
        if end is None or end[0] != closing:
            raise ValueError(f"the turn at character {at} does not end with {closing!r}")
        found.append((name, template.plain(formatted[mark.end() : end.start()])))
        at = end.end()
    return found


def read_back(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Digest of each conversation in the output of ``format_turns``.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn as
    parsed from the formatted text, and ``loss_sha256`` the plain text under
    the loss mask, of ``loss_chars`` characters. ``in_order`` is false if a turn
    is out of order. Turns are read as they stream by and never gathered.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current = [], None

        def close() -> None:
            done.append((current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5], current[6]))

        for batch in batches:
            for key, position, segments, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if current:
                        close()
                    current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                for role, text in parse_turns(whole, template):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for segment in segments:
                    if segment["loss"]:
                        text = template.plain(segment["text"])
                        current[3] += len(text)
                        current[4].update(text.encode())
                current[5] += len(whole)
                current[6] &= in_order
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
                done.clear()
        if current:
            close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    return turns.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")
