"""Finding faults in the structure of conversations and mending them with the cheapest edits.

A sound conversation is empty or an optional system turn followed by pairs of a
user and an assistant turn. Every turn is kept, given the other speaker's role or
deleted, and turns without text can be inserted anywhere. Blank turns and copies of
earlier ones must go; a kept text that breaks off costs a little.

Conversations are dealt to tasks and read once, turn by turn. The search remembers
only the best way to each of the four places a conversation can be at; what led
there is four bytes a turn, which go to a temporary file when a conversation is
very long, as do its turns until their edits are known.
"""

from __future__ import annotations

import hashlib
import marshal
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Where a conversation can be at.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Faults of a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Costs of the edits: Keep, give another Role, Delete, Insert; and of leaving a truncated turn.
KEEP, REROLE, DELETE, INSERT, LEAVE = 0, 2, 3, 2, 1
#: What can happen at a turn: an insertion before it, or none, and the turn's own edit.
STEPS = ["D", "IK", "IR", "K", "R"]
#: Bytes of turns, and of steps, that a task keeps in memory for one conversation.
IN_MEMORY = 8 << 20
SPACES = " \t\n\x0b\f\r"


def _next(place: int) -> int:
    """The place after an inserted turn or one with a new role."""
    return ASSISTANT if place == USER else USER


def _after(place: int, initial: str) -> int | None:
    """The place after a turn that keeps its role; None if it may not stand there."""
    if initial == "s":
        return SYSTEM if place == START else None
    return _next(place) if initial == "?ua"[_next(place) - 1] else None


def _moves(initial: str, fault: int) -> list[tuple[int, int, int, int]]:
    """From, to, cost and number of every step that a turn allows.

    An insertion before a deleted turn can as well follow it, and two in a row before another turn never pay.
    """
    moves = [(place, place, DELETE, STEPS.index("D")) for place in range(4)]
    if fault not in (BLANK, DUPLICATE):
        left = LEAVE if fault == TRUNCATED else 0
        for place in range(4):
            for before, at, cost in (("", place, left), ("I", _next(place), left + INSERT)):
                moves.append((place, _next(at), cost + REROLE, STEPS.index(before + "R")))
                if (after := _after(at, initial)) is not None:
                    moves.append((place, after, cost + KEEP, STEPS.index(before + "K")))
    return moves


MOVES = {(initial, fault): _moves(initial, fault) for initial in "sua?" for fault in range(4)}


class Search:
    """The cheapest edits of one conversation; of equally cheap ones the first in alphabetical order.

    For each place it keeps the cost and the rank of the edits that lead there. Ranks
    order edits alphabetically. They suffice to compare longer ones, as all end with
    the same turn, so that none is the beginning of another.
    """

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, int]] = {START: (0, 0)}
        self.steps = SpooledTemporaryFile(IN_MEMORY)
        self.turns = 0

    def add(self, initial: str, fault: int) -> None:
        """Read the next turn."""
        found: dict[int, tuple[int, int, int, int]] = {}
        for place, to, cost, step in MOVES[initial, fault]:
            if place in self.best:
                before, rank = self.best[place]
                option = (before + cost, rank, step, place)
                if to not in found or option < found[to]:
                    found[to] = option
        ranks = {key: i for i, key in enumerate(sorted(option[1:3] for option in found.values()))}
        self.best = {to: (option[0], ranks[option[1:3]]) for to, option in found.items()}
        self.steps.write(bytes(found[to][3] * 8 + found[to][2] if to in found else 0 for to in range(4)))
        self.turns += 1

    def finish(self) -> tuple[int, str]:
        """Cost and letters of the edits, once all turns are read."""
        closing = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
        cost, _, end, place = min(
            (cost + closing[place][0], rank, closing[place][1], place) for place, (cost, rank) in self.best.items()
        )
        edits = [end]
        for last in range(self.turns, 0, -65536):
            first = max(0, last - 65536)
            self.steps.seek(4 * first)
            steps = self.steps.read(4 * (last - first))
            for i in range(len(steps) - 4, -1, -4):
                edits.append(STEPS[steps[i + place] & 7])
                place = steps[i + place] >> 3
        self.steps.close()
        return cost, "".join(reversed(edits))


def edited(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits."""
    place = START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            place = _after(place, role[:1])
        else:
            place = _next(place)
            role = "user" if place == USER else "assistant"
        yield role, text


@dataclass
class Conversation:
    """What is known of a conversation after the turns read so far."""

    conv_id: str | None
    faults: list[int] = field(default_factory=lambda: [0] * 4)
    illegal: int = 0
    first: int | None = None
    last: int | None = None
    distinct: int = 0
    initial: str | None = None
    search: Search = field(default_factory=Search)
    spool: SpooledTemporaryFile = field(default_factory=lambda: SpooledTemporaryFile(IN_MEMORY))

    def add(self, turn: str | None, role: str, text: str, fault: int) -> None:
        number = None if turn is None else int(turn)
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last = number
            self.distinct += 1
        self.faults[fault] += 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.search.add(initial if initial and initial in "sua" else "?", fault)
        marshal.dump((role, text), self.spool)

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.distinct

    def turns(self) -> Iterator[tuple[str, str]]:
        self.spool.seek(0)
        for _ in range(self.search.turns):
            yield marshal.load(self.spool)
        self.spool.close()


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Conversations from sorted turns, which may spread over any number of batches."""
    current = None
    for batch in batches:
        for conv_id, *turn in zip(*(batch[c].array for c in ("conv_id", "turn", "role", "text", "fault"))):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = Conversation(conv_id)
            current.add(*turn)
    if current:
        yield current


def fault(repeated: Column) -> Column:
    """A turn's first fault, from its text and whether role and text occurred earlier in the conversation."""
    seen = F.rtrim("text", F.lit(SPACES))
    return (
        F.when(seen == "", BLANK).when(repeated, DUPLICATE)
        .when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )


def _dealt(turns: DataFrame) -> DataFrame:
    """Whole conversations in a task each, sorted by turn, with the fault of every turn."""
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ordered = rows.repartition(tasks, "conv_id").withColumn("copy", copy).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return ordered.select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "text", fault(F.col("copy") > 1).alias("fault"))


def reports(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the edits that mend it, one row each.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    turns by their first fault; ``illegal`` neighbours whose roles may not follow each
    other. ``audit`` has a letter per edit (Keep, Rerole, Delete, Insert) and ``cost``
    their sum; ``checksum`` is the SHA-256 of the mended turns as lines ``role:text``.

    Turns without a number come first; those that share one are ordered by role and
    text. Null roles and texts count as empty, and turns without a ``conv_id`` as one conversation.
    """
    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = _conversations(batches)
        while rows := [_report(c) for c in islice(found, 1000)]:
            yield pd.DataFrame(rows, columns=columns)

    schema = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, checksum string"
    columns = [c.split()[0] for c in schema.split(", ")]
    return _with_id(_dealt(turns).mapInPandas(report, schema), turns)


def _report(c: Conversation) -> tuple:
    cost, audit = c.search.finish()
    digest = hashlib.sha256()
    for i, (role, text) in enumerate(edited(audit, c.turns())):
        digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
    return c.conv_id, c.gaps, c.faults[BLANK], c.faults[DUPLICATE], c.faults[TRUNCATED], c.illegal, cost, audit, digest.hexdigest()


def mended(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest edits: ``conv_id``, ``turn`` from 0, ``role`` and ``text``.

    A conversation of which nothing is left has no rows. Order, nulls and faults are as in ``reports``.
    """
    def mend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            (c.conv_id, i, role, text) for c in _conversations(batches)
            for i, (role, text) in enumerate(edited(c.search.finish()[1], c.turns()))
        )
        while part := list(islice(rows, 1000)):
            yield pd.DataFrame(part, columns=["conv_id", "turn", "role", "text"])

    return _with_id(_dealt(turns).mapInPandas(mend, "conv_id string, turn long, role string, text string"), turns)


def _with_id(found: DataFrame, turns: DataFrame) -> DataFrame:
    """``found`` with conversation ids of the type they have in ``turns``."""
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
