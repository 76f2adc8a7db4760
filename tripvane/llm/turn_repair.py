"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation opens with an optional system turn, after which user and
assistant take turns and the assistant speaks last. Edits are to keep a turn,
delete it, give it the other role, or insert an empty turn. The cheapest edits
are found turn by turn (Viterbi): for each role that may have spoken last, one
path of edits survives. The paths form a tree of back pointers that counts who
still needs each step. Once all survivors share an ancestor, the edits up to it
are final and leave memory, so a conversation of any length streams through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvane.operators.lineage import stored

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
# Initials that may follow the initial of the last turn; "" stands for the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# What it costs at most to go on from the first state as if from the second: an insertion, a
# system turn deleted. A survivor dearer than another by more than that can no longer win.
DETOUR = {("a", "s"): 0, ("a", ""): DELETE, ("a", "u"): INSERT, ("u", "a"): INSERT, ("u", "s"): INSERT,
          ("u", ""): INSERT + DELETE, ("", "a"): 0, ("", "s"): 0, ("", "u"): INSERT}
ROWS_OUT = 5000


class Turn(NamedTuple):
    """A turn as it came in, with its first fault."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class Step:
    """Edits at one turn: the end of a path that leads back to the start of the conversation."""

    __slots__ = ("before", "edits", "users")

    def __init__(self, before: Step | None, edits: list[tuple[str, str, str]]):
        self.before, self.edits, self.users = before, edits, 0
        if before:
            before.users += 1


class Survivor(NamedTuple):
    """The best path for one last role; ``rank`` is the alphabetical place of its edits among all survivors."""

    cost: int
    rank: int
    step: Step


class TurnRepair:
    """Finds the cheapest edits of one conversation; of equally cheap ones the alphabetically first.

    Survivors have edited the same turns, so none's edits begin another's, and
    the first difference between two paths decides for good. The ranks
    carry it on: two tied paths are thereby compared over their whole length.
    """

    def __init__(self) -> None:
        self.settled = Step(None, [])
        self.survivors = {"": Survivor(0, 0, self.settled)}
        self.open, self.limit = 0, 64

    def choices(self, turn: Turn) -> Iterator[tuple[int, int, str, str, str]]:
        """Every edit of ``turn`` after each survivor: cost, rank, edits, last role before and after."""
        for last, (cost, rank, _) in self.survivors.items():
            yield cost + DELETE, rank, "D", last, last
            if turn.fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED * (turn.fault == "truncated")
            for insert, between in (("", last), ("I", NEXT[last][-1])):
                cost += INSERT * bool(insert)
                if turn.role[:1] and turn.role[:1] in NEXT[between]:
                    yield cost, rank, insert + "K", last, turn.role[:1]
                yield cost + REROLE, rank, insert + "R", last, NEXT[between][-1]

    def add(self, turn: Turn) -> Iterator[tuple[str, str, str]]:
        """Take in the next turn; gives the edits that have become final."""
        best: dict[str, tuple[int, int, str, str, str]] = {}
        for choice in self.choices(turn):
            best[choice[-1]] = min(choice, best.get(choice[-1], choice))
        able = [choice for now, choice in best.items()
                if all(best[other][0] + detour >= choice[0] for (other, state), detour in DETOUR.items() if state == now and other in best)]
        old, self.survivors = self.survivors, {}
        for rank, (cost, _, edits, last, now) in enumerate(sorted(able, key=lambda choice: choice[1:3])):
            done = [("I", ROLES[NEXT[last][-1]], "")] if edits[0] == "I" else []
            done.append((edits[-1], ROLES[now] if edits[-1] == "R" else turn.role, turn.text))
            self.survivors[now] = Survivor(cost, rank, Step(old[last].step, done))
        for survivor in old.values():
            self.release(survivor.step)
        self.open += 1
        if self.open >= self.limit:
            yield from self.settle()
            self.limit = max(64, 2 * self.open)

    def release(self, step: Step) -> None:
        """Forget a path that no survivor goes back to."""
        while not step.users and step is not self.settled:
            step = step.before
            step.users -= 1

    def settle(self) -> Iterator[tuple[str, str, str]]:
        """The edits up to the last step that all survivors share."""
        path, step = [], next(iter(self.survivors.values())).step
        while step is not self.settled:
            path.append(step)
            step = step.before
        while path and self.settled.users == 1:
            self.settled = path.pop()
            self.settled.before = None
            yield from self.settled.edits
        self.open = len(path)

    def finish(self) -> tuple[int, Iterator[tuple[str, str, str]]]:
        """The whole cost, and the edits not given yet."""
        ends = [(cost + INSERT * (last == "u"), rank, last) for last, (cost, rank, _) in self.survivors.items() if last != "s"]
        cost, _, last = min(ends)
        for other in [state for state in self.survivors if state != last]:
            self.release(self.survivors.pop(other).step)
        closing = [("I", ROLES["a"], "")] if last == "u" else []
        return cost, (edit for edits in (self.settle(), closing) for edit in edits)


def fault(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: ``blank``, ``duplicate`` (said before) or ``truncated`` (no closing mark)."""
    said = text.rstrip(BLANKS)
    if not said:
        return "blank"
    return "duplicate" if repeated else None if said[-1] in ".!?" else "truncated"


def in_order(conversations: DataFrame) -> DataFrame:
    """Turns with ``repeated``, each conversation whole and in order within one partition.

    A message's first turn is looked up in a table of the messages said more than
    once, so no task needs to remember what was said in a long conversation.
    """
    turns = conversations.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
                                 F.md5(F.to_json(F.struct("role", "text"))).alias("message"))
    again = stored(turns.groupBy(F.col("conv_id").alias("own_id"), F.col("message").alias("said"))
                   .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times"))
                   .where(F.col("times") > 1).drop("times"), "repeated-messages")
    known = turns.join(again, F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("message") == F.col("said")), "left")
    return (known.select("conv_id", "turn", "role", "text",
                         F.coalesce(~F.col("turn").eqNullSafe(F.col("first.turn")), F.lit(False)) & F.col("said").isNotNull())
            .toDF("conv_id", "turn", "role", "text", "repeated")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))


def conversations_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    """The conversations of a partition, one after the other, each as a stream of turns."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            whole = batch.astype({"conv_id": "Int64", "turn": "Int64"}).astype(object)
            yield from zip(*[whole[c].where(whole[c].notna(), None) for c in ("conv_id", "turn", "role", "text", "repeated")])

    def turns(own: Iterator[tuple]) -> Iterator[Turn]:
        before = None
        for row in own:
            # Copies within one turn lie side by side.
            yield Turn(*row[1:4], fault(row[3], row[4] or row[1:4] == before))
            before = row[1:4]

    for conv_id, own in groupby(rows(), key=lambda row: row[0]):
        yield conv_id, turns(own)


def edits_of(turns: Iterator[Turn], seen: Callable[[Turn], None] = lambda turn: None,
             paid: Callable[[int], None] = lambda cost: None) -> Iterator[tuple[str, str, str]]:
    """The edits of one conversation in order; ``seen`` gets every turn and ``paid`` the whole cost."""
    repair = TurnRepair()
    for turn in turns:
        seen(turn)
        yield from repair.add(turn)
    cost, rest = repair.finish()
    paid(cost)
    yield from rest


def in_frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Tables of at most ``ROWS_OUT`` rows; the first column is a nullable id."""
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == ROWS_OUT:
            yield pd.DataFrame(waiting, columns=columns).astype({columns[0]: "Int64"})
            waiting = []
    yield pd.DataFrame(waiting, columns=columns).astype({columns[0]: "Int64"})


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Edits that make ``conversations(conv_id, turn, role, text)`` sound: ``conv_id, place, edit, role, text``.

    ``edit`` is ``K`` (kept), ``R`` (given the role shown), ``I`` (inserted, without text) or ``D``
    (deleted); the repaired conversation is all rows but the deleted ones, by ``place``. Turns without
    text and repeated messages are always deleted; keeping a turn that breaks off costs as much as an insertion.

    Turns are taken by ``turn``, NULL first, then role and text. NULL roles and texts are empty ones.
    Rows without ``conv_id`` form one conversation. Other input columns are not read.
    """

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((conv_id, place, *edit) for conv_id, turns in conversations_of(batches) for place, edit in enumerate(edits_of(turns)))
        yield from in_frames(rows, ["conv_id", "place", "edit", "role", "text"])

    return in_order(conversations).mapInPandas(repair, "conv_id long, place long, edit string, role string, text string")


class Summary:
    """What is wrong with a conversation and what its repair did, gathered as both stream by."""

    COLUMNS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "repaired_sha256 string")

    def __init__(self) -> None:
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def see(self, turn: Turn) -> None:
        if turn.turn is not None and turn.turn != self.last:
            self.first = turn.turn if self.first is None else self.first
            self.last = turn.turn
            self.turns += 1
        if turn.fault:
            self.faults[turn.fault] += 1
        self.illegal += self.before is not None and self.before + turn.role[:1] not in ("su", "ua", "au")
        self.before = turn.role[:1]

    def pay(self, cost: int) -> None:
        self.cost = cost

    def of(self, turns: Iterator[Turn]) -> tuple:
        audit, digest, between = [], hashlib.sha256(), b""
        for edit, role, text in edits_of(turns, self.see, self.pay):
            audit.append(edit)
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(audit), digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and letters of the edits, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring turns whose roles may not follow each
    other. Rows are read as in :func:`repair_conversations`.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in Summary.COLUMNS.split(", ")]
        yield from in_frames(((conv_id, *Summary().of(turns)) for conv_id, turns in conversations_of(batches)), ["conv_id", *names])

    return in_order(conversations).mapInPandas(report, f"conv_id long, {Summary.COLUMNS}")
