"""Repair of conversations against trying all edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tripvane.llm import turn_repair
from tripvane.llm.turn_repair import Turn, TurnRepair, edits_of


def plain_repair(turns: list[Turn]) -> tuple[int, str]:
    """The least cost and the first edits, by trying everything with at most one insertion before each turn and at the end."""
    best = None
    for edits in itertools.product(("D", "K", "Ru", "Ra"), repeat=len(turns)):
        for inserts in itertools.product(("", "u", "a"), repeat=len(turns) + 1):
            initials, audit, cost = "", "", 0
            for turn, edit, insert in zip([*turns, None], [*edits, ""], inserts):
                initials, audit, cost = initials + insert, audit + "I" * bool(insert), cost + 5 * bool(insert)
                if turn is None:
                    continue
                audit += edit[0]
                initials += {"D": "", "K": turn.role[:1]}.get(edit, edit[1:])
                cost += {"D": 2, "K": 0}.get(edit, 1) + 5 * (edit != "D" and turn.fault == "truncated")
                cost += 1000 * (edit != "D" and turn.fault in ("blank", "duplicate"))
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


@pytest.mark.parametrize("seed", range(40))
def test_edits_are_cheapest_and_first(seed):
    rng = random.Random(seed)
    turns = [Turn(i, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), f"text {i}",
                  rng.choice([None, None, None, "truncated", "blank"])) for i in range(rng.randint(0, 4))]
    costs = []
    edits = list(edits_of(iter(turns), paid=costs.append))
    assert (costs[0], "".join(e[0] for e in edits)) == plain_repair(turns)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for edit, role, _ in edits if edit != "D"))


def test_final_edits_leave_memory():
    rng = random.Random(3)
    turns = [Turn(i, ("user", "assistant")[i % 2] if rng.random() < 0.9 else "user", str(i), None) for i in range(20_000)]
    whole, repair, given, most = list(edits_of(iter(turns))), TurnRepair(), [], 0
    for turn in turns:
        given += repair.add(turn)
        most = max(most, repair.open)
    assert most < 1000 and given == whole[:len(given)] and len(given) > 19_000
    assert given + list(repair.finish()[1]) == whole


def test_report_and_turns_of_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be brief.", 1), (1, 1, "user", "Hello?", 1), (1, 1, "user", "Hello?", 1), (1, 4, "assistant", "Yes.", 1),
        (2, None, None, None, 1), (2, None, "user", " \t", None),
        (3, 0, "user", "One.", 1), (3, 1, "user", "Two.", 1), (3, 2, "assistant", "It breaks", 1), (3, 3, "user", "One.", 1),
        (None, 0, "user", "Who?", 1), (None, 1, "assistant", "Me.", 1),
    ]
    talks = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, repeated int")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(talks).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 0, 1, 2, "KKDK", sha("system:Be brief.", "user:Hello?", "assistant:Yes.")),
        2: (0, 2, 0, 0, 1, 4, "DD", sha()),
        3: (0, 0, 1, 1, 1, 5, "KRDD", sha("user:One.", "assistant:Two.")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?", "assistant:Me.")),
    }
    edits = turn_repair.repair_conversations(talks).where("conv_id = 3").orderBy("place").collect()
    assert [(r.edit, r.role, r.text) for r in edits] == [
        ("K", "user", "One."), ("R", "assistant", "Two."), ("D", "assistant", "It breaks"), ("D", "user", "One.")]
    assert turn_repair.repair_report(talks.where("conv_id > 9")).count() == 0
