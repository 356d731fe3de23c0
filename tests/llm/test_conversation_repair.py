"""Repaired conversations against all possible edits, on made-up turns with every kind of fault."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from bidlake.llm import conversation_repair as cr


def fault_of(rows: list[tuple[str, str]], i: int) -> str | None:
    said = rows[i][1].strip(" \t\n\x0b\f\r")
    return "blank" if not said else "duplicate" if rows[i] in rows[:i] else None if said[-1] in ".!?" else "truncated"


def fitting_roles(kept: list[str | None]) -> list[str] | None:
    """The initials that the repaired turns must have, if those given fit; None stands for user or assistant."""
    for first in ("", "s"):
        wanted = (first + "ua" * len(kept))[:len(kept)]
        if re.fullmatch("(s?(ua)+)?", wanted) and all(w in "ua" if k is None else w == k for k, w in zip(kept, wanted)):
            return list(wanted)
    return None


def brute_force(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and text of the best of all repairs with at most two inserted turns in a place."""
    names, best = {"u": "user", "a": "assistant"}, None
    choices = [["", "I", "II"]]
    for i in range(len(rows)):
        choices = [*choices, ["D"] if fault_of(rows, i) in ("blank", "duplicate") else ["D", "K", "R"], ["", "I", "II"]]
    for parts in itertools.product(*choices):
        letters, turn, cost, kept = "".join(parts), 0, 0, []
        for letter in letters:
            role, text = rows[turn] if letter != "I" else ("", "")
            turn += letter != "I"
            cost += {"K": 0, "R": 3, "D": 4, "I": 3}[letter] + 3 * (letter in "KR" and fault_of(rows, turn - 1) == "truncated")
            if letter != "D":
                kept.append((role[:1] if letter == "K" else None, role, text))
        if best and (cost, letters) >= best[:2]:
            continue
        fit = fitting_roles([initial for initial, _, _ in kept])
        if fit is not None:
            best = cost, letters, "\n".join(f"{role if initial else names[new]}:{text}" for (initial, role, text), new in zip(kept, fit))
    return best


def test_search_finds_the_best_of_all_repairs():
    made = random.Random(1)
    for _ in range(250):
        rows = [(made.choice(["user", "assistant", "system", "tool", " "]), made.choice(["a.", "b!", "c", " ", "d?", "e\n"])) for _ in range(made.randrange(5))]
        repair, edits = cr.Repair(), []
        for i, (role, text) in enumerate(rows):
            edits += repair.add(role, text, fault_of(rows, i))
        edits += repair.finish()
        text = "\n".join(f"{e.role}:{e.turn[1] if e.turn else ''}" for e in edits if e.kind != "D")
        assert (repair.cost, "".join(e.kind for e in edits), text) == brute_force(rows), rows


def test_only_open_edits_are_held():
    """Turns leave the tree as they pass.

    They can't where the best first edit depends on how the conversation ends, as with turns of users only.
    """
    for roles in (["user", "assistant"], ["tool", "user", "assistant"], ["assistant", "assistant", "user"], ["user", "user", "assistant", "assistant"]):
        repair, total, most = cr.Repair(), 0, 0
        for i in range(3000):
            total += len(repair.add(roles[i % len(roles)], f"{i}.", None))
            most = max(most, i - total)
        assert most < 50, roles


def test_report_and_edits(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"), (1, 7, "user", "\t "),
        (2, None, "assistant", None), (2, None, None, "x."), (3, 5, "user", "Why?"), (3, 6, "assistant", "So it is."), (None, 1, "user", ""),
    ]
    table = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn int, role string, text string, cost int").repartition(3)
    found = {r.conv_id: r for r in cr.repair_report(table).collect()}
    assert found.keys() == {1, 2, 3, None}
    for own, row in found.items():
        turns = sorted(((t, r or " ", x or (" " if x is None else x)) for c, t, r, x in rows if c == own), key=lambda t: (t[0] is not None, *map(lambda v: v or 0 if not isinstance(v, str) else v, t)))
        said = [(role, text) for _, role, text in turns]
        cost, audit, text = brute_force(said)
        faults = [fault_of(said, i) for i in range(len(said))]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
    assert (found[1].gaps, found[1].illegal, found[2].gaps, found[2].illegal) == (4, 1, 0, 1)
    edits = cr.repaired_turns(table).where("conv_id = 1").orderBy("step").collect()
    assert [(e.edit, e.turn, e.role, e.text) for e in edits] == [
        ("K", 0, "system", "Be kind."), ("K", 1, "user", "Hi?"), ("K", 3, "assistant", "Hello"), ("D", 3, "assistant", "Hello"), ("D", 7, "user", "\t ")]
    assert cr.repair_report(table.limit(0)).count() == cr.repaired_turns(table.limit(0)).count() == 0
