"""Repairs of small made-up conversations against a search through all repairs."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tidemark.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place string"


def _faults(rows: list[tuple]) -> list[str | None]:
    out, seen = [], set()
    for _, _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(rows: list[tuple], faults: list[str | None]) -> tuple[int, str, list[tuple]]:
    """Best-first search over (turns used, roles so far): the first complete repair is the cheapest."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, i, roles, kept = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, list(kept)
        if (i, roles) in done:
            continue
        done.add((i, roles))
        steps = []
        if i < len(rows):
            _, _, role, text = rows[i]
            steps.append((4, "D", 1, "", None))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                steps.append((extra, "K", 1, role[:1], (role, text)))
                steps += [(3 + extra, "R", 1, new[:1], (new, text)) for new in ("user", "assistant")]
        steps += [(3, "I", 0, new[:1], (new, "")) for new in ("user", "assistant")]
        for price, edit, used, role, turn in steps:
            if re.fullmatch("s?(ua)*u?", roles + role) and len(roles + role) <= len(rows) + 3:
                heapq.heappush(queue, (cost + price, edits + edit, i + used, roles + role, kept + ((turn,) if turn else ())))
    raise AssertionError("every conversation can be emptied")


def _conversations(n: int, longest: int) -> list[tuple]:
    chosen, rows = random.Random(7), []
    for conv in range(n):
        for turn in range(chosen.randint(1, longest)):
            role = chosen.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            text = chosen.choice(["Yes.", "No!", "cut of", "", " \n", None, f"Made up {turn}.", f"Made up {turn}"])
            rows += [(conv, chosen.choice([turn, turn, turn, None]), role, text, "x", "y")] * chosen.choice([1, 1, 1, 2])
    return rows


def _expected(rows: list[tuple]) -> dict[int, tuple]:
    out = {}
    for conv in {r[0] for r in rows}:
        own = [(c, t, " " if role is None else role, " " if text is None else text) for c, t, role, text, *_ in rows if c == conv]
        own.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode()))
        faults = _faults(own)
        cost, audit, kept = _cheapest(own, faults)
        turns = {r[1] for r in own} - {None}
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(own, own[1:])]
        text = "\n".join(f"{role}:{said}" for role, said in kept)
        out[conv] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                     sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return out


@pytest.mark.parametrize("size", [128, 3])
def test_cheapest_repair(spark, nothing, size):
    """Also when conversations are aligned in slices of three turns."""
    rows = _conversations(150, 8)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = repair.repair_reports(repair.repaired_turns(table, size)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _expected(rows)


def test_slices_give_the_same_repair():
    """A made-up conversation of many turns, whole and in slices."""
    chosen = random.Random(3)
    turns = [(chosen.choice("uuaas"), chosen.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(400)]
    best = lambda repairs: min(repairs[x] for x in ("", "a") if x in repairs)
    whole = best(repair.extended({"": (0, "")}, turns))
    parts = {"": (0, "")}
    for i in range(0, 400, 7):
        parts = repair.extended(parts, turns[i:i + 7])
    assert best(parts) == whole


def test_turns_after_repair(spark, nothing):
    """A made-up dialogue with a fault of each kind."""
    said = [(1, "system", "Be brief."), (2, "user", "Why?"), (2, "user", "Why?"), (3, "user", "So."), (4, "user", ""), (5, "user", "And?")]
    table = spark.createDataFrame([(9, turn, role, text, None, None) for turn, role, text in said], SCHEMA)
    turns = sorted(repair.repaired_turns(table).collect(), key=lambda r: r.place)
    assert "".join(r.edit for r in turns) == "KKDIKDR"
    assert [(r.role, r.text) for r in turns if r.edit != "D"] == [
        ("system", "Be brief."), ("user", "Why?"), ("assistant", ""), ("user", "So."), ("assistant", "And?")]


def test_no_turns(spark, nothing):
    """Conversations that lost all turns keep a row; an empty table has none."""
    none = spark.createDataFrame([], SCHEMA)
    report = repair.repair_reports(repair.repaired_turns(none), spark.createDataFrame([(4,), (4,), (None,)], "conv_id long"))
    assert sorted(map(tuple, report.collect()), key=str) == [
        (conv, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) for conv in (4, None)]
    assert repair.repair_reports(repair.repaired_turns(none)).count() == 0
