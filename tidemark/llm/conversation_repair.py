"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Written as first letters of the roles, the sound
forms are ``""``, ``ua``, ``uaua``, ... and ``sua``, ``suaua``, ...

Turns are aligned with these strings as in Wagner and Fischer's edit distance.
One table serves every length, because each string begins with the shorter
ones. A simple repair, found first, bounds the cost; by Ukkonen's argument only
cells near the diagonal can beat it, and no others are filled. Cells hold the
edits themselves, so that of equally cheap repairs the first in ASCII order wins.

A conversation is aligned in slices. Between them only the best repair per
role given last is needed, and turns on which these repairs agree are passed
on at once, so a conversation may be longer than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.quality_rules import SPACE

#: Cost of each edit: keep, give the role that fits, delete, insert an empty turn.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: Extra cost of a truncated turn that stays.
TRUNCATED = 3
#: No repair that costs more than the best one by this can still win: two inserted turns and a deleted one make up for any start.
BEHIND = 2 * COSTS["I"] + COSTS["D"]
SLICE = 128
#: What may follow each role given last ("": none yet).
GOES_ON = {"": ["sua", "ua"], "s": ["ua"], "a": ["ua"], "u": ["au"]}
NAMES = {"u": "user", "a": "assistant"}

TURN = "conv_id long, place long, edit string, fault string, turn long, old_role string, role string, text string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _target(start: str, length: int) -> str:
    """``start`` with its last two roles repeated up to ``length``."""
    return (start + start[-2:] * (length // 2 + 1))[:length]


def aligned(turns: list[tuple[str, str | None]], start: str, limit: int) -> Iterator[tuple[str, int, str]]:
    """``(last role, cost, edits)`` that fit ``turns`` (role letter, fault) to each beginning of the roles ``start``...

    Repairs that cost more than ``limit`` may be missing.
    """
    wide, deep = limit // COSTS["I"], limit // COSTS["D"]
    target = _target(start, len(turns) + wide + 1)

    def with_inserts(row: dict[int, tuple[int, str]], at: int) -> None:
        before = row.get(at - 1)
        if before and target[at - 1] != "s":
            added = (before[0] + COSTS["I"], before[1] + "I")
            row[at] = min(row.get(at, added), added)

    row = {0: (0, "")}
    for at in range(1, wide + 1):
        with_inserts(row, at)
    for i, (role, fault) in enumerate(turns, 1):
        above, row = row, {}
        # The first two columns are the repairs that keep nothing, or a system turn only.
        for at in sorted({0, 1, *range(max(0, i - deep), i + wide + 1)}):
            options = []
            if at in above:
                options.append((above[at][0] + COSTS["D"], above[at][1] + "D"))
            if at - 1 in above and fault not in ("blank", "duplicate"):
                edit = "K" if role == target[at - 1] else "R"
                if edit == "K" or target[at - 1] != "s":
                    cost, edits = above[at - 1]
                    options.append((cost + COSTS[edit] + TRUNCATED * (fault == "truncated"), edits + edit))
            if options:
                row[at] = min(options)
            with_inserts(row, at)
    for at, (cost, edits) in row.items():
        yield target[at - 1] if at else "", cost, edits


def _simple_cost(turns: list[tuple[str, str | None]], start: str) -> int:
    """Cost of deleting what must go and renaming the rest in order."""
    cost, kept = 0, 0
    target = _target(start, len(turns))
    for role, fault in turns:
        if fault in ("blank", "duplicate"):
            cost += COSTS["D"]
        else:
            cost += COSTS["R"] * (role != target[kept]) + TRUNCATED * (fault == "truncated")
            kept += 1
    return cost


def extended(repairs: dict[str, tuple[int, str]], turns: list[tuple[str, str | None]]) -> dict[str, tuple[int, str]]:
    """The best repair per last role, carried on over more turns."""
    out: dict[str, tuple[int, str]] = {}
    for last, (paid, done) in repairs.items():
        # Either last role is within two inserted turns of the simple repair.
        limit = _simple_cost(turns, GOES_ON[last][-1]) + 2 * COSTS["I"]
        for start in GOES_ON[last]:
            for role, cost, edits in aligned(turns, start, limit):
                new = (paid + cost, done + edits)
                role = role or last
                out[role] = min(out.get(role, new), new)
    best = min(out.values())[0]
    return {role: repair for role, repair in out.items() if repair[0] <= best + BEHIND}


def _edited(conv: int | None, rows: Iterator[tuple], size: int) -> Iterator[tuple]:
    """The turns of one conversation, in order, with the edits of its cheapest repair."""
    repairs, held = {"": (0, "")}, []
    place, last = 0, ""

    def given(edits: str) -> Iterator[tuple]:
        nonlocal place, last
        used = 0
        for edit in edits:
            _, turn, role, text, fault = (None, None, None, "", None) if edit == "I" else held[used]
            used += edit != "I"
            new = role if edit == "K" else None if edit == "D" else NAMES["a" if last == "u" else "u"]
            last = new[:1] if new else last
            yield conv, place, edit, fault, turn, role, new, text
            place += 1
        del held[:used]

    more = True
    while more:
        part = [row for _, row in zip(range(size), rows)]
        more = len(part) == size
        held += part
        repairs = extended(repairs, [(role[:1], fault) for _, _, role, _, fault in part])
        if not more:
            repairs = {"": min(repair for role, repair in repairs.items() if role in ("", "a"))}
        sure = commonprefix([edits for _, edits in repairs.values()])
        repairs = {role: (cost, edits[len(sure):]) for role, (cost, edits) in repairs.items()}
        yield from given(sure)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, characters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size; the last column is the long one."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1])
        if size > characters:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _repair(size: int):
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=itemgetter(0))
        yield from _batches((turn for conv, rows in conversations for turn in _edited(conv, rows, size)), _arrow(TURN))
    return repair


def repaired_turns(turns: DataFrame, size: int = SLICE) -> DataFrame:
    """Every turn of ``turns`` (``conv_id, turn, role, text``) with its edit, and the turns that were added.

    ``place`` numbers a conversation's turns from 0 in the order of ``turn``
    (nulls first; equal ones by role and text), and ``role`` is the role after
    the repair, null for a deleted turn. ``edit`` is one of ``COSTS``. ``fault``
    is a turn's first fault: ``blank`` (no text), ``duplicate`` (role and text
    of an earlier turn), ``truncated`` (doesn't end in a full stop, question or
    exclamation mark) or null. Blank and duplicate turns are always deleted. A
    null role or text counts as one blank; rows without conv_id are one
    conversation. Other columns are left out, and an empty table gives none.
    ``size`` is the number of turns aligned at once; it doesn't change the result.
    """
    plain = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", "blank").when(F.col("_copy") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (plain.withColumn("_copy", copy).select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair(size), TURN))


def _report(conv: int | None, rows: Iterator[tuple]) -> tuple:
    found = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = before = None
    turns = illegal = cost = kept = 0
    edits, digest = [], hashlib.sha256()
    for _, _, edit, fault, turn, old_role, role, text in rows:
        edits.append(edit)
        cost += COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            digest.update(("\n" * (kept > 0) + f"{role}:{text}").encode())
            kept += 1
        if edit == "I":
            continue
        if fault:
            found[fault] += 1
        illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
        before = old_role[:1]
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
    return (conv, last - first + 1 - turns if turns else 0, *found.values(), illegal, cost, "".join(edits), digest.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), key=itemgetter(0))
    yield from _batches((_report(conv, rows) for conv, rows in conversations), _arrow(REPORT))


def repair_reports(repaired: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``repaired_turns``: its faults, and its repair in short.

    ``gaps`` are numbers missing between the smallest and the largest ``turn``,
    ``illegal`` counts neighbours whose roles can't follow each other before the
    repair, ``audit`` has the edits in order and ``repaired_sha256`` is the hash
    of the repaired conversation, a line ``role:text`` per turn. With
    ``conversations``, every conv_id of that table has a row, also without turns.
    """
    found = (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_summaries, REPORT))
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(b""), 256)}
    return (every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("_id").alias("conv_id"),
                    *[F.coalesce(c, empty.get(c, F.lit(0).cast("long"))).alias(c) for c in found.columns[1:]]))
