"""Lenient reading of quarantined messages, against plain Python, and the tables it leaves."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from payload_rules import decode_body
from tidemark import jobs
from tidemark.plans.repair import repair_quarantine

CODE = "ABCDEFGHIJKLMNOPQRST"
CAPITALS = {i: i - 32 for i in range(97, 123)}
WHITE = " \t\r\n"


def _expected(body: str | None) -> tuple[bool, int | None, str | None]:
    kind, members = decode_body(None if body is None else body.encode())
    if kind != "json" or type(members).__name__ != "_Members":
        return False, None, None
    found = {}
    for name in ("id", "action"):
        exact = [v for k, v in members if k == name]
        alike = [v for k, v in members if k.translate(CAPITALS) == name.upper()]
        found[name] = (exact or alike or [None])[-1]
    ident, action = found["id"], found["action"]
    if isinstance(ident, str):
        digits = ident.strip(WHITE)
        ident = int(digits) if digits.removeprefix("-").isascii() and digits.removeprefix("-").isdigit() else None
    good = type(ident) is int and -2**63 <= ident < 2**63 and isinstance(action, str)
    action = action.strip(WHITE).translate(CAPITALS) if good else ""
    good = good and len(action) == 20 and action.isascii() and all(c.isdigit() or c.isupper() for c in action)
    return (True, ident, action) if good else (False, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    bodies = {(r.partition, r.offset): r.body for r in jobs.payload_quarantine(spark, root).collect()}
    found = jobs.quarantine_repair(spark, root).collect()
    assert len(found) == len(bodies)
    assert {(r.partition, r.offset): (r.repaired, r.id, r.action) for r in found} == {k: _expected(b) for k, b in bodies.items()}
    assert any(r.repaired for r in found) and not all(r.repaired for r in found)


def test_tables_hold_each_message_once(spark, scratch):
    """Made-up bodies, most of them damaged."""
    bodies = [f'{{"id": 1, "action": "{CODE}"}}', f'{{"ID": " -7\\n", "Action": " {CODE.lower()}\\t"}}', f'{{"id": null, "Id": 3, "action": "{CODE}"}}',
              f'{{"iD": 2, "Id": "4", "action": "{CODE}"}}', f'{{"\\u0069d": "5", "action": "{CODE}"}} rest', f'{{"id": "9223372036854775808", "action": "{CODE}"}}',
              f'{{"id": "6.0", "action": "{CODE}"}}', '{"id": "8", "action": 12345678901234567890}', f'{{"id": "٣", "action": "{CODE}"}}',
              f'[{{"id": "1", "action": "{CODE}"}}]', '{"id": "1"', "", None, f'{{"id": true, "action": "{CODE}"}}']
    table = spark.createDataFrame([(None if b is None else b.encode(), "member-actions", 0, i, None) for i, b in enumerate(bodies)],
                                  "value binary, topic string, partition int, offset long, timestamp timestamp")
    outcome, valid, quarantine = repair_quarantine(table, scratch)
    assert {r.offset: r.id for r in outcome.collect() if r.repaired} == {1: -7, 3: 4, 4: 5}
    assert {r.offset: r.id for r in valid.collect()} == {0: 1, 1: -7, 3: 4, 4: 5}
    assert Counter(r.offset for r in valid.select("offset").union(quarantine.select("offset")).collect()) == Counter(range(len(bodies)))
