"""Sliced ordered scans against a plain-Python computation.

A tiny ``target_rows`` forces the hot-group path (slices, carry-in across
slice boundaries, slice bases), which ordinary test sizes never reach.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from compare import assert_same
from tidemark.plans.clocks import corrected_record_times
from tidemark.plans.journeys import session_funnel
from tidemark.plans.reference import reference_sql
from tidemark.sources.tables import BusTables


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # Group "hot" holds most rows, with repeated positions; others are small.
    for i in range(400):
        rows.append(("hot", rng.randint(0, 60), i, rng.randint(0, 3)))
    for g in ("a", "b", "c"):
        for i in range(rng.randint(1, 6)):
            rows.append((g, rng.randint(0, 100), 1000 + i, rng.randint(0, 3)))
    rows.append(("single", 5, 2000, 1))
    return rows


def _expected(rows):
    groups = defaultdict(list)
    for g, pos, tie, val in rows:
        groups[g].append((pos, tie, val))
    prev, number, running = {}, {}, {}
    for g, items in groups.items():
        items.sort()
        total = 0
        for n, (pos, tie, val) in enumerate(items, start=1):
            prev[(g, tie)] = items[n - 2][0] if n > 1 else None
            number[(g, tie)] = n
            total += val
            running[(g, tie)] = total
    return prev, number, running


@pytest.mark.parametrize("name", ["corrected_record_times", "session_funnel"])
def test_reports_with_forced_slices(spark, odd, name):
    """Small slices and blocks give what the reference SQL gives, also for the busiest user and partition."""
    tables = BusTables(spark, odd)
    if name == "session_funnel":
        found = session_funnel(tables.journeys, target_rows=40)
    else:
        found = corrected_record_times(tables.records, tables.receipts, block=11, target_rows=40)
    assert_same(found, odd, reference_sql(name))
