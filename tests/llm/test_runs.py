"""Periodic runs against a direct search over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import periodic_runs


def _runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period; of equal stretches the smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


def _text(chosen: random.Random, letters: int) -> list[int]:
    """Stretches of a small alphabet, some of them repeated."""
    out = []
    for _ in range(chosen.randint(0, 6)):
        part = [chosen.randrange(letters) for _ in range(chosen.randint(1, 12))]
        whole = part * chosen.choice([1, 1, 2, 4, 5, 9])
        out += whole[:len(whole) - chosen.randrange(len(part))]
    return out


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
@pytest.mark.parametrize("window", [8, 256])
def test_runs(monkeypatch, letters, window):
    monkeypatch.setattr(periodic_runs, "WINDOW", window)
    chosen = random.Random(letters)
    for _ in range(400):
        codes = _text(chosen, letters)
        assert periodic_runs.runs(np.array(codes, dtype=np.int64)) == _runs(codes)


def test_squares():
    """At each end, the shortest repeated part is among the squares, and every square repeats."""
    chosen = random.Random(5)
    for _ in range(200):
        codes = _text(chosen, 3)[:60]
        found = set(periodic_runs.squares(codes))
        for end in range(1, len(codes) + 1):
            every = [p for p in range(1, end // 2 + 1) if codes[end - 2 * p:end - p] == codes[end - p:end]]
            assert not every or (end, every[0]) in found
            assert {p for e, p in found if e == end} <= set(every)


def test_long_period_in_a_long_text():
    """Made-up words with a period of thousands, between words that occur once."""
    part = np.random.default_rng(1).integers(0, 500, 3000)
    codes = np.concatenate((np.arange(1000, 6000), np.tile(part, 5)[:-100], np.arange(7000, 9000)))
    assert periodic_runs.runs(codes) == [(5000, 14900, 3000)]


def test_collapsed_texts(spark, documents, rows, nothing):
    found = periodic_runs.without_periodic_runs(documents).collect()
    assert len(found) == len(rows)
    assert sorted(r.text for r in found) == sorted(b" ".join((row[1] or "").encode().split()).decode() for row in rows)
    texts = ["the end " * 4 + "now", "no no no no no\nno", "no no no no no No", "é ж " * 3, "x y " * 7, None]
    found = periodic_runs.without_periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in found} == {
        0: ("the end now", [(0, 8, 2)]), 1: ("no", [(0, 6, 1)]), 2: ("no no no no no No", []),
        3: ("é ж é ж é ж", []), 4: ("x y", [(0, 7, 1)]), 5: ("", [])}
    assert periodic_runs.without_periodic_runs(nothing).count() == 0
