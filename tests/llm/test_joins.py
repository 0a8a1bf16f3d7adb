"""The partition join against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import partition_join
from test_copies import _near


def _linked_sets(chosen: random.Random, size: int, percent: int) -> tuple[set, set]:
    """Two sets that differ as much as a link allows."""
    one = {chosen.getrandbits(63) for _ in range(size)}
    most = 2 * size * (100 - percent) // (100 + percent)
    two, lost = set(one), chosen.randint(0, most)
    two -= set(chosen.sample(sorted(two), lost))
    two |= {chosen.getrandbits(63) for _ in range(most - lost)}
    while 100 * len(one & two) < percent * len(one | two):
        two.discard(next(iter(two - one), None)) if two - one else two.add(next(iter(one - two)))
    return one, two


@pytest.mark.parametrize("percent", [80, 90, 97])
@pytest.mark.parametrize("few", [None, 0, 6])
def test_linked_sets_share_an_entry(percent, few):
    """Whatever the size, and also when many parts count as too small."""
    chosen = random.Random(percent)
    for _ in range(300):
        pair = [np.array(sorted(x), dtype=np.uint64) for x in _linked_sets(chosen, int(10 ** chosen.uniform(0, 1.8 if few else 2.8)), percent)]
        keys, bounds = partition_join.entries(np.concatenate(pair), np.array([0, len(pair[0]), len(pair[0]) + len(pair[1])]), percent, few)
        assert set(keys[:bounds[1]].tolist()) & set(keys[bounds[1]:].tolist())


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_joined_groups(documents, rows, width, percent):
    found = partition_join.joined_groups(documents, width, percent).collect()
    assert len(found) == len(rows)
    want = _near([r for r in dict.fromkeys(rows) if r[0] is not None], width, percent)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want
    assert len(set(want.values())) < len(want) - 5


@pytest.mark.parametrize("block", [1024, 3])
def test_chains_of_links(spark, nothing, monkeypatch, block):
    """Made-up texts of which each is linked with the next few only, also in blocks of three."""
    monkeypatch.setattr(partition_join, "BLOCK", block)
    words = [f"w{i}" for i in range(400)]
    texts = [(i, " ".join(words[4 * i:4 * i + 200])) for i in range(40)]
    texts += [(100 + i, " ".join(words[:100] + [f"x{i}y{j}" for j in range(30)])) for i in range(10)]
    found = partition_join.joined_groups(spark.createDataFrame(texts, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == _near(texts, 3, 90)


def test_join_of_nothing(nothing):
    assert partition_join.joined_groups(nothing).count() == 0
