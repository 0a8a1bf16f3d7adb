"""Component labelling against a plain union-find over the same links."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.components import connected_components


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_code = {}
    for user, code in links:
        find(user)
        if code in by_code:
            a, b = find(user), find(by_code[code])
            parent[max(a, b)] = min(a, b)
        else:
            by_code[code] = user
    members = {}
    for user in parent:
        members.setdefault(find(user), []).append(user)
    return {user: min(group) for group in members.values() for user in group}


def _links(seed: int):
    rng = random.Random(seed)
    links = []
    # A chain of 256 users, smallest id at one end: each neighbour pair shares one code.
    chain = list(range(1000, 1256))
    for i, (a, b) in enumerate(zip(chain, chain[1:])):
        links += [(a, f"chain{i}"), (b, f"chain{i}")]
    # One hot code sent by many users, some of them also on the chain.
    for user in rng.sample(range(2000, 2600), 300) + [1255]:
        links.append((user, "hot"))
    # Pairs, singletons and repeated links.
    for p in range(50):
        links += [(3000 + 2 * p, f"pair{p}"), (3001 + 2 * p, f"pair{p}")] * 2
        links.append((4000 + p, f"alone{p}"))
    rng.shuffle(links)
    return links


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    links = _links(seed)
    edges = spark.createDataFrame(links, "id long, action string")
    # Plain min-label propagation needs one round per chain link (255 here);
    # with pointer jumping a 256-long chain settles in about nine.
    got = {r["id"]: r["component"]
           for r in connected_components(edges, "id", "action", max_rounds=14).collect()}
    assert got == _union_find(links)
