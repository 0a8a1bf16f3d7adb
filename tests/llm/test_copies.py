"""Exact and near copies against brute force over small documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_copies, near_copies
from tidemark.llm.tables import possibly_in
from tidemark.llm.words import text_slices, shingle_hashes, word_hashes

import pyarrow as pa

from conftest import passage


def _sets(texts: list[str | None], width: int) -> list[frozenset]:
    out = []
    for text in texts:
        words = (text or "").encode().lower().split()
        out.append(frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset())
    return out


def _near(rows: list[tuple], width: int, percent: int) -> dict[int, int]:
    """Smallest id reachable from each document, by comparing all pairs."""
    ids = [r[0] for r in rows]
    sets = _sets([r[1] for r in rows], width)
    label = {i: i for i in ids}
    changed = True
    links = [(a, b) for i, a in enumerate(ids) for j, b in enumerate(ids[:i])
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("primes", [exact_copies.PRIMES, ((5, 2), (7, 3))])
def test_exact_copy_groups(documents, rows, primes):
    """Also with tiny primes, under which most fingerprints collide, and chunks shorter than most texts."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    want = Counter()
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep) for i in ids)
    found = exact_copies.exact_copy_groups(documents, chunk=64, primes=primes).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == want


def test_without_exact_copies(documents, rows):
    left = exact_copies.without_exact_copies(documents)
    assert left.columns == documents.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter({r[1] or "" for r in rows})


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_copy_groups(documents, rows, width, percent):
    found = near_copies.near_copy_groups(documents, width, percent).collect()
    assert len(found) == len(rows)
    want = _near([r for r in dict.fromkeys(rows) if r[0] is not None], width, percent)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert len(set(want.values())) < len(want) - 5  # copies and near copies are there to be found


def test_copies_of_nothing(nothing):
    assert exact_copies.exact_copy_groups(nothing).count() == 0
    assert near_copies.near_copy_groups(nothing).count() == 0


def test_signatures_estimate_similarity():
    """The share of equal slots is close to the Jaccard similarity of the sets."""
    random = np.random.default_rng(3)
    for shared in (0, 100, 300):
        pool = random.integers(0, 2**63, 800 - shared).astype(np.uint64)
        values = np.concatenate((np.sort(pool[:400]), np.sort(np.concatenate((pool[:shared], pool[400:])))))
        one, two = near_copies.signatures(values, np.array([0, 400, 800]))
        assert abs((one == two).mean() - shared / (800 - shared)) < 0.15


def test_blocks_of_a_large_cluster_agree(monkeypatch, documents, rows):
    """Links are the same when clusters are compared block against block."""
    monkeypatch.setattr(near_copies, "BLOCK", 2)
    found = near_copies.near_copy_groups(documents).collect()
    want = _near([r for r in dict.fromkeys(rows) if r[0] is not None], 3, 85)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want


def test_work_grows_with_the_cluster(monkeypatch, spark, nothing):
    """Variants of one made-up template, among them some that only reach each other: few texts are read twice."""
    monkeypatch.setattr(near_copies, "BLOCK", 20)
    base = passage(1, 120).split(" ")
    far = base[:100] + passage(2, 14).split(" ")  # like the template, but below the threshold
    texts = [" ".join([*(far if i % 40 == 0 else base), f"page{i}"]) for i in range(400)]
    read = []
    verified = near_copies._verified_groups

    def counted(clusters, with_text, verify):
        return verified(clusters, lambda rows: read.append(rows.count()) or with_text(rows), verify)

    monkeypatch.setattr(near_copies, "_verified_groups", counted)
    found = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == _near(list(enumerate(texts)), 3, 85)
    assert sum(read) < 4 * len(texts)  # all pairs of blocks would take 20 times


def test_copies_in_many_blocks(monkeypatch, documents, rows):
    """A large group meets its texts in several tasks; nothing changes but that."""
    want = Counter(exact_copies.exact_copy_groups(documents).collect())
    monkeypatch.setattr(exact_copies, "BLOCK", 2)
    assert Counter(exact_copies.exact_copy_groups(documents).collect()) == want


def test_shingles_are_those_of_the_words():
    texts = ["a b c d", "A B  c\td", "", None, "a b", "a b a b a b a b"]
    for _, data, offsets in text_slices(pa.array(texts)):
        _, bounds = shingle_hashes(*word_hashes(data, offsets), 3)
    assert np.diff(bounds).tolist() == [len(s) for s in _sets(texts, 3)]


def test_only_texts_with_a_partner_are_moved(spark):
    """Few rows without a partner are left before the join, and none with one is lost."""
    wide = spark.range(-5000, 5000).select(F.col("id").alias("node"), F.lit("text").alias("text"))
    rows = spark.range(-5000, 5000, 10).select(F.col("id").alias("node"))
    left = {r.node for r in possibly_in(wide, rows, "node").collect()}
    assert left >= set(range(-5000, 5000, 10)) and len(left) < 1010
    assert possibly_in(wide, rows.limit(0), "node").isEmpty()
