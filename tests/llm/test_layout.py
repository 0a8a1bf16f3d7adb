"""Mixing, packing, resharding and token storage on small documents."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bit_planes, curve_packing, resharding, source_mix
from tidemark.llm.tokens import TextEncoder

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = ["", " ", "\n", "a  b", "It's  \n ok\t\tx ", "İstanbul ΣΑΣ ß", 'don\'t!! "x" 4.5,6', "é café.", "a,", ",", "x.\n\ny",
             " nb sp x\x1cy", "<|endoftext|> a", "日本語 テキスト。", "ªº µ ﬁ", "é ́x",
             "one\n\u00a0\ntwo", "\u3000one \u3000two\u00a0", "a\u00a0b\u3000\n c", "a <|endoftext|>b\n<|endoftext|>.", "x\t\ny\r\nz\t"]


def _ids(path: str, text: str | None, end: int) -> bytes:
    ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("path,blanks", [(BYTES, True), (WORDS, False)])
def test_encoder_gives_the_tokenizers_ids(rows, path, blanks):
    encoder = TextEncoder(path, blanks, kept=50)
    for text in [r[1] for r in rows[:12]] + ODD_TEXTS:
        assert encoder.encode(text) == _ids(path, text, 0)[:-4], text


def test_mix(documents, rows):
    found = source_mix.mixed_documents(documents).collect()
    assert len(found) == len(rows)
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    assert sum(r["size"] for r in found) == sum(words)
    taken, target = defaultdict(int), {}
    for r in found:
        assert r["taken"] <= 2 * r["size"] and r["taken"] == sum(d["taken"] for d in r["draws"])
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - 1.5 * sum(words)) < 1e-6 * sum(words)
    # Rows that repeat id and text can be cut together.
    assert all(abs(taken[s] - t) <= 1 or s == "s1" and abs(taken[s] - t) <= 2 * max(words[:40]) for s, t in target.items())
    assert sorted(map(str, found)) == sorted(map(str, source_mix.mixed_documents(documents).collect()))


def test_targets_share_the_excess():
    assert source_mix.targets([100, 100, 100], source_mix.Recipe()) == pytest.approx([200, 500 / 3, 250 / 3])
    assert source_mix.targets([], source_mix.Recipe()) == [] and source_mix.targets([0, 0], source_mix.Recipe()) == [0, 0]


def test_splitting_tree_keeps_every_block():
    counts = np.array([100, 7, 0, 33])
    parts = source_mix.split(counts, 5, np.random.default_rng(1))
    assert (sum(parts) == counts).all() and {int(p.sum()) for p in parts} <= {28, 29}


def test_mix_rows(documents, rows):
    found = source_mix.mix(documents)
    assert found.columns == documents.columns
    times = Counter((r.doc_id, r.text) for r in found.collect())
    have = Counter((r[0], r[1]) for r in rows)
    assert times and all(n <= 2 * have[row] for row, n in times.items())


def test_packing(documents, rows):
    found = curve_packing.packed_sequences(documents, BYTES, length=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append(r)
        texts[r.doc_id].append(r)
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert sum(len(r.ids) for r in found) == sum(len(_ids(BYTES, r[1], 0)) for r in rows)
    for doc, text in [(r[0], r[1]) for r in rows[:30] if r[0] != 5]:
        assert b"".join(r.ids for r in sorted(texts[doc], key=lambda r: r.start)) == _ids(BYTES, text, 0)
    assert len(sequences) <= sum(r.length for r in found) // 64 + 9  # at most one short sequence a range


def test_ranges_hold_equal_bytes(spark, nothing):
    """Made-up texts of which few are long, and those alike: each range gets its share of bytes, in the curve's order."""
    texts = [(i, "long alike " * 90 if i % 8 == 0 else f"word{i} other{i % 7}") for i in range(2000)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = curve_packing.packed_sequences(table, BYTES, length=64, range_bytes=(20_000, 10_000)).collect()
    assert sum(r.length for r in found) == sum(len(x.ids) + 1 for x in Tokenizer.from_file(BYTES).encode_batch([t for _, t in texts]))
    held = Counter()
    for doc in {(r.doc_id, r.sequence_id >> 40) for r in found}:
        held[doc[1]] += len(texts[doc[0]][1]) + 1
    assert len(held) == -(-sum(len(t) + 1 for _, t in texts) // 20_000)
    assert max(held.values()) < 1.8 * sum(held.values()) / len(held)


def test_blocks_follow_the_size_of_a_source():
    assert source_mix._block_counts([10**9, 10**6, 3]) == [10915, 2739, 3]
    many = source_mix._block_counts([1] * 10**5 + [10**7])
    assert sum(many) <= source_mix.BLOCKS + len(many) and many[-1] > source_mix.BLOCKS // 3


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for n in (0, 1, 7, 1000, bit_planes.BLOCK, bit_planes.BLOCK + 13):
        ids = np.random.default_rng(n).integers(0, 2**32, n).astype(np.uint32)
        assert (bit_planes.from_planes(bit_planes.to_planes(ids, bits), n, bits) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_corpus(spark, documents, rows, scratch, bits):
    bit_planes.write_token_corpus(documents, WORDS, scratch, bits=bits)
    found = bit_planes.read_token_corpus(spark, scratch, bits).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == Counter((r[0], _ids(WORDS, r[1], 1)) for r in rows)
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    order = [r.doc_id for r in sorted(found, key=lambda r: r.start) if r.doc_id is not None]
    assert order == sorted(order)


def test_cheapest_flow():
    """Against all ways to fill a small table."""
    supply, capacity, cost = [3, 2], [2, 2, 1], [[0, 3, 1], [2, 1, 4]]
    flow = resharding.cheapest_flow(supply, capacity, cost)
    assert [sum(row) for row in flow] == supply and [sum(c) for c in zip(*flow)] == capacity
    best = min(sum(n * c for row, prices in zip(((a, b, 3 - a - b), (2 - a, 2 - b, a + b - 2)), cost) for n, c in zip(row, prices))
               for a in range(3) for b in range(3) if 0 <= 3 - a - b <= 1)
    assert sum(n * c for row, prices in zip(flow, cost) for n, c in zip(row, prices)) == best


def test_reshard(documents, rows):
    present = documents.withColumn("here", documents["n_chars"] % 3)
    present = present.fillna(0, ["here"])
    found = resharding.reshard(present, "here", 4).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], r[1]) for r in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())


def test_balanced_blocks_move_little():
    random = np.random.default_rng(2)
    blocks = [(i % 5, i, int(n)) for i, n in enumerate(random.integers(1, 100, 2000))]
    placed = resharding.assign_blocks(blocks, 5)
    held = Counter()
    for shard, block, size in blocks:
        held[placed[shard, block]] += size
    assert max(held.values()) - min(held.values()) < 100
    before = Counter()
    for shard, _, size in blocks:
        before[shard] += size
    least = sum(max(0, n - sum(before.values()) // 5) for n in before.values())
    moved = sum(size for shard, block, size in blocks if placed[shard, block] != shard)
    assert moved <= least + sum(before.values()) // 15


def test_layouts_of_nothing(spark, nothing, scratch):
    assert source_mix.mixed_documents(nothing).count() == 0
    assert curve_packing.packed_sequences(nothing, BYTES).count() == 0
    assert resharding.reshard(nothing.withColumn("here", nothing["doc_id"]), "here").count() == 0
    bit_planes.write_token_corpus(nothing, WORDS, scratch)
    assert bit_planes.read_token_corpus(spark, scratch).count() == 0
