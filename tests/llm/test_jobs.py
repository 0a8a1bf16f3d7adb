"""The jobs over a folder of tables return what plain Python computes from small made-up documents."""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from conftest import passage
from tidemark.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A text of several megabytes.
LONG = " ".join(passage(i % 50, 200) for i in range(2500))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> tuple[str, dict]:
    texts = [passage(i, 30 + 9 * i) for i in range(25)] + [passage(3, 57)] * 4 + [None, "", " \n", "x # $ y", "a b c d e f g h " * 6, LONG, LONG]
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path, dict(enumerate(texts))


def test_exact_copies(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in jobs.exact_copies(spark, path).collect()}
    sizes = Counter(t or "" for t in texts.values())
    for i, text in texts.items():
        keep = max(j for j, other in texts.items() if (other or "") == (text or ""))
        assert (found[i].keep_id, found[i].group_size, found[i].kept, found[i].text_sha256) == (
            keep, sizes[text or ""], keep == i, sha256((text or "").encode()).hexdigest())


def test_quality_ledger(spark, folder):
    path, texts = folder
    for r in jobs.quality_ledger(spark, path).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = len({j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)})
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert r.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words)) and not (r.kept and r.base_failed)


def test_balanced_shards(spark, folder):
    path, texts = folder
    found = jobs.balanced_shards(spark, path).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    slots: dict[int, list] = {}
    for r in found:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(body) + 1, zlib.crc32(body), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(16)) and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_token_planes_and_packing(spark, folder):
    path, texts = folder
    checksum = lambda ids: zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
    words, start = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json")), 0
    found = {r.doc_id: r for r in jobs.token_planes(spark, path).collect()}
    for i, text in sorted(texts.items()):
        ids = [*words.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)
    data = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    pieces: dict[int, list] = {}
    for r in jobs.packed_documents(spark, path).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        ids, at = [*data.encode(texts[i] or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), checksum(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)


def test_similar_documents_agree(spark, folder):
    """Near copies and the partition join number the same shingles."""
    path, texts = folder
    near = {r.doc_id: r.n_shingles for r in jobs.near_copies(spark, path).collect()}
    joined = {r.doc_id: r.n_shingles for r in jobs.similar_documents(spark, path).collect()}
    for i, text in texts.items():
        words = (text or "").lower().split()
        want = len({tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))}) if words else 0
        assert near[i] == joined[i] == want
