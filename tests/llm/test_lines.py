"""Near repeats of lines against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np

from tidemark.llm import fuzzy_lines


def _line(seed: int) -> str:
    """Made-up words: the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("abcdeilmnorstu") for _ in range(6)) for _ in range(chosen.randint(12, 40)))


def _texts() -> list[tuple[int, str | None]]:
    chosen = random.Random(4)
    lines = [_line(i) for i in range(40)]
    near = lambda x: x[:50] + "ZQ" + x[52:]
    texts = [(i, "\n".join(chosen.choice([lambda x: x, near, str.upper])(chosen.choice(lines)) for _ in range(5)) + "\n \n") for i in range(60)]
    return texts + [(100, None), (101, ""), (102, "\n\n"), (103, "short"), (104, "Short\nshort "), (105, "é\nж\n漢字")]


def _removed(texts: list[tuple[int, str | None]], percent: int) -> dict[int, list[int]]:
    places = []
    for doc, text in texts:
        for at, line in enumerate((text or "").split("\n")):
            plain = re.sub(r"[\x20\x09-\x0D]+", " ", line).strip(" ").lower()
            if plain:
                places.append((doc, at, {plain[i:i + 5] for i in range(max(1, len(plain) - 4))}))
    group = list(range(len(places)))
    for i in range(len(places)):
        for j in range(i):
            a, b = places[i][2], places[j][2]
            if group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    out: dict[int, list[int]] = {doc: [] for doc, _ in texts}
    for i, (doc, at, _) in enumerate(places):
        if group[i] != i:
            out[doc].append(at)
    return out


def test_repeated_lines(spark, documents, nothing):
    texts = _texts()
    table = spark.createDataFrame(texts, "doc_id long, text string")
    want = _removed(texts, 60)
    assert {r.doc_id: r.removed for r in fuzzy_lines.repeated_lines(table).collect()} == want
    assert sum(map(len, want.values())) > 100
    left = {r.doc_id: r.text for r in fuzzy_lines.without_repeated_lines(table).collect()}
    for doc, text in texts:
        lines = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in want[doc])
        assert left[doc] == lines


def test_small_changes_in_short_lines(spark):
    """Made-up lines of 30 to 100 characters: one changed character or word leaves a repeat, other lines stay."""
    texts = ["copyright 2019 the example project. all rights reserved.", "copyright 2018 the example project. all rights reserved."]
    for size in range(30, 101, 5):
        line = _line(1000 + size)[:size]
        texts += [line, line[:size // 2] + "#" + line[size // 2 + 1:]]
    for size in range(50, 101, 5):
        words = _line(2000 + size)[:size].split(" ")
        texts += [" ".join(words), " ".join([*words[:3], "edited", *words[4:]])]
    found = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed for r in found} == {i: [0] * (i % 2) for i in range(len(texts))}


def test_odd_rows(documents, nothing):
    kept = fuzzy_lines.without_repeated_lines(documents)
    assert kept.columns == documents.columns and kept.count() == documents.count()
    assert fuzzy_lines.repeated_lines(nothing).count() == 0


def test_rows_without_id_keep_their_own_lines(spark):
    """Made-up texts without doc_id, or with the same one: only the repeated line goes."""
    shared, alone = _line(1), [_line(i) for i in range(2, 8)]
    texts = [(None, f"{alone[0]}\n{alone[1]}"), (None, f"{shared}\n{alone[2]}"), (None, f"{alone[3]}\n{shared}"), (7, f"{shared}\n{alone[4]}"), (7, f"{alone[5]}\n{shared}")]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, removed string, copy string")
    left = fuzzy_lines.without_repeated_lines(table).collect()
    lines = [line for r in left for line in r.text.split("\n")]
    assert sorted(lines) == sorted([shared, *alone]) and {(r.removed, r.copy) for r in left} == {("x", "y")}


def test_unlike_lines_leave_little_on_disk(spark):
    """Intermediate tables hold places of lines, not signatures: less than half of what the texts take."""
    texts = ["\n".join(_line(10_000 + 20 * i + j) for j in range(20)) for i in range(100)]
    shared = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file://"))
    size = lambda: sum(x.stat().st_size for x in shared.rglob("fuzzy_lines/**/*.parquet"))
    before = size()
    found = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert not any(r.removed for r in found)
    assert 0 < size() - before < sum(map(len, texts)) / 2


def test_lines_of_a_crowded_bucket_stay_tied():
    """Lines of one bucket that share enough marks are tied, also where a crowd stands behind one of them."""
    chosen = np.random.default_rng(5)
    bits = np.repeat(chosen.integers(0, 4, (3, fuzzy_lines.MARKS)), [700, 40, 40], axis=0)
    changed = chosen.random(bits.shape) < np.repeat([0.1, 0.3, 0.5], [700, 40, 40])[:, None]
    bits = np.where(changed, chosen.integers(0, 4, bits.shape), bits)
    marks = (bits.reshape(len(bits), -1, 16) << np.arange(0, 32, 2)).sum(axis=2).astype(np.uint32)
    keys, nodes = np.repeat([7, 8, 7], [700, 40, 40]), chosen.permutation(len(bits))
    ends, labels = fuzzy_lines.stars(*fuzzy_lines.bucket_links(keys, nodes, marks, 30))
    label = dict(zip(ends.tolist(), labels.tolist()))
    near = ((bits[:, None] == bits[None]).sum(axis=2) >= 30) & (keys[:, None] == keys[None])
    pairs = [(nodes[a], nodes[b]) for a, b in np.argwhere(near) if a < b]
    assert len(pairs) > 100_000 and all(label[a] == label[b] for a, b in pairs)
