"""Hashes of words and word shingles, computed for many texts at once.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; ``A-Z`` counts as ``a-z``. Hashes come from a
running polynomial over the UTF-8 bytes (arithmetic modulo 2**64), so a word's
hash is a difference of two running sums and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SYMBOL = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_SYMBOL[ord("A"):ord("Z") + 1] = _SYMBOL[ord("a"):ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CACHE: dict[str, np.ndarray] = {}


def _table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _CACHE or len(_CACHE["up"]) < n:
        size = max(n, 1 << 21)
        _CACHE["up"], _CACHE["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _CACHE["up"], _CACHE["down"]


def text_slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive texts of about ``max_bytes`` together.

    A null text is empty; a longer text makes a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial of the bytes, and what undoes the shift at each place."""
    up, down = _table(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOL[data] * up[:len(data)], out=sums[1:])
    return sums, down


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and per text the number of words before it (plus the total)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_WHITE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    sums, down = _sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words of each text, sorted, and each text's bounds.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    total = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    factors = _powers(_BASE, width + 2)[1:]
    for i in range(width):
        total += words[i:i + len(total)] * factors[i]
    total = mix(total)
    parts, sizes = [], np.zeros(len(bounds), dtype=np.int64)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b - a >= width:
            own = np.sort(total[a:b - width + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            short = words[a:b] * factors[:b - a]
            own = mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            continue
        parts.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.cumsum(sizes)


def character_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``width`` characters of each text, repeats included, and each text's bounds.

    A shorter text is its one shingle, and an empty one has none.
    """
    sums, down = _sums(data)
    ends = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # bytes that begin a character
    places = np.searchsorted(ends[:-1], offsets)
    lengths = np.diff(places)
    bounds = np.concatenate(([0], np.cumsum(np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1)))))
    own = np.diff(bounds)
    first = np.arange(bounds[-1]) + np.repeat(places[:-1] - bounds[:-1], own)
    taken = np.repeat(np.minimum(lengths, width), own)
    a = ends[first]
    short = np.where(taken < width, taken, 0).astype(np.uint64)
    return mix((sums[ends[first + taken]] - sums[a]) * down[a] + short), bounds


def distinct(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles once, sorted, and the new bounds."""
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return np.concatenate([shingles[:0], *sets]), np.cumsum([0, *map(len, sets)])
