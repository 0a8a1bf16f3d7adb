"""Finds and collapses stretches of text that repeat themselves.

A *run* is a stretch of words with a smallest period ``p`` (words ``p`` apart
are equal) that no neighbouring word extends. Words of a text are numbered, and

1. *Screen.* Inside a run, three words in a row occur again after at most ``p``
   words. Stretches where this never holds for long enough can't touch a run
   and are left out, which spares ordinary prose the next steps.
2. *Suffix automaton.* The rest is indexed in windows twice as long as a
   square that they must hold. A state stands for the parts of the window that
   end at the same places; suffix links make the states a tree, in which the
   path from a prefix to the root holds all its suffixes.
3. *Access.* Word by word, the path of the prefix that it ends is recoloured
   with its place, as link-cut trees do when a node is accessed. A piece of the
   path that had one colour before was last seen ending there. If the distance
   is no longer than the piece's longest part, the text just repeated: a square.
4. *Runs.* A square is extended to both sides as far as its period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has this many words at least, and this many periods.
WORDS, PERIODS = 6, 4
#: Shortest window for an automaton.
WINDOW = 256


def _automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest part of each state, and the state of each prefix. State 0 is none, 1 the root."""
    link, longest, after, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for code in codes:
        new = len(link)
        link.append(1)
        longest.append(longest[last] + 1)
        after.append({})
        at = last
        while at and code not in after[at]:
            after[at][code] = new
            at = link[at]
        if at:
            old = after[at][code]
            if longest[old] == longest[at] + 1:
                link[new] = old
            else:  # the shorter parts of this state now end at one more place
                part = len(link)
                link.append(link[old])
                longest.append(longest[at] + 1)
                after.append(after[old].copy())
                link[old] = link[new] = part
                while at and after[at].get(code) == old:
                    after[at][code] = part
                    at = link[at]
        last = new
        prefixes.append(new)
    return link, longest, prefixes


class _Paths:
    """A tree cut into paths of one colour each; every path is a splay tree, ordered by depth."""

    def __init__(self, parent: list[int]) -> None:
        self.up = parent[:]
        self.left, self.right, self.colour = ([0] * len(parent) for _ in range(3))

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        near, far = (left, right) if left[y] == x else (right, left)
        inner = near[y] = far[x]
        if inner:
            up[inner] = y
        far[x], up[y], up[x] = y, x, z
        if left[z] == y:
            left[z] = x
        elif right[z] == y:
            right[z] = x

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree; the root carries the colour."""
        up, left, right = self.up, self.left, self.right
        while (y := up[x]) and (left[y] == x or right[y] == x):
            z = up[y]
            if z and (left[z] == y or right[z] == y):
                self.colour[x] = self.colour[z]
                self._rotate(y if (left[z] == y) == (left[y] == x) else x)
            else:
                self.colour[x] = self.colour[y]
            self._rotate(x)

    def access(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from ``node`` to the root one colour; ``(deepest node, old colour)`` of its pieces."""
        below, x = 0, node
        while x:
            self._splay(x)
            deeper = self.right[x]
            if deeper:
                self.colour[deeper] = self.colour[x]
            yield x, self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self.colour[below] = colour


def squares(codes: list[int]) -> Iterator[tuple[int, int]]:
    """``(end, period)``: words that end before ``end`` and repeat the ``period`` words before them."""
    link, longest, prefixes = _automaton(codes)
    paths = _Paths(link)
    for end, node in enumerate(prefixes, 1):
        for deepest, seen in paths.access(node, end):
            if seen and end - seen <= longest[deepest]:
                yield end, end - seen


def _agreeing(one: np.ndarray, two: np.ndarray) -> int:
    """Number of equal values before the first difference."""
    done, step = 0, 64
    while done < len(one):
        differ = one[done:done + step] != two[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(one)


def _windows(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(first, end, period)``: windows that hold a square of each run with half of ``period`` to ``period`` words."""
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    three = (mixed[:-2] * np.uint64(5) + mixed[1:-1]) * np.uint64(7) + mixed[2:]
    order = np.argsort(three, kind="stable")
    again = np.flatnonzero(three[order[1:]] == three[order[:-1]]) + 1
    places, apart = order[again], order[again] - order[again - 1]
    by_place = np.argsort(places)
    places, apart = places[by_place], apart[by_place]
    period = 1
    while PERIODS * (period // 2 + 1) <= len(codes):
        shortest = period // 2 + 1
        inside = places[apart <= period]
        starts = np.flatnonzero(np.diff(inside, prepend=-2) != 1)
        lengths = np.diff(np.append(starts, len(inside)))
        enough = lengths >= max(WORDS, PERIODS * shortest) - shortest - 2
        for first, length in zip(inside[starts[enough]].tolist(), lengths[enough].tolist()):
            a, end = max(0, first - period), first + length + 2
            size = max(4 * period, WINDOW)
            for window in range(a, max(a + 1, end - 2 * period), size - 2 * period):
                yield window, min(end, window + size), period
        period *= 2


def runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of equal ``codes``, in order."""
    found: dict[tuple[int, int], int] = {}
    if len(codes) < WORDS:
        return []
    within = np.zeros(len(codes), dtype=np.int64)  # end of the longest run at each word
    for first, end, size in _windows(codes):
        if within[first] >= end:  # a run can't hold a square of more than twice its period that isn't its own
            continue
        known: dict[int, int] = {}
        for at, period in squares(codes[first:end].tolist()):
            at += first
            if known.get(period, 0) >= at:
                continue
            stop = at + _agreeing(codes[at:], codes[at - period:len(codes) - period])
            start = at - period - _agreeing(codes[:at - period][::-1], codes[period:at][::-1])
            known[period] = stop
            if stop - start >= max(WORDS, PERIODS * period):
                found[start, stop] = min(period, found.get((start, stop), period))
                np.maximum(within[start:stop], stop, out=within[start:stop])
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 64):
            part = batch.slice(i, 64)
            texts, found = [], []
            for text in part.column("text"):
                words = (text.as_py() or "").encode().split()  # at ASCII white space
                numbers: dict[bytes, int] = {}
                codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
                own = runs(codes)
                for start, length, period in reversed(own):
                    words[start + period:start + length] = [None] * (length - period)
                texts.append(b" ".join(word for word in words if word is not None) if own else b" ".join(words))
                found.append([dict(zip(("start", "length", "period"), run)) for run in own])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "text"])


def without_periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` for each row of ``documents``.

    ``runs`` are the runs of ``WORDS`` words and ``PERIODS`` periods or more, in
    order, with ``start`` (from 0) and ``length`` in words. ``text`` keeps the
    first period of each run and all words outside of runs, joined by single
    blanks. Words are separated by ASCII white space and compared as they are.
    A null text is empty, and repeated rows are treated alike. A text is worked
    on as a whole, in memory that grows with its length.
    """
    plain = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(_collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the one with most periods (then the first, then the shortest period), and hashes of runs and text.

    A text without runs has nulls for ``start, length, period, exponent_milli``.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed.withColumn("_most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_most.start")).alias("start"), "_most.length",
                    (-F.col("_most.period")).alias("period"),
                    F.expr("1000 * _most.length div -_most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
