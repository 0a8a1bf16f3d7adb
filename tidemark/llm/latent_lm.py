"""A hidden Markov language model trained on the whole corpus, and its score of every text.

Words are counted exactly. The model works on word classes: each of the most
frequent words is a class, all others are dealt into classes by a hash, and the
end of a text is one. There are more classes the more distinct words the corpus
has. A word's probability is its class's probability given the text so far,
times the word's smoothed share of its class, where one share is left for
unknown words; so probabilities add up to one.

Baum-Welch training: each task runs forward-backward over its texts and emits
expected counts per class and state, Spark adds them up, and the driver updates
the tables (one row per class). Long texts are trained on in segments; each takes
its first state from the words before it, and only a text's beginning tells
about first states. Scores come from the scaled
forward recursion over whole texts, all texts of a batch side by side.

``HEAD`` bounds the words known to every task: a word is in it when it makes up
more than one in ``HEAD`` of the tokens, so it can't have more members. Other
words are looked up by a join, in which none of them is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import write_once
from tidemark.llm.words import text_slices, word_hashes

HEAD = 1 << 17
#: Fewest classes of either kind.
FEWEST = 4096
#: Words of a text trained on at once, and words before them that tell the state they begin in.
SEGMENT, BEFORE = 256, 16


@dataclass
class Vocabulary:
    """Frequent words in hash order with log10 of their probability and their class, and the
    logarithm of each class's probability. Of ``2 * own + 1`` classes, the first half
    have one word each and the last is the end of a text."""

    words: np.ndarray
    logs: np.ndarray
    classes: np.ndarray
    class_logs: np.ndarray
    own: int


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each class in each state."""

    first: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [word_hashes(data, offsets)[0] for _, data, offsets in text_slices(batch.column("text"))]
        if found:
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])


def class_count(distinct: int) -> int:
    """Words with classes of their own, and as many shared ones: a power of two, about eight times the root of all words."""
    return max(FEWEST, 1 << (int(8 * distinct ** 0.5) | 1).bit_length() - 1)


def vocabulary(head: list[tuple[int, int]], shared: dict[int, tuple[int, int]], texts: int, tokens: int, distinct: int) -> Vocabulary:
    """``head``: frequent words with their counts; ``shared``: tokens and words per hash class, all words included.

    ``tokens`` and ``distinct`` include the ends of texts.
    """
    own = class_count(distinct)
    scale = tokens + 0.1 * (distinct + 1)
    head = sorted(head, key=lambda row: (-row[1], row[0]))
    words = np.array([w for w, _ in head], dtype=np.int64)
    chance = (np.array([n for _, n in head], dtype=float) + 0.1) / scale
    alone = np.arange(len(head)) < own
    hashed = words & (own - 1)
    by_class = np.zeros(2 * own + 1)
    by_class[:alone.sum()] = chance[alone]
    by_class[own:2 * own] = [(n + 0.1 * (k + 1)) / scale for n, k in (shared.get(i, (0, 0)) for i in range(own))]
    by_class[own:2 * own] -= np.bincount(hashed[alone], weights=chance[alone], minlength=own)
    by_class[2 * own] = (texts + 0.1) / scale
    by_class = np.maximum(by_class, 0.05 / scale)
    order = np.argsort(words)
    classes = np.where(alone, np.arange(len(head)), own + hashed)
    return Vocabulary(words[order], np.log10(chance[order]), classes[order].astype(np.uint32), np.log10(by_class), own)


def _encode(known: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                hashes, bounds = word_hashes(data, offsets)
                words = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known.words, words), max(len(known.words) - 1, 0))
                frequent = known.words[at] == words if len(known.words) else np.zeros(len(words), bool)
                classes = (known.own + (words & (known.own - 1))).astype(np.uint32)
                classes[frequent] = known.classes[at[frequent]]
                logs = np.zeros(len(words))
                logs[frequent] = known.logs[at[frequent]]
                sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])
                n, in_head = len(offsets) - 1, sums(frequent)
                ended = np.insert(classes, bounds[1:], 2 * known.own)
                edges = bounds + np.arange(n + 1)
                rare = np.concatenate(([0], np.cumsum(np.diff(bounds) - in_head)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(n)), batch.column("doc_id").slice(first, n), batch.column("held_out").slice(first, n),
                    pa.array(np.diff(edges)), pa.array(in_head), pa.array(sums(logs) + known.class_logs[-1]),
                    pa.array(sums(logs - known.class_logs[classes])),
                    pa.array([ended[a:b].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~frequent]))],
                    names=["row", "doc_id", "held_out", "n_tokens", "in_head", "head_score", "within", "classes", "rare"])
                row += n
    return encode


_ENCODED = ("row long, doc_id long, held_out boolean, n_tokens long, in_head long, head_score double, "
            "within double, classes binary, rare array<long>")


def forward(model: Model, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural logarithm of each sequence's likelihood. Sequences lie one after another in ``classes``."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    total = np.zeros(len(sizes))
    active = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
    state = np.zeros((0, 0))
    for t, n in enumerate(active.tolist()):
        state = (model.first if t == 0 else state[:n] @ model.follow) * model.emit[classes[starts[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty_like(total)
    out[order] = total
    return out


def _states_at(model: Model, classes: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Chances of the state in which each sequence begins, from the ``BEFORE`` words before those not at a text's ``first`` place."""
    begin = np.tile(model.first, (len(starts), 1))
    inner = np.flatnonzero(~first)
    state = np.full((len(inner), len(model.first)), 1 / len(model.first))
    for back in range(BEFORE, 0, -1):
        state = state * model.emit[classes[starts[inner] - back]]
        state = state / state.sum(axis=1, keepdims=True) @ model.follow
    begin[inner] = state
    return begin


def expected_counts(model: Model, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                    first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, state changes, and classes per state, over all sequences.

    Where ``first`` is false, a sequence goes on with the text before it, which is ``BEFORE`` words long at least.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    first = np.ones(len(starts), dtype=bool) if first is None else first[order]
    begin = _states_at(model, classes, starts, first)
    states = len(model.first)
    active = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left").tolist()
    steps, state = [], np.zeros((0, 0))
    for t, n in enumerate(active):
        seen = model.emit[classes[starts[:n] + t]]
        state = (begin if t == 0 else state[:n] @ model.follow) * seen
        scale = state.sum(axis=1, keepdims=True)
        state = state / scale
        steps.append((state, seen / scale))
    changes = np.zeros((states, states))
    share = np.empty((len(classes), states))
    later = np.ones((active[-1] if active else 0, states))
    for t in range(len(active) - 1, -1, -1):
        state, seen = steps[t]
        if len(later) < active[t]:
            later = np.concatenate((later, np.ones((active[t] - len(later), states))))
        share[starts[:active[t]] + t] = state * later
        if t:
            ahead = seen * later
            changes += steps[t - 1][0][:active[t]].T @ ahead
            later = ahead @ model.follow.T
    emitted = np.stack([np.bincount(classes, weights=share[:, k], minlength=len(model.emit)) for k in range(states)], axis=1)
    return share[starts[first]].sum(axis=0), changes * model.follow, emitted


def _expect(model: Model):
    """Rows ``item, s0, s1, ...``: a class; or, below zero, the first states (-1) and changes from state k (-2 - k)."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = len(model.first)
        sums = [np.zeros(states), np.zeros((states, states)), np.zeros(model.emit.shape)]
        for batch in batches:
            rows, held, size = batch.column("classes"), [], 0
            for i in range(len(rows)):
                held.append(rows[i].as_py())
                size += len(held[-1])
                if size > 1 << 21 or i == len(rows) - 1:
                    lengths = np.array([len(x) // 4 for x in held])
                    ends = np.cumsum(lengths)
                    cuts = np.unique(np.concatenate([ends - lengths, *(np.arange(e - n, e, SEGMENT) for e, n in zip(ends, lengths) if n > SEGMENT)]))
                    sizes = np.diff(np.append(cuts, ends[-1]))
                    found = expected_counts(model, np.frombuffer(b"".join(held), np.uint32), cuts, sizes, np.isin(cuts, ends - lengths))
                    for total, more in zip(sums, found):
                        total += more
                    held, size = [], 0
        values = np.concatenate((sums[0][None], sums[1], sums[2]))
        items = np.concatenate(([-1], -2 - np.arange(states), np.arange(len(model.emit))))
        used = values.any(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(items[used]), *(pa.array(values[used, k]) for k in range(states))],
                                         names=["item", *(f"s{k}" for k in range(states))])
    return expect


def train(encoded: DataFrame, class_logs: np.ndarray, states: int, passes: int, seed: int) -> Model:
    """Baum-Welch over all rows of ``encoded`` that aren't held out."""
    random = np.random.default_rng(seed)
    share = 10.0 ** class_logs
    emit = share[:, None] * random.uniform(0.5, 1.5, (len(share), states))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(axis=0))
    texts = encoded.where("not held_out").select("classes")
    columns = [f"s{k}" for k in range(states)]
    kinds = "item long, " + ", ".join(f"{c} double" for c in columns)
    for _ in range(passes):
        rows = texts.mapInArrow(_expect(model), kinds).groupBy("item").agg(*[F.sum(c).alias(c) for c in columns]).collect()
        sums = {r["item"]: np.array([r[c] for c in columns]) for r in rows}
        none = np.zeros(states)
        first = sums.get(-1, none) + 0.1
        follow = np.stack([sums.get(-2 - k, none) for k in range(states)]) + 0.1
        emit = np.stack([sums.get(c, none) for c in range(len(share))]) + share[:, None]  # no class is impossible
        model = Model(first / first.sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def _score(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("classes").to_pylist()
            sizes = np.array([len(x) // 4 for x in held], dtype=np.int64)
            value = forward(model, np.frombuffer(b"".join(held), np.uint32), np.cumsum(sizes) - sizes, sizes) / np.log(10)
            names = [c for c in batch.schema.names if c != "classes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(value)], names=[*names, "classes_score"])
    return score


def latent_state_scores(documents: DataFrame, states: int = 8, passes: int = 6, seed: int = 7) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words of the whole text (A-Z as a-z; none in a null text) and
    one end. The model and the counts are learnt from rows whose
    ``crc32(doc_id)`` isn't a multiple of ten; the others, and rows without
    doc_id, are held out. ``base_score`` is the log10 probability by smoothed
    word counts alone and ``score`` that of the hidden Markov model. Without
    any training row, every word is unknown and both still are finite.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.coalesce(remainder == 0, F.lit(True)).alias("held_out"))
    training = texts.where("not held_out")
    counts = write_once(training.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                        "latent_lm/counts")
    ends = training.count()
    words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    tokens, distinct = words["n"] + ends, words["distinct"] + (ends > 0)
    head = [(r["word"], r["n"]) for r in counts.where(F.col("n") * HEAD > tokens).collect()]
    dealt = counts.groupBy(F.col("word").bitwiseAND(F.lit(class_count(distinct) - 1)).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    known = vocabulary(head, {r["class"]: (r["n"], r["words"]) for r in dealt.collect()}, ends, tokens, distinct)
    encoded = write_once(texts.mapInArrow(_encode(known), _ENCODED), "latent_lm/encoded")
    model = train(encoded, known.class_logs, states, passes, seed)

    scored = (encoded.select("row", "doc_id", "held_out", "n_tokens", "in_head", "head_score", "within", "classes")
              .mapInArrow(_score(model), "row long, doc_id long, held_out boolean, n_tokens long, in_head long, "
                                         "head_score double, within double, classes_score double"))
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(tokens + 0.1 * (distinct + 1)))
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(log).alias("rare_score"), F.count("n").alias("rare_known")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("in_head") + zero("rare_known") + F.lit(int(ends > 0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("head_score") + zero("rare_score")).alias("base_score"),
        (F.col("classes_score") + F.col("within") + zero("rare_score")).alias("score"))
