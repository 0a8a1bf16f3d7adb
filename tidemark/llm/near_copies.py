"""Groups of nearly equal documents, by SuperMinHash.

1. *Sketch.* A text becomes its set of word shingles and a SuperMinHash
   signature: every shingle visits the 128 slots in an order of its own, one
   slot a level, and a slot keeps the smallest ``(level, random rank)``. Levels
   run until each slot has a value, so long texts stop after a few.
2. *Copies.* Texts with equal shingle sets are one node from here on.
3. *Bands.* 25 bands of 5 slots put similar nodes in common buckets; a pair
   at similarity 0.85 shares none with probability below 1e-6, one at 0.8 with 5e-5.
4. *Clusters.* A streaming pass over each bucket compares signatures with a few
   leaders only. The share of unequal slots is a metric, so the triangle
   inequality bounds how far a node linked to a leader's follower can lie from
   that leader; all nodes within the bound join the leader's cluster. No link
   crosses clusters, and no pairs are written.
5. *Verification.* Inside a cluster, intersections of the full shingle sets are
   computed as products of 0/1 matrices. A large cluster is dealt into blocks, and
   each is compared in itself and with the cluster's few delegates. That mostly
   unites the cluster; only texts left outside its main group are then compared
   with all the others. Only a spanning forest of the verified links leaves a
   task, for the union-find that labels the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import possibly_in, sorted_groups, sorted_runs, write_once
from tidemark.llm.words import mix, shingle_hashes, text_slices, word_hashes
from tidemark.operators.components import connected_components

SLOTS, BANDS, ROWS = 128, 25, 5
#: Share of a leader's slots that a member must have to follow it.
FOLLOWS = 0.8
BLOCK = 1024
#: Texts of a large cluster, at most, that are compared with each of its blocks.
DELEGATES = 8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(shingles: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash of each set: one row of ``slots`` values (a power of two), all-ones where the set is empty."""
    texts = len(bounds) - 1
    best = np.full(texts * slots, _EMPTY)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    turn = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    slot = (turn & np.uint64(slots - 1)).astype(np.int64)
    step = ((turn >> np.uint64(8)) & np.uint64(slots - 1) | np.uint64(1)).astype(np.int64)
    for level in range(slots):
        rank = mix(shingles + np.uint64((level + 1) * 0xD1342543DE82EF95 % 2**64)) >> np.uint64(7)
        np.minimum.at(best, owner * slots + slot, rank | np.uint64(level << 57))
        going = (best.reshape(texts, slots) == _EMPTY).any(axis=1)[owner]
        if not going.any():
            break
        if not going.all():
            shingles, owner, slot, step = shingles[going], owner[going], slot[going], step[going]
        slot = (slot + step) & (slots - 1)
    return best.reshape(texts, slots)


def band_keys(signature: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One bucket key per text and band of ``rows`` slots."""
    parts = mix(signature[:, :bands * rows]).reshape(-1, bands, rows)
    keys = np.zeros(parts.shape[:2], dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys + parts[:, :, i])
    return mix(keys + np.arange(1, bands + 1, dtype=np.uint64)).view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                sets, bounds = shingle_hashes(*word_hashes(data, offsets), width)
                signature = signatures(sets, bounds)
                n = len(offsets) - 1
                full = np.diff(bounds) > 0
                digests = [hashlib.blake2b(sets[a:b], digest_size=16).digest() if b > a else None
                           for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                slots = mix(signature).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, n),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([row.tobytes() for row in slots], pa.binary()),
                    _lists(band_keys(signature)[full].ravel(),
                           np.concatenate(([0], np.cumsum(full * BANDS)))),
                ], names=["doc_id", "n_shingles", "set_key", "slots", "bands"])
    return sketch


class _Leaders:
    """Leaders of one bucket, and which of them belong to one cluster.

    ``follows`` and ``joins``: slots shared with a leader from which on a member
    follows it, or belongs to its cluster.
    """

    def __init__(self, follows: int, joins: int) -> None:
        self.follows, self.joins = follows, joins
        self.ids: list[int] = []
        self.slots: list[np.ndarray] = []
        self.parent: list[int] = []

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            i = self.parent[i]
        return i

    def add(self, ids: list[int], slots: np.ndarray) -> Iterator[tuple[int, int]]:
        """Take more members of the bucket; give links that tie them to its clusters."""
        agree = [(slots == leader).sum(axis=1) for leader in self.slots]
        alone = np.ones(len(ids), dtype=bool)
        for column in agree:
            alone &= column < self.follows
        while alone.any():
            i = int(alone.argmax())
            self.ids.append(ids[i])
            self.slots.append(slots[i])
            self.parent.append(len(self.parent))
            agree.append((slots == slots[i]).sum(axis=1))
            alone &= agree[-1] < self.follows
        near = np.stack(agree, axis=1) >= self.joins
        nearest = near.argmax(axis=1)
        for i, leader in enumerate(nearest.tolist()):
            if ids[i] != self.ids[leader]:
                yield ids[i], self.ids[leader]
        member, leader = np.nonzero(near)
        for pair in np.unique(nearest[member] * len(agree) + leader).tolist():
            a, b = map(self._root, divmod(pair, len(agree)))
            if a != b:
                self.parent[b] = a
                yield self.ids[a], self.ids[b]


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["node", "hub"])


def _cluster(percent: int, slots: int):
    # Slots that a linked pair shares at least: its expected number less 4.5 standard deviations.
    share = percent / 100
    together = int(slots * share - 4.5 * (slots * share * (1 - share)) ** 0.5)
    follows = int(FOLLOWS * slots)

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, leaders = None, _Leaders(0, 0)
        for batch in batches:
            links: set[tuple[int, int]] = set()
            for key, rows in sorted_runs([batch], ["band"]):
                if key != bucket:
                    bucket, leaders = key, _Leaders(follows, follows + together - slots)
                ids = rows.column("node").to_pylist()
                held = np.frombuffer(b"".join(rows.column("slots").to_pylist()), np.uint8).reshape(-1, slots)
                for i in range(0, len(ids), BLOCK):
                    links.update(leaders.add(ids[i:i + BLOCK], held[i:i + BLOCK]))
            yield link_batch(list(links))
    return cluster


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` (positions) share ``percent`` % of their union or more."""
    sizes = np.array([len(x) for x in sets])
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = copies[column] > 1
    row, column = row[shared], (np.cumsum(copies > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)))
    width = int((copies > 1).sum())
    for first in range(0, width, 4 * BLOCK):
        a, b = np.searchsorted(column, [first, first + 4 * BLOCK])
        holds = np.zeros((len(sets), min(4 * BLOCK, width - first)), dtype=np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        common += holds[left] @ holds[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    return 100 * common >= percent * union


def star_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """Each id with the smallest id that it reaches through the links ``near``."""
    none = np.iinfo(np.int64).max
    label = ids.copy()
    while True:
        new = label.copy()
        new[left] = np.minimum(new[left], np.where(near, new[right][None, :], none).min(axis=1))
        new[right] = np.minimum(new[right], np.where(near, new[left][:, None], none).min(axis=0))
        if (new == label).all():
            return [(a, b) for a, b in zip(ids.tolist(), label.tolist()) if a != b]
        label = new


def _verify(shingles: Callable, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, ["cluster", "one", "two"]):
            ids, side = (np.array(rows.column(c).to_pylist()) for c in ("node", "side"))
            left, right = np.flatnonzero(side & 1), np.flatnonzero(side & 2)
            if len(ids) < 2 or not len(left) or not len(right):
                continue
            sets: list[np.ndarray] = []
            for _, data, offsets in text_slices(pa.concat_arrays(rows.column("text").chunks)):
                values, bounds = shingles(data, offsets)
                sets += np.split(values, bounds[1:-1])
            yield link_batch(star_links(ids, left, right, linked(sets, left, right, percent)))
    return verify


def with_hubs(links: DataFrame) -> DataFrame:
    """Links as memberships: a hub also belongs to itself."""
    itself = F.struct(F.col("hub").alias("node"), "hub")
    return links.select(F.inline(F.array(F.struct("node", "hub"), itself)))


def similar_groups(nodes: DataFrame, with_text: Callable[[DataFrame], DataFrame], shingles: Callable, percent: int,
                   slots: int = SLOTS) -> DataFrame:
    """``node, component`` of the nodes that are linked with another one.

    ``nodes`` has ``node, slots, bands`` (signature bytes and bucket keys) and
    ``with_text`` adds each node's ``text`` to rows that have ``node``.
    ``shingles`` turns a slice of texts into sets, of which linked ones share
    ``percent`` % of their union or more.
    """
    in_band = nodes.select("node", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = in_band.join(shared, "band").join(nodes.select("node", "slots"), "node")
    ties = members.repartition("band").sortWithinPartitions("band").mapInArrow(_cluster(percent, slots), "node long, hub long")
    clusters = connected_components(with_hubs(ties), "node", "hub")
    return verified_groups(clusters.withColumnRenamed("component", "cluster"), with_text, shingles, percent)


def _numbers(end: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), end - 1))


def verified_groups(clusters: DataFrame, with_text: Callable[[DataFrame], DataFrame], shingles: Callable, percent: int) -> DataFrame:
    """``node, component`` of the linked nodes of ``clusters`` (``node, cluster``), which no link crosses; for the rest, see ``similar_groups``."""
    return _verified_groups(clusters, with_text, _verify(shingles, percent))


def _verified_groups(clusters: DataFrame, with_text: Callable[[DataFrame], DataFrame], verify: Callable) -> DataFrame:
    """``node, component`` of the linked nodes of ``clusters`` (``node, cluster``).

    ``verify`` compares the rows of one ``cluster, one, two``: those of ``side`` 1 with
    those of side 2, where 3 is both.
    """
    keys = ["cluster", "one", "two"]

    def links_of(compared: DataFrame) -> DataFrame:
        return (with_text(compared.select("node", *keys, "side")).repartition(*keys).sortWithinPartitions(*keys)
                .mapInArrow(verify, "node long, hub long"))

    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = write_once(clusters.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")), "near_copies/blocks")
    large = placed.where("blocks > 1")
    order = F.xxhash64("node", F.lit(1))
    delegates = (large.groupBy("cluster", "blocks", F.pmod(order, F.lit(DELEGATES))).agg(F.min_by(F.struct("node", "block"), order).alias("of"))
                 .select("cluster", "of.*", _numbers(F.col("blocks")).alias("one")).where("one != block"))
    inside = placed.select("node", "cluster", F.col("block").alias("one")).unionByName(delegates.select("node", "cluster", "one"))
    links = write_once(links_of(inside.withColumn("two", F.col("one")).withColumn("side", F.lit(3))), "near_copies/links")
    groups = connected_components(with_hubs(links), "node", "hub")

    parted = large.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    main = (parted.groupBy("cluster", "part").agg(F.count("*").alias("n"))
            .groupBy("cluster").agg(F.max_by("part", F.struct("n", "part")).alias("main")))
    outside = write_once(parted.join(main, "cluster").where("part != main").drop("part", "main"), "near_copies/outside")
    if outside.isEmpty():
        return groups
    turns = outside.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("turns"))
    left = (outside.join(turns, "cluster").withColumn("one", F.pmod(F.xxhash64("node"), "turns"))
            .withColumn("two", _numbers(F.col("blocks"))).withColumn("side", F.lit(1)))
    right = (large.join(turns, "cluster").withColumn("one", _numbers(F.col("turns")))
             .withColumn("two", F.col("block")).withColumn("side", F.lit(2)))
    across = links_of(left.select("node", *keys, "side").unionByName(right.select("node", *keys, "side")))
    return connected_components(with_hubs(links.unionByName(across)), "node", "hub")


def near_copy_groups(documents: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked when their sets of ``width``-word shingles share at
    least ``percent`` % of their union; ``component_id`` is the smallest doc_id
    reachable through links and ``kept`` marks the row that has it. A text with
    fewer words is one shingle; a null or blank text has none and is linked
    with nothing. Rows that repeat a doc_id are one document with several
    texts. A row without doc_id belongs to the group of its copies, if any.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands find links of 80 % and more")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = write_once(texts.mapInArrow(
        _sketch(width), "doc_id long, n_shingles long, set_key binary, slots binary, bands array<long>"),
        "near_copies/sketches")
    nodes = write_once(
        sketches.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.min_by(F.struct("slots", "bands"), "doc_id").alias("of"))
        .where("node is not null").select("set_key", "node", "of.*"), "near_copies/nodes")
    by_node = texts.withColumnRenamed("doc_id", "node")
    groups = similar_groups(nodes.select("node", "slots", "bands"), lambda rows: possibly_in(by_node, rows, "node").join(rows, "node"),
                            lambda data, offsets: shingle_hashes(*word_hashes(data, offsets), width), percent)
    named = (nodes.select("set_key", "node").join(groups, "node", "left")
             .select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near copies: the one with the smallest doc_id.

    Rows without doc_id stay.
    """
    dropped = near_copy_groups(documents, width, percent).where("not kept and doc_id is not null").select("doc_id").distinct()
    return documents.join(write_once(dropped, "near_copies/dropped"), "doc_id", "left_anti").select(*documents.columns)
