"""Joins documents by the Jaccard similarity of their shingles, without missing a pair.

Two sets of sizes r and s that share ``percent`` % of their union or more differ
in at most ``(r + s) * (100 - percent) / (100 + percent)`` elements.

1. *Partition.* Sets are taken by size band. A hash deals all shingles there are
   into one segment more than two linked sets of the band can differ in, so by the
   pigeonhole principle linked sets agree in one segment at least. Each set is
   indexed under the part of it that falls into each segment, in its own band
   and in the next one, since links reach no further.
2. *Allocation.* The smaller a part, the more sets have it by chance and the
   more each look-up costs. A part of a quarter of the usual size or less gets no entry of
   its own. For the agreement so given up, another segment may differ in one
   shingle: among sets with the same small part, the next segments are indexed
   whole and with each one shingle left out. Both sides of a link share the
   small part, so they allocate alike and none is lost.
3. *Verification.* Sets that share entries form clusters. Every set is compared
   with its cluster's first one, which settles most; only those not linked
   with it are compared with others, in blocks, where the triangle inequality of
   the Jaccard distance leaves a link possible. Union-find labels the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.near_copies import link_batch, linked, star_links, with_hubs
from tidemark.llm.tables import sorted_groups, sorted_runs, write_once
from tidemark.llm.words import mix, shingle_hashes, text_slices, word_hashes
from tidemark.operators.components import connected_components

#: Sets and shingles that are compared with each other at once.
BLOCK, SHINGLES = 1024, 1 << 19


def size_bands(largest: int, percent: int) -> np.ndarray:
    """First size of each band, so that linked sets lie in one band or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, starts[-1] * 100 // percent))
    return np.array([*starts, max(starts[-1] + 1, starts[-1] * 100 // percent)])


def _few_keys(sums: np.ndarray, held: list[np.ndarray], few: np.ndarray, band: int) -> Iterator[int]:
    """Entries of one set in place of those for its small parts ``few``."""
    n = len(sums)
    for segment in few.tolist():
        for step in range(1, min(len(few), n - 1) + 1):
            other = (segment + step) % n
            inside = np.append(sums[other] - held[other], sums[other])
            scope = mix(np.array([sums[segment] + np.uint64(band)])) + np.uint64(segment * n + other)
            yield from mix(mix(inside) + scope).tolist()


def entries(sets: np.ndarray, bounds: np.ndarray, percent: int, few: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each set is indexed, and each set's bounds among them.

    A part of ``few`` shingles or less has no entry of its own; unless given,
    that is a quarter of what falls into a segment on average.
    """
    if few is None:
        few = (100 + percent) // (100 - percent) // 8
    sizes = np.diff(bounds)
    starts = size_bands(int(sizes.max(initial=1)), percent)
    keys, owners = [], []
    worth = mix(sets ^ np.uint64(0xA24BAED4963EE407))
    for beyond in (0, 1):
        band = np.searchsorted(starts, sizes, side="right") - 1 + beyond
        largest = starts[np.minimum(band + 1, len(starts) - 1)] - 1
        segments = np.where(sizes > 0, 2 * largest * (100 - percent) // (100 + percent) + 1, 0)
        first = np.concatenate(([0], np.cumsum(segments)))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        # The upper half of a hash, times the number of segments, has the segment above its lower half.
        place = first[owner] + ((mix(sets + np.uint64(1)) >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(first[-1], dtype=np.uint64)
        np.add.at(sums, place, worth)
        of = np.repeat(np.arange(len(sizes)), segments)
        small = (np.bincount(place, minlength=first[-1]) <= few) & (segments[of] > 1)
        scope = band[of].astype(np.uint64) << np.uint64(32) | (np.arange(first[-1]) - first[of]).astype(np.uint64)
        keys.append(mix(sums + mix(scope))[~small])
        owners.append(of[~small])
        for one in np.unique(of[small]).tolist():
            a, b = first[one], first[one + 1]
            own = slice(bounds[one], bounds[one + 1])
            order = np.argsort(place[own], kind="stable")
            held = np.split(worth[own][order], np.searchsorted(place[own][order], np.arange(a + 1, b)))
            more = np.array(list(_few_keys(sums[a:b], held, np.flatnonzero(small[a:b]), int(band[one]))), dtype=np.uint64)
            keys.append(more)
            owners.append(np.full(len(more), one))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order].view(np.int64), np.searchsorted(owner[order], np.arange(len(sizes) + 1))


def _sketch(width: int, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                sets, bounds = shingle_hashes(*word_hashes(data, offsets), width)
                keys, places = entries(sets, bounds, percent)
                digests = [hashlib.blake2b(sets[a:b], digest_size=16).digest() if b > a else None
                           for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(digests)), pa.array(np.diff(bounds), pa.int64()), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(keys))], names=["doc_id", "n_shingles", "set_key", "entries"])
    return sketch


def _sets(texts: pa.ChunkedArray | pa.Array, width: int) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for _, data, offsets in text_slices(chunk):
            values, bounds = shingle_hashes(*word_hashes(data, offsets), width)
            out += np.split(values, bounds[1:-1])
    return out


def _to_leader(width: int):
    """Jaccard distance of each set from its cluster's leader, which comes first."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, leader = None, np.zeros(0, np.uint64)
        for batch in batches:
            for key, rows in sorted_runs([batch], ["cluster", "part"]):
                sets = _sets(rows.column("text"), width)
                if key != current:
                    current, leader, sets, rows = key, sets[0], sets[1:], rows.slice(1)
                common = [len(np.intersect1d(leader, one, assume_unique=True)) for one in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), rows.column("cluster"), pa.array(common, pa.int64()),
                     pa.array([len(leader) + len(one) - both for one, both in zip(sets, common)], pa.int64())],
                    names=["node", "cluster", "common", "whole"])
    return compare


def _between_blocks(width: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, one, two), rows in sorted_groups(batches, ["cluster", "one", "two"]):
            ids, block = (np.array(rows.column(c).to_pylist()) for c in ("node", "block"))
            left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
            if len(left) and len(right) and len(ids) > 1:
                yield link_batch(star_links(ids, left, right, linked(_sets(rows.column("text"), width), left, right, percent)))
    return compare


def _blocks() -> F.Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / SHINGLES))


def _verified(clusters: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` of linked sets, from ``node, component, n_shingles`` of sets that may be linked."""
    parts = clusters.groupBy("component").agg(_blocks().alias("parts"))
    members = (clusters.where("node != component").join(parts, "component")
               .select("node", F.col("component").alias("cluster"), F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"), F.lit(1).alias("turn")))
    leaders = parts.select(F.col("component").alias("node"), F.col("component").alias("cluster"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(0).alias("turn"))
    compared = write_once(
        texts.join(members.unionByName(leaders), "node").repartition("cluster", "part").sortWithinPartitions("cluster", "part", "turn")
        .mapInArrow(_to_leader(width), "node long, cluster long, common long, whole long"), "partition_join/compared")
    near = F.expr(f"100 * common >= {percent} * whole")
    links = compared.where(near).select("node", F.col("cluster").alias("hub"))
    if compared.where(~near).isEmpty():
        return connected_components(with_hubs(links), "node", "hub")
    # Linked sets differ by no more than one shell in their distance from the leader.
    shell = F.floor((F.col("whole") - F.col("common")) * 100 / (F.col("whole") * (100 - percent) * (1 + 1e-9)))
    left = (compared.join(compared.where(~near).select("cluster").distinct(), "cluster", "left_semi")
            .select("node", "cluster", F.when(near, 0).otherwise(F.greatest(shell, F.lit(1))).alias("shell"))
            .join(clusters.select("node", "n_shingles"), "node"))
    blocks = left.groupBy("cluster", "shell").agg(_blocks().alias("blocks"))
    placed = left.join(blocks, ["cluster", "shell"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")))
    name = lambda shell, part: F.struct(shell.cast("long").alias("shell"), part.cast("long").alias("part"))
    beside = blocks.select("cluster", F.explode(F.sequence(F.col("shell") - 1, F.col("shell") + 1)).alias("shell"),
                           F.col("shell").alias("other"), F.col("blocks").alias("others"))
    own = name(F.col("shell"), F.col("part"))
    pairs = (placed.join(beside, ["cluster", "shell"]).where("shell > 0 or other > 0")
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
             .withColumn("_own", own).withColumn("_beside", name(F.col("other"), F.col("_other"))))
    rows = pairs.select("node", "cluster", F.xxhash64("_own").alias("block"), F.xxhash64(F.least("_own", "_beside")).alias("one"),
                        F.xxhash64(F.greatest("_own", "_beside")).alias("two"))
    keys = ["cluster", "one", "two"]
    more = texts.join(rows, "node").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_between_blocks(width, percent), "node long, hub long")
    return connected_components(with_hubs(links.unionByName(more)), "node", "hub")


def joined_groups(documents: DataFrame, width: int = 5, percent: int = 90) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_shingles, component_id``.

    Two texts are linked when their sets of ``width``-word shingles share at
    least ``percent`` % (80 to 99) of their union, and ``component_id`` is the smallest
    doc_id reachable through links. A text with fewer words is one shingle; a
    null or blank text has none and is linked with nothing. Rows that repeat a
    doc_id count each for itself. A row without doc_id belongs to the group of
    its exact copies, if any, and links no others.
    """
    if not 80 <= percent < 100:
        raise ValueError("percent must be 80 to 99")
    plain = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = write_once(plain.mapInArrow(
        _sketch(width, percent), "doc_id long, n_shingles long, set_key binary, entries array<long>"), "partition_join/sketches")
    sets = write_once(
        sketches.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("entries").alias("entries"))
        .where("node is not null"), "partition_join/sets")
    indexed = sets.select("node", F.explode("entries").alias("entry"))
    shared = write_once(indexed.groupBy("entry").agg(F.min("node").alias("hub"), F.max("node").alias("last"), F.count("*").alias("n"))
                        .where("hub < last"), "partition_join/shared")
    ties = (shared.where("n = 2").select(F.col("last").alias("node"), "hub")
            .unionByName(indexed.join(shared.where("n > 2").select("entry", "hub"), "entry").select("node", "hub")))
    clusters = connected_components(with_hubs(ties), "node", "hub").join(sets.select("node", "n_shingles"), "node")
    groups = _verified(clusters, plain.withColumnRenamed("doc_id", "node"), width, percent)
    named = (sets.select("set_key", "node").join(groups, "node", "left")
             .select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
