"""Removes lines that nearly repeat across a corpus, by MinHash over character shingles.

Every distinct line gets a signature of the smallest hashes of its character
shingles. Runs of slots are band keys, and lines that share one meet in a bucket.
What a line sends there is an entry of a few bytes: the key, a short number of the
line and two bits of each of many slots. These bits tell lines that may be
similar from the many that share a key by chance, so that nothing of the latter
leaves the bucket. Lines tied in this way form clusters, in which the full shingle
sets decide. Union-find then joins linked lines, and of each component the line
that comes first in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.near_copies import band_keys, signatures, verified_groups
from tidemark.llm.quality_rules import SPACE
from tidemark.llm.tables import possibly_in, write_once
from tidemark.llm.words import character_shingles, distinct, mix, text_slices
from tidemark.operators.components import connected_components

#: 20 bands of 3 slots, with the marks' test, find a pair at similarity 0.6 with probability 0.99, and one at 0.7 with 0.9998.
SLOTS, BANDS, ROWS = 64, 20, 3
#: Slots of which an entry has two bits each.
MARKS = 48
#: An entry of a bucket: the lower half of its key, the lower 40 bits of the line's hash, and the marks.
ENTRY = np.dtype([("key", "<u4"), ("low", "<u4"), ("high", "u1"), ("marks", "<u4", MARKS // 16)])
#: Entries that a task takes on average.
SHARE = 1 << 19
#: Marks shared with a line from which on others stand behind it, where a bucket has a crowd of them.
FOLLOWS, CROWD = 42, 256
#: A changed word of six letters costs a line ten shingles: one of 60 characters keeps a similarity of 0.7.
WIDTH = 5
#: Bytes of text worked on at once, so that their hashes stay in the processor's cache.
CACHED = 1 << 18


def _marks(signature: np.ndarray) -> np.ndarray:
    bits = mix(signature[:, :MARKS]).astype(np.uint32) & np.uint32(3)
    return (bits.reshape(len(bits), -1, 16) << np.arange(0, 32, 2, dtype=np.uint32)).sum(axis=2, dtype=np.uint32)


def _entries(parts: int):
    """Entries of all lines, packed by the part of the buckets that they belong to."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, first = np.unique(batch.column("node").to_numpy(), return_index=True)
            keys, marks = [np.zeros((0, BANDS), np.int64)], [np.zeros((0, MARKS // 16), np.uint32)]
            for _, data, offsets in text_slices(batch.column("text").take(pa.array(first)), CACHED):
                signature = signatures(*character_shingles(data, offsets, WIDTH), SLOTS)
                keys.append(band_keys(signature, BANDS, ROWS))
                marks.append(_marks(signature))
            key = np.concatenate(keys).view(np.uint64).ravel()
            part = (key >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            line = order // BANDS
            packed = np.empty(len(order), ENTRY)
            packed["key"] = key[order].astype(np.uint32)
            packed["low"] = nodes[line].astype(np.uint32)
            packed["high"] = (nodes[line] >> 32).astype(np.uint8)
            packed["marks"] = np.concatenate(marks)[line]
            held, starts = np.unique(part[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.astype(np.int64)), pa.array([x.tobytes() for x in np.split(packed, starts[1:])][:len(held)], pa.binary())],
                names=["part", "entries"])
    return entries


def bucket_links(keys: np.ndarray, nodes: np.ndarray, marks: np.ndarray, together: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie all lines of a bucket that share ``together`` marks or more, directly or through others.

    In turn, each bucket's first line is compared with the rest and leaves. If a
    crowd is close to it, that leaves too: by the triangle inequality, whatever
    is linked with one of the crowd is then found by a threshold lower by its width.
    """
    order = np.argsort(keys)
    keys, nodes, words = keys[order], nodes[order], marks[order].T.copy()
    bucket = np.cumsum(np.append(False, keys[1:] != keys[:-1])[:len(keys)])
    root = np.arange(len(keys))
    left = root.copy()
    members, hubs = [nodes[:0]], [nodes[:0]]
    while len(left):
        begins = np.append(True, bucket[1:] != bucket[:-1])
        first = np.flatnonzero(begins)
        hub = np.repeat(left[first], np.diff(first, append=len(left)) - 1)
        left, bucket = left[~begins], bucket[~begins]
        apart = np.zeros(len(left), np.uint8)
        for word in words:
            differ = word[left] ^ word[hub]
            apart += np.bitwise_count((differ | differ >> np.uint32(1)) & np.uint32(0x55555555))
        near = apart <= MARKS - together
        gone = np.zeros(len(left), bool)
        same = np.flatnonzero(apart == 0)
        gone[same] = nodes[left[same]] == nodes[hub[same]]
        close = np.flatnonzero((apart <= MARKS - FOLLOWS) & ~gone)
        if len(close) >= CROWD:
            close = close[np.bincount(bucket[close])[bucket[close]] >= CROWD]
            width = np.zeros(bucket[-1] + 1, np.uint8)
            np.maximum.at(width, bucket[close], apart[close])
            near = apart <= MARKS - together + width[bucket]
            gone[close] = True
        near = np.flatnonzero(near)
        near = near[root[left[near]] != root[hub[near]]]
        one, two = left[near], hub[near]
        members.append(nodes[one])
        hubs.append(nodes[two])
        root[one] = np.where(root[one] == one, root[two], root[one])
        if gone.any():
            left, bucket = left[~gone], bucket[~gone]
    return np.concatenate(members), np.concatenate(hubs)


def stars(members: np.ndarray, hubs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked line, and the smallest one that it reaches through these links."""
    nodes, ends = np.unique(np.concatenate((members, hubs)), return_inverse=True)
    one, two = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, one, label[two])
        np.minimum.at(new, two, label[one])
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _ties(percent: int):
    # Marks that a linked pair of a bucket shares: their expected number less 1.4 standard deviations.
    share, free = (1 + 3 * percent / 100) / 4, MARKS - ROWS
    together = int(ROWS + free * share - 1.4 * (free * share * (1 - share)) ** 0.5)

    def ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], [np.zeros(0, ENTRY)]
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("entries").to_pylist()):
                held.append(np.frombuffer(packed, ENTRY))
                parts.append(np.full(len(held[-1]), part << 32, np.int64))
        if parts:
            entries = np.concatenate(held)
            nodes = entries["low"].astype(np.int64) | entries["high"].astype(np.int64) << 32
            links = bucket_links(np.concatenate(parts) | entries["key"], nodes, entries["marks"], together)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(*links)], names=["node", "hub"])
    return ties


def _clusters(lines: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``node, cluster`` of the lines that may be similar to another one."""
    tasks = nodes.count() * BANDS // SHARE + 1
    ties = (lines.select("node", "text").mapInArrow(_entries(8 * tasks), "part long, entries binary")
            .repartition(tasks, "part").mapInArrow(_ties(percent), "node long, hub long"))
    found = connected_components(ties, "node", "hub").select(F.col("node").alias("_short"), F.col("component").alias("cluster"))
    return nodes.select("node").join(found, F.col("node").bitwiseAND(F.lit((1 << 40) - 1)) == F.col("_short")).drop("_short")


def _copy() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def repeated_lines(documents: DataFrame, percent: int = 60) -> DataFrame:
    """``doc_id, copy, n_lines, removed`` for each row of ``documents``; ``copy`` is a hash of its text.

    Lines are the parts between line feeds that hold more than white space;
    ``removed`` lists the numbers (from 0, all lines counted) of those that
    equal or nearly equal an earlier line: one of the same document or of one
    with a smaller doc_id. Similarity is the share of common ``WIDTH``-character
    shingles, with case and runs of white space set aside. Rows that share a
    doc_id, or have none, are told apart by their text; null and empty texts have no
    lines. Distinct lines are told apart by a 64-bit hash.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), _copy().alias("copy"))
    # Most texts have single blanks only, and need no replacing.
    uneven = F.contains("text", F.lit("  "))
    for mark in "\t\v\f\r":
        uneven |= F.contains("text", F.lit(mark))
    even = F.when(uneven, F.regexp_replace("text", "[\\x20\\x09\\x0B-\\x0D]+", " ")).otherwise(F.col("text"))
    lines = (texts.select("doc_id", "copy", F.posexplode(F.split(even, "\n")).alias("at", "line"))
             .select("doc_id", "copy", "at", F.lower(F.btrim("line")).alias("text")).where("text != ''")
             .withColumn("node", F.xxhash64("text")))
    places = write_once(lines.drop("text"), "fuzzy_lines/places")
    nodes = write_once(places.groupBy("node").agg(F.min(F.struct("doc_id", "copy", "at")).alias("first"), F.count("*").alias("copies")),
                       "fuzzy_lines/nodes")
    at_first = nodes.select("node", F.col("first.doc_id").alias("_doc"), F.col("first.copy").alias("_copy"), F.col("first.at").alias("at"))

    def with_text(rows: DataFrame) -> DataFrame:
        """A line's text is read where it comes first, so that copies don't multiply."""
        found = possibly_in(lines, rows, "node")
        same = found["doc_id"].eqNullSafe(F.col("_doc"))
        return (found.join(rows.join(at_first, "node").withColumnsRenamed({"node": "_node", "at": "_at"}),
                           (found["node"] == F.col("_node")) & (found["at"] == F.col("_at")) & (found["copy"] == F.col("_copy")) & same)
                .drop("_node", "_at", "_doc", "_copy", "doc_id", "copy", "at"))

    groups = verified_groups(_clusters(lines, nodes, percent), with_text,
                             lambda data, offsets: distinct(*character_shingles(data, offsets, WIDTH)), percent)
    # Lines that occur once and are like no other need no further look.
    known = nodes.join(groups, "node", "left").where("copies > 1 or component is not null").withColumn(
        "component", F.coalesce("component", "node"))
    stays = known.groupBy("component").agg(F.min("first").alias("stays"))
    known = write_once(known.join(stays, "component").select("node", "stays"), "fuzzy_lines/components")
    removed = (possibly_in(places, known, "node").join(known, "node").where(F.struct("doc_id", "copy", "at") != F.col("stays"))
               .groupBy("doc_id", "copy").agg(F.array_sort(F.collect_set("at")).alias("removed")))
    counted = texts.select("doc_id", "copy", F.size(F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")).alias("n_lines"))
    own = removed.withColumnsRenamed({"doc_id": "_id", "copy": "_copy"})
    return (counted.join(own, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
            .select("doc_id", "copy", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))


def without_repeated_lines(documents: DataFrame, percent: int = 60) -> DataFrame:
    """``documents`` with near repeats of earlier lines taken out of ``text``; other columns, whatever their names, stay."""
    removed = (repeated_lines(documents, percent).where("size(removed) > 0")
               .select(F.struct("doc_id", "copy").alias("_key"), F.col("removed").alias("_removed")).dropDuplicates(["_key"]))
    whole = documents.select(F.struct(*documents.columns).alias("_row"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), _copy().alias("copy")).alias("_own"))
    left = F.filter(F.split("_row.text", "\n"), lambda x, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col("_row.text")).otherwise(F.array_join(left, "\n"))
    return (whole.join(removed, F.col("_own").eqNullSafe(F.col("_key")), "left")
            .withColumn("_row", F.col("_row").withField("text", text)).select("_row.*"))
