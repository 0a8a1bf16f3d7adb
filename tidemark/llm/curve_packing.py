"""Packing documents into token sequences along a space-filling curve.

Words are hashed to random signs, a document's mean sign in each of a few
dimensions is its place in a small cube, and the Hilbert curve turns places
into one number that keeps near places near. Documents are range-sorted by that
number and packed in its order, so that a sequence holds related texts and
near copies lie side by side. Ranges are cut by bytes of text, since long texts
gather in one part of the curve. The token stream of each range is cut into full
sequences: only the last one of a range has padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import encoder
from tidemark.llm.words import text_slices, word_hashes

DIMENSIONS, BITS = 4, 8
#: Stretches of the curve whose bytes are counted; the driver and every task hold a row for each.
STRETCHES = 1 << 16
#: Bytes of text in a range at most and, where there are more tasks than such ranges, at least.
RANGE_BYTES = (1 << 27, 1 << 22)


def places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's cell in the cube: ``DIMENSIONS`` whole numbers of ``BITS`` bits."""
    words, bounds = word_hashes(data, offsets)
    counts = np.maximum(np.diff(bounds), 1)
    cells = np.empty((len(offsets) - 1, DIMENSIONS), dtype=np.int64)
    for d in range(DIMENSIONS):
        signs = ((words >> np.uint64(7 * d)) & np.uint64(1)).astype(np.int64)
        total = np.concatenate(([0], np.cumsum(2 * signs - 1)))
        mean = (total[bounds[1:]] - total[bounds[:-1]]) / counts
        cells[:, d] = np.minimum((1 + np.tanh(4 * mean)) * 2 ** (BITS - 1), 2**BITS - 1)
    return cells


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each cell along the Hilbert curve through the cube."""
    axes = [cells[:, d].copy() for d in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):  # undo the turns of the curve from the largest cube inward
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            set_ = (axis & bit) != 0
            swap = np.where(set_, 0, (axes[0] ^ axis) & below)
            first = np.where(set_, axes[0] ^ below, axes[0] ^ swap)
            if axis is not axes[0]:
                axis ^= swap
            axes[0][:] = first
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> level) & 1
    return keys


def curve_keys(texts: pd.Series) -> pd.Series:
    keys = [hilbert_keys(places(data, offsets)) for _, data, offsets in text_slices(pa.array(texts, pa.large_string(), from_pandas=True))]
    return pd.Series(np.concatenate(keys) if keys else np.zeros(0, np.int64))


def _pack(tokenizer: str, length: int, end: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(tokenizer, blanks=True)
        last = end.to_bytes(4, "little")
        sequence, used = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            pieces: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = texts.encode(text.as_py()) + last
                total, start = len(ids) // 4, 0
                while start < total:
                    size = min(total - start, length - used)
                    part = ids[4 * start:4 * (start + size)]
                    pieces.append((doc, start, size, zlib.crc32(part), total, sequence, used, part))
                    start, used = start + size, used + size
                    if used == length:
                        sequence, used = sequence + 1, 0
                if len(pieces) >= 4096:
                    yield _rows(pieces)
                    pieces = []
            if pieces:
                yield _rows(pieces)
    return pack


_COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
            "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary()}


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*pieces), _COLUMNS.values())], names=list(_COLUMNS))


def _in_ranges(placed: DataFrame, most: int, least: int) -> DataFrame:
    """``placed`` (``place, tie, text``) in partitions that follow the curve and hold nearly equal numbers of bytes.

    A stretch that lies in several ranges is dealt among them by ``tie``.
    """
    spark = placed.sparkSession
    stretch = F.shiftright("place", DIMENSIONS * BITS - (STRETCHES.bit_length() - 1))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    held = sorted(placed.groupBy(stretch.alias("stretch")).agg(F.sum(size).alias("bytes")).collect())
    total = sum(r.bytes for r in held)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(-(-total // most), min(tasks, total // least), 1)
    ends = np.cumsum([0, *(r.bytes for r in held)]) * (ranges / max(total, 1))
    bounds = spark.createDataFrame([(r.stretch, float(a), float(b)) for r, a, b in zip(held, ends, ends[1:])],
                                   "_stretch long, _from double, _to double")
    part = F.pmod("tie", F.lit(1 << 20)) / (1 << 20)
    at = F.least(F.floor(F.col("_from") + part * (F.col("_to") - F.col("_from"))), F.lit(ranges - 1)).cast("int")
    # Each row has its stretch; an inner join would test the key for null first, and compute places twice for that.
    return (placed.withColumn("_stretch", stretch).join(F.broadcast(bounds), "_stretch", "left")
            .repartitionById(ranges, at).sortWithinPartitions("place", "tie"))


def packed_sequences(documents: DataFrame, tokenizer: str, length: int = 1024, end: int = 0,
                     range_bytes: tuple[int, int] = RANGE_BYTES) -> DataFrame:
    """The pieces of ``documents`` in sequences of at most ``length`` tokens.

    ``tokenizer`` is the file of a byte-level vocabulary; ``end`` is the id put
    after each document. A piece is ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, ids``: where it starts in its document and
    in its sequence, and its ids as little-endian 32-bit integers. A null or
    empty text is the end id alone. Each row is a document of its own, also
    when rows repeat. Sequence ids grow along the curve, with gaps. A document is
    never divided among ranges, so one longer than ``range_bytes`` makes a range longer.
    """
    # Equal texts have equal keys; the second key lets a range end among them.
    placed = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .withColumn("place", F.pandas_udf(curve_keys, "long")("text")).withColumn("tie", F.xxhash64("doc_id", "text")))
    kinds = ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name in _COLUMNS)
    return _in_ranges(placed, *range_bytes).select("doc_id", "text").mapInArrow(_pack(tokenizer, length, end), kinds)
