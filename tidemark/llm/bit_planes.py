"""Token ids of a corpus, stored as compressed byte or bit planes.

Documents are range-sorted by id and encoded. Whole documents make up a chunk
of about a million ids; inside it, blocks of ``BLOCK`` ids are transposed, so
that the high bytes (or each bit) of all ids lie together, and each plane is
compressed with zstandard. Neighbouring high bytes are much alike, which is
where the saving comes from.

A corpus is a folder of two Parquet tables:

* ``chunks``: ``part, chunk, before, doc_ids, lengths, planes``, where
  ``before`` counts the ids of the part in earlier chunks and ``planes`` holds
  the planes of the first block, then those of the second, and so on;
* ``index``: ``part, chunk, start, ids, first_doc, last_doc``, a row per chunk
  with its place in the corpus, for readers that want a range of ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import encoder

BLOCK = 1 << 16
CHUNK = 1 << 20


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of 32-bit ids: four byte planes, or 32 bit planes, for each block."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for first in range(0, len(ids), BLOCK):
        rows = ids[first:first + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4)
        block = np.packbits(np.unpackbits(rows, axis=1), axis=0).T if bits else rows.T
        planes += [squeeze(plane.tobytes()) for plane in block]
    return planes


def from_planes(planes: list[bytes], count: int, bits: bool = False) -> np.ndarray:
    """The ``count`` ids that ``to_planes`` was given."""
    expand, per_block = zstandard.ZstdDecompressor().decompress, 32 if bits else 4
    blocks = [np.zeros(0, np.uint32)]
    for i in range(0, len(planes), per_block):
        block = np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes[i:i + per_block]])
        if bits:
            size = min(BLOCK, count - i // per_block * BLOCK)
            block = np.packbits(np.unpackbits(block, axis=1, count=size), axis=0)
        blocks.append(np.ascontiguousarray(block.T).view("<u4").ravel())
    return np.concatenate(blocks)


_CHUNKS = ("part int, chunk int, before long, doc_ids array<long>, lengths array<long>, planes array<binary>")


def _encode(tokenizer: str, end: int, bits: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, last = encoder(tokenizer, blanks=False), end.to_bytes(4, "little")
        part, chunk, before = TaskContext.get().partitionId(), 0, 0
        docs: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            planes = to_planes(np.frombuffer(b"".join(held), "<u4"), bits)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([before], pa.int64()),
                pa.array([docs], pa.list_(pa.int64())), pa.array([[len(x) // 4 for x in held]], pa.list_(pa.int64())),
                pa.array([planes], pa.list_(pa.binary()))],
                names=["part", "chunk", "before", "doc_ids", "lengths", "planes"])

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                docs.append(doc)
                held.append(texts.encode(text.as_py()) + last)
                size += len(held[-1]) // 4
                if size >= CHUNK:
                    yield flush()
                    chunk, before, docs, held, size = chunk + 1, before + size, [], [], 0
        if docs:
            yield flush()
    return encode


def write_token_corpus(documents: DataFrame, tokenizer: str, path: str, end: int = 1, bits: bool = False) -> None:
    """Encode ``documents`` and write them below ``path`` in ascending doc_id order.

    ``tokenizer`` is the file of a vocabulary that drops blanks; ``end`` is the
    id put after each document. A null or empty text is the end id alone. Rows
    without doc_id come first, and each row is a document of its own.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_encode(tokenizer, end, bits), _CHUNKS)
    chunks.write.option("compression", "none").parquet(f"{path}/chunks")  # the planes are compressed
    written = documents.sparkSession.read.schema(_CHUNKS).parquet(f"{path}/chunks")
    sized = written.select("part", "chunk", "before", F.element_at("doc_ids", 1).alias("first_doc"),
                           F.element_at("doc_ids", -1).alias("last_doc"),
                           F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n).alias("ids"))
    # One row for each part: the running total is over the tasks that wrote, not over documents.
    parts = sized.groupBy("part").agg(F.sum("ids").alias("all"))
    starts = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("part_start"))
    (sized.join(starts, "part").withColumn("start", F.col("part_start") + F.col("before"))
     .select("part", "chunk", "start", "ids", "first_doc", "last_doc").write.parquet(f"{path}/index"))


def _decode(bits: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, lengths, planes = (batch.column(c)[row].as_py() for c in ("start", "doc_ids", "lengths", "planes"))
                ids = from_planes(planes, sum(lengths), bits).tobytes()
                at = np.concatenate(([0], np.cumsum(lengths)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, pa.int64()), pa.array(start + at[:-1], pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
    return decode


def read_token_corpus(spark: SparkSession, path: str, bits: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document: where it starts in the corpus, and its ids
    (end id included) as little-endian 32-bit integers."""
    chunks = spark.read.schema(_CHUNKS).parquet(f"{path}/chunks")
    index = spark.read.parquet(f"{path}/index").select("part", "chunk", "start")
    return (chunks.join(index, ["part", "chunk"]).select("start", "doc_ids", "lengths", "planes")
            .mapInArrow(_decode(bits), "doc_id long, start long, n_tokens long, ids binary"))
