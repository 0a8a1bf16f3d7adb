"""Intermediate tables in the shared folder, and grouped streams inside a task."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tidemark
from tidemark.session import run_dir

#: Bits that ``possibly_in`` sends to every task, at most: 8 MB.
MARKS = 1 << 26


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once per application.

    Functions that run in Python workers are looked up in their module there.
    """
    context = spark.sparkContext
    if any(name.startswith("tidemark-") for name in context._python_includes):
        return
    top = Path(tidemark.__file__).parent
    archive = f"{tempfile.mkdtemp(dir=context._temp_dir)}/tidemark-{tidemark.__version__}.zip"  # lives as long as the context
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(top.rglob("*.py")):
            out.write(module, module.relative_to(top.parent))
    context.addPyFile(archive)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def write_once(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared one and read it back.

    Later steps, and tasks repeated after a lost executor, read the files
    instead of computing them again.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def possibly_in(wide: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``wide`` without most of the rows whose ``key`` doesn't occur in ``rows``.

    Before a join that keeps few rows of a table with long texts, this spares the
    others the shuffle. Hashes of the keys are marked in a bitmap of fixed size, so
    that some rows without a partner stay, and no row with one is lost.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1
    marks = rows.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    bit = F.bitmap_bit_position(place)
    octet = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (wide.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_bucket"))
            .where(F.getbit(octet, (bit % 8).cast("int")) == 1).select(*wide.columns))


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """``(key, rows)`` for each run of equal keys within each batch of a stream sorted by them.

    A group that spans batches comes in several runs, so a reader that keeps a
    summary per group never holds the group itself.
    """
    for batch in batches:
        rows = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for end in range(1, len(rows) + 1):
            if end == len(rows) or rows[end] != rows[start]:
                yield rows[start], batch.slice(start, end - start)
                start = end


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """``(key, all rows)`` for each group of a stream sorted by its keys; for groups of bounded size."""
    held: list[pa.RecordBatch] = []
    held_key: tuple | None = None
    for key, rows in sorted_runs(batches, keys):
        if held and key != held_key:
            yield held_key, pa.Table.from_batches(held)
            held = []
        held_key = key
        held.append(rows)
    if held:
        yield held_key, pa.Table.from_batches(held)
