"""A Parquet table that a stream appends to and that merges its own small files.

The table consists of *parts*, folders that are written once and never changed.
Each change writes its parts first and then one small file, the *version*, that
names all valid parts. Readers take the newest version, so they see a change
whole or not at all, and a write that stopped midway is never seen.

Every micro-batch is a part of its own. Where it brings a partition (a topic's
day, say) ``FULL`` records or more, they go to files of ``FULL`` to twice as many
that are never touched again; fewer go to one small file. A merge treats all small
files since the last merge in the same way. So a record is rewritten until its file
is full, however large the table grows, and large batches are written once. What a
merge replaced is removed by the next one, which leaves readers that began before
time to finish; parts of an earlier process stay in storage and are not read.

One stream writes a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidemark.storage import made, remove
from tidemark.streaming.run import batch_writer

FULL = 100_000
MERGE_EVERY = 8
VERSION = "number long, batch long, full array<string>, small array<string>, replaced array<string>"
SLOT, IS_FULL = "file_slot", "full_files"


class MergedTable:
    """The table at ``path`` with columns ``schema``, stored by ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = (), full: int = FULL) -> None:
        self.spark, self.path, self.schema, self.full = spark, path.rstrip("/"), schema, full
        self.partition_by = list(partition_by)

    def version(self) -> Row:
        """The newest version; of an empty table, number -1."""
        try:
            found = self.spark.read.schema(VERSION).option("recursiveFileLookup", "true").parquet(f"{self.path}/_versions")
            newest = found.orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return newest or Row(number=-1, batch=-1, full=[], small=[], replaced=[])

    def _write(self, rows: DataFrame) -> tuple[list[str], list[str]]:
        """Write a new part in as few files as ``full`` allows; its full files and its small ones, if any."""
        names = [f"_in_{c}" for c in self.partition_by]
        sizes = (rows.groupBy(*[F.col(c).alias(n) for c, n in zip(self.partition_by, names)]).agg(F.count("*").alias("_n"))
                 .withColumn("_files", F.floor(F.col("_n") / self.full).cast("int")).where("_n > 0").persist())
        kinds = {row.full for row in sizes.select((F.col("_files") > 0).alias("full")).distinct().collect()}
        if not kinds:
            return [], []
        if names:
            rows = rows.join(F.broadcast(sizes), [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(self.partition_by, names)])
        else:
            rows = rows.withColumn("_files", F.lit(sizes.first()["_files"]))
        key = F.xxhash64(*[c for c in self.schema.names if c not in self.partition_by])
        placed = (rows.withColumn(SLOT, F.pmod(key, F.greatest("_files", F.lit(1))).cast("int"))
                  .select(*self.schema.names, SLOT, (F.col("_files") > 0).alias(IS_FULL))
                  .repartition(*self.partition_by, SLOT))
        part = f"part={uuid.uuid4().hex}"
        placed.write.partitionBy(IS_FULL, *self.partition_by, SLOT).parquet(made(f"{self.path}/parts/{part}"))
        sizes.unpersist()
        pieces = {kind: f"{part}/{IS_FULL}={str(kind).lower()}" for kind in kinds}
        for piece in pieces.values():
            made(f"{self.path}/parts/{piece}")
        return [piece for kind, piece in pieces.items() if kind], [piece for kind, piece in pieces.items() if not kind]

    def _commit(self, old: Row, batch: int, full: list[str], small: list[str], replaced: list[str]) -> None:
        number = old.number + 1
        row = self.spark.createDataFrame([(number, batch, full, small, replaced)], VERSION).coalesce(1)
        row.write.mode("append").parquet(made(f"{self.path}/_versions/{number}"))
        remove(self.spark, [f"{self.path}/_versions/{number - 2 * MERGE_EVERY}"])

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        folder = f"{self.path}/parts"
        stored = self.spark.read.schema(self.schema).option("basePath", folder).parquet(*[f"{folder}/{part}" for part in parts])
        return stored.select(*self.schema.names)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of a micro-batch, unless they were added before."""
        now = self.version()
        if now.batch < batch:
            held = rows.select(*self.schema.names).persist()
            full, small = self._write(held)
            held.unpersist()
            self._commit(now, batch, [*now.full, *full], [*now.small, *small], now.replaced)

    def merge(self) -> None:
        """Rewrite the small parts as few files, and remove what the last merge replaced."""
        now = self.version()
        if len(now.small) < 2:
            return
        full, small = self._write(self._read(now.small))
        self._commit(now, now.batch, [*now.full, *full], small, now.small)
        remove(self.spark, [f"{self.path}/parts/{piece}" for piece in now.replaced])

    def read(self) -> DataFrame:
        now = self.version()
        return self._read([*now.full, *now.small])


def merging_writer(stream: DataFrame, table: MergedTable, checkpoint: str, every: int = MERGE_EVERY) -> DataStreamWriter:
    """Append each micro-batch to ``table`` and merge its files after every few batches."""
    def add(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)
        if batch_id % every == every - 1:
            table.merge()

    return batch_writer(stream, add, checkpoint, output_mode="append")
