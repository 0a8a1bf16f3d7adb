"""Run control and durable sinks for Structured Streaming jobs.

* ``run`` starts a query and either processes everything available and
  stops (``availableNow``) or runs for a set time; the query is always
  stopped, and a failure inside it is raised to the caller.
* Append-mode results go to the Parquet file sink, whose log in the
  checkpoint makes each micro-batch land exactly once.
* Complete-mode results (the whole aggregate after each batch) go through
  ``foreachBatch`` as one Parquet snapshot per batch id. Each attempt writes
  its own ``snapshot=<id>-<uuid>`` folder and nothing is ever
  overwritten; a replayed batch adds an identical attempt. A write
  that has ended is marked, and readers take one marked attempt of the newest
  snapshot, so one that stopped midway is never read. Only the newest few
  snapshots are kept; those of an earlier process stay in storage, unread.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.storage import made, made_below, remove

# State settings for a query whose session leaves them unset: state in
# RocksDB (on local disk, not the executor heap), changelog checkpoints and no
# per-write row counting. Spark keeps the provider in the checkpoint, so a
# restart uses what the first start chose.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

#: Snapshots that stay stored, so that a reader of an older one can finish.
KEPT_SNAPSHOTS = 3


def run(writer: DataStreamWriter, run_seconds: float | None = None,
        progress: list | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer``; drain available input, or run ``run_seconds``, then stop.

    With a ``progress`` list, the query's per-batch progress reports
    (``numInputRows``, durations) are appended to it. ``state_partitions``
    sets the number of state (and shuffle) partitions for a query's first
    start -- later restarts keep the number stored in the checkpoint.
    ``STATE_DEFAULTS`` fill in state settings the session leaves unset. The
    session's own settings are restored once the query has started.
    """
    if run_seconds is None:
        writer = writer.trigger(availableNow=True)
    # The active session can be another stream's own copy; the query starts from this one.
    session = writer._spark
    overrides = {key: value for key, value in STATE_DEFAULTS.items()
                 if session.conf.get(key, None) is None}
    if state_partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: session.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        session.conf.set(key, value)
    try:
        query = writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                session.conf.unset(key)
            else:
                session.conf.set(key, value)
    try:
        query.awaitTermination(run_seconds) if run_seconds is not None \
            else query.awaitTermination()
    finally:
        query.stop()
    if progress is not None:
        progress.extend(query.recentProgress)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def append_writer(stream: DataFrame, path: str, checkpoint: str,
                  partition_by: list[str] | None = None) -> DataStreamWriter:
    """Append each micro-batch's new rows to a Parquet table at ``path``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


FINISHED = StructType([StructField("number", LongType()), StructField("attempt", StringType())])


def mark_finished(spark: SparkSession, target: str, kind: str, number: int, attempt: str) -> None:
    """Record that all files of an attempt are in place: a one-row file, written after them."""
    row = spark.createDataFrame([(number, attempt)], FINISHED).coalesce(1)
    row.write.parquet(made(f"{target}/_finished_{kind}/{number}-{attempt}"))


def finished_attempts(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """One finished attempt per number; retries of a number hold the same rows."""
    try:
        marks = spark.read.schema(FINISHED).option("recursiveFileLookup", "true").parquet(f"{target}/_finished_{kind}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        marks = spark.createDataFrame([], FINISHED)
    return marks.groupBy("number").agg(F.min("attempt").alias("attempt"))


def write_attempt(batch: DataFrame, target: str, kind: str, number: int) -> None:
    """Write ``batch`` as a new attempt of ``target/<kind>=<number>``."""
    attempt = uuid.uuid4().hex
    batch.write.mode("errorifexists").parquet(made(f"{target}/{kind}={number:020d}-{attempt}"))
    mark_finished(batch.sparkSession, target, kind, number, attempt)


def expire(spark: SparkSession, target: str, kind: str, newest: int, keep: int) -> None:
    """Remove what this process wrote for numbers up to ``newest - keep``."""
    for path in made_below(target):
        found = re.search(rf"/(?:{kind}=|_finished_{kind}/)(\d+)", path[len(target):])
        if found and int(found[1]) <= newest - keep:
            remove(spark, [path])


def snapshot_writer(stream: DataFrame, target: str, checkpoint: str,
                    output_mode: str = "complete", keep: int = KEPT_SNAPSHOTS) -> DataStreamWriter:
    """Write the whole result after every micro-batch as ``target/snapshot=<id>``, and keep the newest ``keep``."""
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, target, "snapshot", batch_id)
        expire(batch.sparkSession, target, "snapshot", batch_id, keep)

    return (stream.writeStream.outputMode(output_mode).foreachBatch(write_snapshot)
            .option("checkpointLocation", checkpoint))


def console_writer(stream: DataFrame, output_mode: str = "append", truncate: bool = False,
                   rows: int = 20, checkpoint: str | None = None) -> DataStreamWriter:
    """Print each micro-batch's output on the driver's console, for inspection."""
    writer = (stream.writeStream.format("console").outputMode(output_mode)
              .option("truncate", str(truncate).lower()).option("numRows", str(rows)))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer


def batch_writer(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                 checkpoint: str, output_mode: str = "update") -> DataStreamWriter:
    return (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
            .option("checkpointLocation", checkpoint))


def committed_attempts(spark: SparkSession, target: str, kind: str) -> dict[int, str]:
    """One finished attempt folder per ``kind=<n>`` under ``target``.

    Only marks of finished writes are read, so the files of an attempt that
    stopped midway are never seen and no data folder is listed.
    """
    rows = finished_attempts(spark, target, kind).orderBy("number").collect()
    return {r.number: f"{target}/{kind}={r.number:020d}-{r.attempt}" for r in rows}


def committed_attempt(spark: SparkSession, target: str, kind: str, below: int | None = None) -> str | None:
    """Folder of one finished attempt of the newest ``kind=<n>`` (``n < below``)."""
    found = finished_attempts(spark, target, kind)
    if below is not None:
        found = found.where(F.col("number") < below)
    newest = found.orderBy(F.desc("number")).first()
    return newest and f"{target}/{kind}={newest.number:020d}-{newest.attempt}"


def latest_snapshot(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The newest committed snapshot under ``target``; empty when none exists."""
    folder = committed_attempt(spark, target, "snapshot")
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def stored_snapshots(spark: SparkSession, target: str, schema: StructType, keep: int = KEPT_SNAPSHOTS) -> DataFrame:
    """The newest ``keep`` snapshots, each row with its ``snapshot`` number."""
    newest = sorted(committed_attempts(spark, target, "snapshot").items())[-keep:]
    parts = [spark.read.schema(schema).parquet(path).select(F.lit(number).cast("long").alias("snapshot"), "*") for number, path in newest]
    empty = spark.createDataFrame([], StructType([StructField("snapshot", LongType()), *schema]))
    return reduce(DataFrame.unionAll, parts, empty)
