"""Streaming jobs over the member-actions topic: running counts, the enriched
feed and the counts joined to a lookup that is re-read as it changes.

Each job takes an envelope stream (see ``sources.topics``), a checkpoint
folder and a target folder, runs under ``streaming.run.run`` and returns what
its sink holds. State (offsets seen, counts per id) lives in the
checkpoint, so a restart resumes without recounting; the number of state
partitions is fixed by ``spark.sql.shuffle.partitions`` at the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidemark.operators.events import (
    enrich_counts, enrich_events, running_count,
)
from tidemark.operators.records import of_topic, with_payload
from tidemark.schemas import ACTIONS_TOPIC, RECORD_KEY, USER_PROFILE
from tidemark.streaming.arrivals import first_arrivals
from tidemark.streaming.run import (
    append_writer, batch_writer, committed_attempts, latest_snapshot, run, snapshot_writer,
    stored_snapshots, write_attempt,
)

COUNTS = StructType([StructField("id", LongType()), StructField("count", LongType(), False)])
ENRICHED_COUNTS = StructType([USER_PROFILE["user_name"], USER_PROFILE["user_age"],
                              StructField("count", LongType())])
COUNTS_WITH_ID = StructType([USER_PROFILE["id"], USER_PROFILE["user_name"],
                             USER_PROFILE["user_age"], StructField("count", LongType())])
HOURLY_COUNTS = StructType([StructField("id", LongType()),
                            StructField("window_start", TimestampType()),
                            StructField("window_end", TimestampType()),
                            StructField("events", LongType())])
FEED = StructType([USER_PROFILE["user_name"], USER_PROFILE["user_age"],
                   StructField("action", StringType()), StructField("timestamp", StringType())])


def action_stream(envelope: DataFrame, *columns: str, topic: str = ACTIONS_TOPIC,
                  keep=None, dedupe: bool = True) -> DataFrame:
    """Distinct records of the actions topic: their key, then ``columns``.

    ``columns`` are drawn from ``timestamp`` and the parsed ``id`` and
    ``action`` (all three unless named; naming them keeps the others out of
    the shuffle). Works on tables and streams. On a stream the offsets seen so
    far are kept in state, so a copy arriving in a later batch is still
    dropped. A checkpointed Kafka subscription already delivers each offset
    once; ``dedupe=False`` skips that state for such sources. ``keep``
    filters the rows after de-duplication (filtering earlier would make
    Catalyst evaluate the parse twice).
    """
    rows = with_payload(of_topic(envelope, topic)).select(
        *RECORD_KEY, *(columns or ("timestamp", "id", "action")))
    if dedupe:
        rows = first_arrivals(rows)
    return rows if keep is None else rows.where(keep)


def run_running_counts(envelope: DataFrame, target: str, checkpoint: str,
                       run_seconds: float | None = None,
        progress: list | None = None) -> DataFrame:
    """Cumulative messages per parsed id (null ids as one group)."""
    counts = running_count(action_stream(envelope, "id").select("id"))
    run(snapshot_writer(counts, target, checkpoint), run_seconds, progress)
    return latest_snapshot(envelope.sparkSession, target, COUNTS)


def run_limited_counts(envelope: DataFrame, target: str, checkpoint: str, keep: int = 3,
                       run_seconds: float | None = None, progress: list | None = None) -> DataFrame:
    """The newest ``keep`` snapshots of the running counts: ``snapshot, id, count``."""
    counts = running_count(action_stream(envelope, "id").select("id"))
    run(snapshot_writer(counts, target, checkpoint, keep=keep), run_seconds, progress)
    return stored_snapshots(envelope.sparkSession, target, COUNTS, keep)


def run_user_action_counts(envelope: DataFrame, users: DataFrame, target: str,
                           checkpoint: str, run_seconds: float | None = None,
                           keep_id: bool = False, progress: list | None = None,
                           state_partitions: int | None = None,
                           dedupe: bool = True) -> DataFrame:
    """Running counts per id left-joined to the lookup, emitted whole per batch.

    Counting happens before the join, so distinct unknown ids stay separate
    ``(null, null, count)`` rows and the hot id is one state row. With
    ``dedupe=False`` (exactly-once sources such as Kafka) the only state is
    one count per id.
    """
    counts = running_count(action_stream(envelope, "id", dedupe=dedupe).select("id"))
    result = enrich_counts(counts, users, keep_key=keep_id)
    run(snapshot_writer(result, target, checkpoint), run_seconds, progress, state_partitions)
    return latest_snapshot(envelope.sparkSession, target,
                           COUNTS_WITH_ID if keep_id else ENRICHED_COUNTS)


def run_enriched_feed(envelope: DataFrame, users: DataFrame, target: str,
                      checkpoint: str, run_seconds: float | None = None,
        progress: list | None = None) -> DataFrame:
    """Append every action record, enriched with name and age, to a feed table."""
    events = action_stream(envelope)
    feed = enrich_events(events, users)
    run(append_writer(feed, target, checkpoint), run_seconds, progress)
    return envelope.sparkSession.read.schema(FEED).parquet(target)


def run_refreshing_enrichment(envelope: DataFrame, users_path: str, target: str,
                              checkpoint: str, run_seconds: float | None = None,
        progress: list | None = None) -> DataFrame:
    """Running counts joined, at every batch, to the lookup as it is *now*.

    A stream-static join binds the lookup once; here each micro-batch
    re-reads ``users_path``, so renamed users and new profiles show up in
    the next snapshot without restarting the job.
    """
    spark = envelope.sparkSession
    counts = running_count(action_stream(envelope, "id").select("id"))

    def write_enriched(batch: DataFrame, batch_id: int) -> None:
        users = spark.read.schema(USER_PROFILE).parquet(users_path)
        write_attempt(enrich_counts(batch, users, keep_key=True), target, "snapshot", batch_id)

    run(batch_writer(counts, write_enriched, checkpoint, output_mode="complete"), run_seconds, progress)
    return latest_snapshot(spark, target, COUNTS_WITH_ID)


def run_hourly_user_counts(envelope: DataFrame, target: str, checkpoint: str,
                           run_seconds: float | None = None,
        progress: list | None = None) -> DataFrame:
    """Messages per known id and UTC hour, as a streaming aggregate.

    No watermark: every record counts however late it arrives, so the
    state keeps one row per (id, hour) ever seen.
    """
    rows = action_stream(envelope, "id", "timestamp", keep=F.col("id").isNotNull())
    counts = (rows.groupBy("id", F.window("timestamp", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select("id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "events"))
    run(snapshot_writer(counts, target, checkpoint), run_seconds, progress)
    return latest_snapshot(envelope.sparkSession, target, HOURLY_COUNTS)


BATCH_COUNTS = StructType([StructField("batch_id", LongType()),
                           StructField("messages", LongType()),
                           StructField("users", LongType()),
                           StructField("first_timestamp", TimestampType()),
                           StructField("last_timestamp", TimestampType())])


def run_batch_message_counts(envelope: DataFrame, target: str, checkpoint: str,
                             run_seconds: float | None = None,
                             progress: list | None = None) -> DataFrame:
    """Messages, distinct known ids and time range of each micro-batch.

    The per-batch view of the consumer's input (the running counts are the
    cumulative one). Each batch appends one row, written as its own attempt
    folder so a replayed batch never adds a second row.
    """
    spark = envelope.sparkSession
    rows = action_stream(envelope, "id", "timestamp").select("id", "timestamp")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        summary = batch.agg(F.count(F.lit(1)).alias("messages"),
                            F.count_distinct("id").alias("users"),
                            F.min("timestamp").alias("first_timestamp"),
                            F.max("timestamp").alias("last_timestamp"))
        write_attempt(summary.select(F.lit(batch_id).cast("long").alias("batch_id"), "*"),
                      target, "batch", batch_id)

    run(batch_writer(rows, count_batch, checkpoint, output_mode="append"), run_seconds, progress)
    return _one_attempt_per_batch(spark, target)


def _one_attempt_per_batch(spark, target: str) -> DataFrame:
    """All batches' rows, reading one committed attempt of each batch."""
    paths = list(committed_attempts(spark, target, "batch").values())
    if not paths:
        return spark.createDataFrame([], BATCH_COUNTS)
    return spark.read.schema(BATCH_COUNTS).parquet(*paths)
