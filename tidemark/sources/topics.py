"""Topics as streams, and publishing to them.

A topic has two transports with one envelope schema:

* **Kafka** -- Spark's Kafka source and sink (needs the
  ``spark-sql-kafka`` package on the cluster);
* **Parquet folder** -- envelope rows stored as Parquet files. Replaying a
  dump of a topic, or a topic written by :func:`publish_to_folder`, through
  the file source behaves like a subscription: each new file is new input,
  and the checkpoint records which files were read.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidemark.functions.text import utf8_text
from tidemark.operators.ordered import DEFAULT_TARGET_ROWS, with_row_number
from tidemark.operators.records import action_events
from tidemark.schemas import ENVELOPE, RECORD_KEY
from tidemark.streaming.run import finished_attempts, mark_finished

#: Records of a backlog that one task reads at a time.
FILE_RECORDS = 100_000


def kafka_source_options(servers: str, topic: str, fail_on_data_loss: bool = False,
                         starting_offsets: str | None = None,
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a one-topic Kafka subscription.

    Missing offsets (retention, compaction) do not fail the query unless
    ``fail_on_data_loss``. Without ``starting_offsets`` a first run starts at
    the latest offsets; later runs follow the checkpoint.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic,
               "failOnDataLoss": str(bool(fail_on_data_loss)).lower()}
    if starting_offsets:
        options["startingOffsets"] = starting_offsets
    return {**options, **(extra or {})}


def stream_kafka_topic(spark: SparkSession, servers: str, topic: str,
                       fail_on_data_loss: bool = False, starting_offsets: str | None = None,
                       extra: dict[str, str] | None = None) -> DataFrame:
    """Envelope stream of one Kafka topic."""
    options = kafka_source_options(servers, topic, fail_on_data_loss, starting_offsets, extra)
    return spark.readStream.format("kafka").options(**options).load()


def stream_topic_folder(spark: SparkSession, folder: str, topic: str | None = None,
                        file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope stream of a Parquet topic folder, optionally one topic only.

    ``file_glob`` restricts the files read (for a folder holding other
    tables too); ``max_files_per_trigger`` bounds each micro-batch. Every
    file counts: a folder that publishers write to is subscribed to with
    ``streaming.publications.run_subscription``.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    if topic is not None:
        stream = stream.where(F.col("topic") == F.lit(topic))
    return stream


def bounded_topic_stream(records: DataFrame, folder: str, limit: int, topic: str | None = None) -> DataFrame:
    """Stream of a waiting backlog in micro-batches of at most ``limit`` records.

    The file source takes whole files, so the backlog is first written to the
    new folder ``folder``: a micro-batch is one file, or several of about
    ``FILE_RECORDS`` that as many tasks read. (A Kafka subscription needs no copy: it has
    the option ``maxOffsetsPerTrigger``.)
    """
    together = max(1, limit // FILE_RECORDS)
    most = limit // together
    if together == 1:
        dealt = records.repartition(records.count() // most + 2)  # evenly, with some room in each file
    else:  # hashing needs no sort; the room in each file is four standard deviations of its size
        dealt = records.repartition(math.ceil(records.count() / most * (1 + 4 / most ** 0.5)) + 1, F.xxhash64(*RECORD_KEY))
    dealt.write.option("maxRecordsPerFile", most).parquet(folder)
    return stream_topic_folder(records.sparkSession, folder, topic, max_files_per_trigger=together)


def kafka_sink_options(servers: str, topic: str, retries: int = 5,
                       extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of an idempotent Kafka write with up to ``retries`` resends."""
    return {"kafka.bootstrap.servers": servers, "topic": topic,
            "kafka.retries": str(retries), "kafka.enable.idempotence": "true",
            "kafka.acks": "all", **(extra or {})}


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, retries: int = 5) -> None:
    """Write a ``value`` (and optional ``key``) table to a Kafka topic."""
    messages.write.format("kafka").options(**kafka_sink_options(servers, topic, retries)).save()


# Offsets of a folder topic: publication number in the high bits, the
# message's index within its Spark partition in the low 33 bits.
_INDEX_BITS = 33


def publish_stream_to_kafka(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                            retries: int = 5):
    """Writer that publishes a streaming ``value`` table to Kafka, checkpointed."""
    return (messages.writeStream.format("kafka")
            .options(**kafka_sink_options(servers, topic, retries))
            .option("checkpointLocation", checkpoint))


def publication_path(folder: str, number: int, attempt: str) -> str:
    return f"{folder.rstrip('/')}/publish_id={number}/attempt={attempt}"


def publish_records(records: DataFrame, folder: str, publish_id: int) -> str:
    """Write ``records`` as they are as one publication, and mark it when all files are in place.

    Every try writes its own ``publish_id=<id>/attempt=<uuid>`` folder and
    nothing is overwritten. Readers take one finished attempt per publication,
    so a retried publication does not add copies and a failed try leaves
    nothing visible. Returns the folder written.
    """
    attempt = uuid.uuid4().hex
    target = publication_path(folder, publish_id, attempt)
    records.write.mode("errorifexists").parquet(target)
    mark_finished(records.sparkSession, folder.rstrip("/"), "publish_id", publish_id, attempt)
    return target


def read_publications(spark: SparkSession, folder: str, schema: StructType = ENVELOPE, paths: list[str] | None = None) -> DataFrame:
    """The records of all finished publications in a topic folder, or of those at ``paths``."""
    if paths is None:
        marks = finished_attempts(spark, folder.rstrip("/"), "publish_id").collect()
        paths = [publication_path(folder, m.number, m.attempt) for m in marks]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def publish_to_folder(messages: DataFrame, folder: str, topic: str, publish_id: int) -> str:
    """Append ``value`` rows to a Parquet topic folder, exactly once per ``publish_id``.

    Each message gets a record key like a bus would give it: the Spark
    partition that wrote it and an offset unique within that partition across
    publications (distinct ``publish_id`` values below 2^30). Returns the
    folder written.
    """
    if not 0 <= publish_id < 2 ** 30:
        raise ValueError("publish_id must be an integer in [0, 2^30)")
    key = F.col("key") if "key" in messages.columns else F.lit(None).cast("binary")
    row = F.monotonically_increasing_id()
    index = F.col("_row").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    offset = F.lit(publish_id << _INDEX_BITS).cast("long") + index
    envelope = messages.withColumn("_row", row).select(
        key.alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
        offset.alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    return publish_records(envelope, folder, publish_id)


KEYED = StructType([*ENVELOPE.fields, StructField("source_partition", IntegerType()), StructField("source_offset", LongType())])


def keyed_by_user(records: DataFrame, topic: str, partitions: int = 12, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Distinct action records placed anew, so that each user's messages lie in one partition in time order.

    The key is the parsed id in decimal. Offsets run from 0 without gaps and
    are given out in parallel: a partition is cut into slices by time, and each slice
    starts where those before it end. Messages without an id are spread over all partitions.
    """
    rows = action_events(records, "timestamp", "value", "id").withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
    spread = F.when(F.col("id").isNull(), F.xxhash64("source_partition", "source_offset")).otherwise(F.xxhash64("id"))
    placed = rows.withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int"))
    numbered = with_row_number(placed, ["partition"], ["timestamp", "source_partition", "source_offset"],
                               F.unix_micros("timestamp"), "_n", target_rows)
    return numbered.select(F.col("id").cast("string").cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), "partition",
                           (F.col("_n") - 1).alias("offset"), "timestamp", F.lit(0).alias("timestampType"),
                           "source_partition", "source_offset")


def read_topic_folder(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Messages of a Parquet topic folder as ``topic``, ``value`` text.

    One finished attempt is read per publication.
    """
    rows = read_publications(spark, folder)
    if topic is not None:
        rows = rows.where(F.col("topic") == F.lit(topic))
    return rows.select("topic", utf8_text(F.col("value")).alias("value"))
