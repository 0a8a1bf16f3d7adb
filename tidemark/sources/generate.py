"""Seeded synthetic action events shaped like the producer's messages.

Each value is a hash of the seed, a purpose tag and the row number, so the
same parameters give the same rows however Spark partitions or retries the
job, and no random state lives in any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of an action code: upper-case letters, then digits.
ACTION_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def _uniform_below(k: int, *parts) -> F.Column:
    """An integer in [0, k), uniform up to 2^-53 bias, from a hash of ``parts``."""
    h = F.xxhash64(*parts)
    unit = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))
    return F.floor(unit * F.lit(k)).cast("int")


def generate_action_events(spark: SparkSession, rows: int, ids: int = 5, length: int = 20,
                           seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``rows`` events ``(seq, id, action)``: id uniform in [0, ids), action of
    ``length`` characters drawn uniformly from A-Z and 0-9."""
    seq = spark.range(0, rows, numPartitions=partitions).withColumnRenamed("id", "seq")
    return action_events_for(seq, ids, length, seed)


def stream_action_events(spark: SparkSession, rows_per_batch: int, ids: int = 5,
                         length: int = 20, seed: int = 42) -> DataFrame:
    """An endless stream of the same events, ``rows_per_batch`` per micro-batch.

    Built on Spark's ``rate-micro-batch`` source, whose ``value`` counts up
    from 0, so row ``seq`` of the stream equals row ``seq`` of
    :func:`generate_action_events` with the same parameters.
    """
    seq = (spark.readStream.format("rate-micro-batch")
           .option("rowsPerBatch", str(rows_per_batch)).load()
           .select(F.col("value").alias("seq")))
    return action_events_for(seq, ids, length, seed)


def action_events_for(seq: DataFrame, ids: int, length: int, seed: int) -> DataFrame:
    """Events for a table or stream of ``seq`` numbers."""
    alphabet = F.lit(ACTION_ALPHABET)
    positions = F.sequence(F.lit(0), F.lit(length - 1))
    chars = F.transform(positions, lambda i: F.substring(
        alphabet, _uniform_below(len(ACTION_ALPHABET), F.lit(seed), F.lit("action"), i,
                                 F.col("seq")) + 1, 1))
    return seq.select(
        "seq",
        _uniform_below(ids, F.lit(seed), F.lit("id"), F.col("seq")).alias("id"),
        F.array_join(chars, "").alias("action"))
