"""Declared schemas. Nothing is inferred from data."""

from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

# Envelope rows as Spark's Kafka source delivers them.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Body of a member-actions message.
PAYLOAD = StructType([
    StructField("id", LongType()),
    StructField("action", StringType()),
])

# Body of a service-heartbeats message.
HEARTBEAT = StructType([
    StructField("service", StringType()),
    StructField("status", StringType()),
    StructField("seq", LongType()),
])

USER_PROFILE = StructType([
    StructField("id", LongType()),
    StructField("user_name", StringType()),
    StructField("user_age", IntegerType()),
])

SEND_RECEIPT = StructType([
    StructField("receipt_id", LongType()),
    StructField("producer_id", StringType()),
    StructField("seq", LongType()),
    StructField("attempt", IntegerType()),
    StructField("sent_at", TimestampType()),
    StructField("acked_at", TimestampType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("error", StringType()),
])

PARTITION_OFFSETS = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("log_start_offset", LongType()),
    StructField("log_end_offset", LongType()),
    StructField("captured_at", TimestampType()),
])

ACTIONS_TOPIC = "member-actions"
HEARTBEAT_TOPIC = "service-heartbeats"
RECORD_KEY = ["topic", "partition", "offset"]
