"""Batch readers for the bus dump and its side tables, with declared schemas.

Every reader names its schema, so a file with drifted types fails loudly at
read time instead of silently changing results. Parquet scans keep column
pruning and filter pushdown: callers select and filter after reading and
Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """Envelope rows of a topic dump (all topics, copies included)."""
    return spark.read.schema(schemas.ENVELOPE).parquet(path)


def load_user_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The user lookup, typed ``id bigint, user_name string, user_age int``.

    Values are kept exactly as stored: repeated and conflicting rows stay,
    so a join on ``id`` multiplies by the rows an id has.
    """
    return spark.read.schema(schemas.USER_PROFILE).parquet(path)


def lookup_table(spark: SparkSession, source, schema=schemas.USER_PROFILE) -> DataFrame:
    """A typed lookup from in-memory rows (a list of tuples) or a Parquet path.

    Small hand-made lookups are convenient in tests and demos; at scale the
    lookup is read from storage with the same declared schema.
    """
    if isinstance(source, str):
        return spark.read.schema(schema).parquet(source)
    return spark.createDataFrame(list(source), schema)


def read_send_receipts(spark: SparkSession, path: str) -> DataFrame:
    """The producers' delivery log, one row per send attempt."""
    return spark.read.schema(schemas.SEND_RECEIPT).parquet(path)


def read_partition_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Log start/end offsets of every topic partition at capture time."""
    return spark.read.schema(schemas.PARTITION_OFFSETS).parquet(path)


class BusTables:
    """The tables of one data set, read lazily from a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def records(self) -> DataFrame:
        return read_topic_dump(self.spark, self.path("topic_records"))

    @property
    def journeys(self) -> DataFrame:
        return read_topic_dump(self.spark, self.path("journey_records"))

    @property
    def profiles(self) -> DataFrame:
        return load_user_dimension(self.spark, self.path("user_profiles"))

    @property
    def receipts(self) -> DataFrame:
        return read_send_receipts(self.spark, self.path("send_receipts"))

    @property
    def offsets(self) -> DataFrame:
        return read_partition_offsets(self.spark, self.path("partition_offsets"))
