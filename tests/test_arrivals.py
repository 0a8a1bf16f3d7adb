"""Records that arrive again, late or out of order are let through once. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from streaming_inputs import T0
from tidemark.schemas import ENVELOPE
from tidemark.streaming import arrivals


def _record(offset: int, partition: int = 0) -> tuple:
    """Far-off times and empty cells must come through as they are."""
    time = T0 + dt.timedelta(days=offset % 5 * 90_000, microseconds=offset)
    return None, None if offset % 3 else b"\x00\xff", "member-actions", partition, offset, time, 0


def test_large_ids_keep_all_digits(spark, scratch):
    records = [(None, 2**63 - 1, "t", 0, 1, None), ("a", None, "t", 0, 2, T0)]
    schema = "name string, id long, topic string, partition int, offset long, at timestamp"
    spark.createDataFrame(records, schema).write.parquet(f"{scratch}/in")
    new = arrivals.first_arrivals(spark.readStream.schema(schema).parquet(f"{scratch}/in"))
    new.writeStream.trigger(availableNow=True).format("parquet").option("path", f"{scratch}/out").option(
        "checkpointLocation", f"{scratch}/ck").start().awaitTermination()
    assert sorted(map(tuple, spark.read.schema(schema).parquet(f"{scratch}/out").collect()), key=lambda r: r[4]) == records


def test_table_of_records(spark):
    table = spark.createDataFrame([_record(1), _record(1), _record(2)], ENVELOPE)
    assert arrivals.first_arrivals(table).count() == 2
