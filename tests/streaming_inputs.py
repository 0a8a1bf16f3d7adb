"""Small envelope batches for streaming tests; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tidemark.schemas import ENVELOPE, USER_PROFILE

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def envelope_rows(bodies, partition=0, first_offset=0, topic="member-actions", start=T0,
                  step_seconds=1):
    rows = []
    for i, body in enumerate(bodies):
        value = None if body is None else body.encode()
        ts = start + dt.timedelta(seconds=i * step_seconds)
        rows.append((None, value, topic, partition, first_offset + i, ts, 0))
    return rows


def action(ident, code="ABCDEFGHIJKLMNOPQRST"):
    return f'{{"id": {ident}, "action": "{code}"}}'


def deliver(spark, rows, folder, name):
    """Write one delivery of envelope rows as its own Parquet file set."""
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/delivery={name}")


def users(spark, rows):
    return spark.createDataFrame(rows, USER_PROFILE)
