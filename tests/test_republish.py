"""Publications arrive once, and messages placed anew keep their order. Rows are made up unless read from the test tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payload_rules import parse_body
from tidemark import jobs
from tidemark.schemas import ACTIONS_TOPIC
from tidemark.sources.topics import keyed_by_user, publish_to_folder, read_topic_folder
from tidemark.streaming.publications import run_subscription


def _messages(spark, first: int, last: int):
    return spark.range(first, last).select(F.col("id").cast("string").cast("binary").alias("value"))


def test_retried_publication_arrives_once(spark, scratch):
    """Also when the retry deals its messages out anew, before or after the stream has seen the first try."""
    folder = f"{scratch}/topic"
    args = dict(folder=folder, target=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    assert run_subscription(spark, **args).count() == 0
    publish_to_folder(_messages(spark, 0, 100).repartition(5), folder, "out", 1)
    publish_to_folder(_messages(spark, 0, 100).repartition(3), folder, "out", 1)
    assert run_subscription(spark, **args).count() == 100
    publish_to_folder(_messages(spark, 0, 100).repartition(7), folder, "out", 1)
    for number in (2, 3, 4):
        publish_to_folder(_messages(spark, 100 * number, 100 * number + 10), folder, "out", number)
    unfinished = f"{folder}/publish_id=9/attempt={'0' * 32}"
    spark.read.parquet(publish_to_folder(_messages(spark, 0, 5), f"{scratch}/elsewhere", "out", 9)).write.parquet(unfinished)
    progress: list[dict] = []
    found = run_subscription(spark, max_publications=1, progress=progress, **args)
    values = sorted(int(r.value) for r in found.collect())
    assert values == [*range(100), *range(200, 210), *range(300, 310), *range(400, 410)]
    assert len(progress) >= 4
    assert read_topic_folder(spark, folder).count() == 130


def _records(root: str, spark) -> dict[tuple, tuple]:
    rows = spark.read.parquet(os.path.join(root, "topic_records.parquet")).where(F.col("topic") == ACTIONS_TOPIC)
    return {(r.partition, r.offset): (r.value and bytes(r.value), r.timestamp) for r in rows.collect()}


@pytest.mark.parametrize("target_rows", [None, 700])
def test_each_users_messages_in_order(spark, sf001, target_rows):
    """Also when every partition is cut into slices."""
    if target_rows:
        table = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
        found = keyed_by_user(table, "out", target_rows=target_rows).withColumn("key", F.col("key").cast("string"))
    else:
        found = jobs.rekey_topic_by_user(spark, sf001)
    rows = found.collect()
    sent = _records(sf001, spark)
    assert {(r.source_partition, r.source_offset): (r.value and bytes(r.value), r.timestamp) for r in rows} == sent
    assert len(rows) == len(sent)
    partitions, users = defaultdict(list), defaultdict(list)
    for row in rows:
        ident, _ = parse_body(row.value)
        assert row.key == (None if ident is None else str(ident))
        partitions[row.partition].append(row.offset)
        if row.key is not None:
            users[row.key].append((row.timestamp, row.source_partition, row.source_offset, row.partition, row.offset))
    assert set(partitions) <= set(range(12))
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in partitions.values())
    for messages in users.values():
        messages.sort()
        assert len({m[3] for m in messages}) == 1
        assert [m[4] for m in messages] == sorted(m[4] for m in messages)
