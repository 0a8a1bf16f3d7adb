"""Generator law, publish round trip and Kafka option maps."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions.payload import parse_payload
from tidemark.operators.events import encode_json
from tidemark.sources.generate import ACTION_ALPHABET, generate_action_events
from tidemark.streaming.run import latest_snapshot, write_attempt
from tidemark.sources.topics import (
    kafka_sink_options, kafka_source_options, publish_to_folder, read_topic_folder,
)


def test_generator_law_and_determinism(spark):
    n, k, length = 20_000, 5, 20
    rows = generate_action_events(spark, n, k, length, seed=42, partitions=3).collect()
    again = generate_action_events(spark, n, k, length, seed=42, partitions=7).collect()
    other = generate_action_events(spark, n, k, length, seed=43, partitions=3).collect()
    assert rows == again
    assert rows != other
    assert [r.seq for r in rows] == list(range(n))
    ids = Counter(r.id for r in rows)
    sd = math.sqrt(n * (1 / k) * (1 - 1 / k))
    assert set(ids) == set(range(k)) and all(abs(c - n / k) <= 5 * sd for c in ids.values())
    sd_char = math.sqrt(n * (1 / 36) * (35 / 36))
    for pos in range(length):
        chars = Counter(r.action[pos] for r in rows)
        assert set(chars) <= set(ACTION_ALPHABET)
        assert all(abs(chars[c] - n / 36) <= 5 * sd_char for c in ACTION_ALPHABET)
    assert all(len(r.action) == length for r in rows)


def test_publish_round_trip_exactly_once(spark, scratch):
    # Made-up events, including blanks, lower case and non-ASCII letters.
    events = spark.createDataFrame(
        [(1, "ABC"), (2, "a b\tc"), (-3, "ñandú \"quoted\""), (1, "ABC")],
        "id bigint, action string")
    folder = f"{scratch}/topic"
    publish_to_folder(encode_json(events), folder, "out", publish_id=1)
    publish_to_folder(encode_json(events), folder, "out", publish_id=1)  # a retry
    back = read_topic_folder(spark, folder, "out")
    parsed = back.select(parse_payload(F.col("value").cast("binary")).alias("p")).select("p.*")
    assert Counter(map(tuple, parsed.collect())) == Counter(map(tuple, events.collect()))


def test_publish_actions_law(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    published = jobs.publish_actions(spark, root)
    parsed = published.select(parse_payload(F.col("value").cast("binary")).alias("p")) \
        .select("p.id", "p.action")
    valid = jobs.parsed_action_events(spark, root).where(
        F.col("id").isNotNull() & F.col("action").isNotNull()).select("id", "action")
    assert Counter(map(tuple, parsed.collect())) == Counter(map(tuple, valid.collect()))
    assert {r.topic for r in published.select("topic").distinct().collect()} == \
        {"member-actions-out"}


def test_kafka_options():
    source = kafka_source_options("broker:9092", "member-actions")
    assert source == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "member-actions",
                      "failOnDataLoss": "false"}
    assert kafka_source_options("b:1", "t", starting_offsets="earliest")["startingOffsets"] == \
        "earliest"
    sink = kafka_sink_options("broker:9092", "out", retries=5)
    assert sink["kafka.retries"] == "5" and sink["topic"] == "out"
    assert sink["kafka.enable.idempotence"] == "true"


def test_streamed_events_equal_generated_rows(spark, scratch):
    from tidemark.sources.generate import stream_action_events
    from tidemark.streaming.run import append_writer, run
    stream = stream_action_events(spark, rows_per_batch=500, seed=9)
    run(append_writer(stream, f"{scratch}/out", f"{scratch}/ck"), run_seconds=8)
    got = spark.read.parquet(f"{scratch}/out")
    n = got.count()
    assert n >= 500 and n % 500 == 0
    want = generate_action_events(spark, n, seed=9)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_lookup_from_rows_or_path(spark, scratch):
    from tidemark.sources.tables import lookup_table
    # A made-up two-row lookup.
    rows = [(1, "Ada", 31), (2, None, None)]
    in_memory = lookup_table(spark, rows)
    in_memory.write.parquet(f"{scratch}/users")
    assert sorted(map(tuple, lookup_table(spark, f"{scratch}/users").collect()),
                  key=repr) == sorted(rows, key=repr)


def test_unfinished_attempts_are_not_read(spark, scratch):
    """Files of a write that stopped midway are visible, but belong to no finished attempt."""
    rows = spark.range(100).select(F.col("id").cast("string").cast("binary").alias("value"))
    folder = publish_to_folder(rows, f"{scratch}/topic", "out", 1)
    part = spark.read.parquet(folder).limit(25)
    part.write.parquet(f"{scratch}/topic/publish_id=1/attempt={'0' * 32}")
    assert read_topic_folder(spark, f"{scratch}/topic").count() == 100
    write_attempt(rows, f"{scratch}/out", "snapshot", 3)
    part.select("value").write.parquet(f"{scratch}/out/snapshot={4:020d}/attempt={'0' * 32}")
    assert latest_snapshot(spark, f"{scratch}/out", rows.schema).count() == 100
