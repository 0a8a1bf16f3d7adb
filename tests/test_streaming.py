"""Streaming jobs: two batches with a restart, copies across batches, replays,
lookups that change, watermarks. Inputs are small made-up deliveries."""

from __future__ import annotations

import datetime as dt
import time
import os

from pyspark.sql import functions as F

from streaming_inputs import T0, action, deliver, envelope_rows, users
from tidemark.sources.topics import stream_topic_folder
from tidemark.streaming import actions as streams
from tidemark.streaming.run import STATE_DEFAULTS

USERS = [(1, "Ada", 31), (2, "Bo", 45), (3, "Cy", 27)]
BATCH_A = envelope_rows([action(1), action(1), action(2), action(0)], first_offset=0)
BATCH_B = envelope_rows([action(1), action(9), action(9), action(9), "not json", None],
                        first_offset=4, start=T0 + dt.timedelta(minutes=1))


def _stream(spark, folder):
    return stream_topic_folder(spark, folder, file_glob="*.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_resume_between_batches(spark, scratch):
    stage, lookup = f"{scratch}/stage", users(spark, USERS)
    args = dict(target=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    deliver(spark, BATCH_A, stage, "a")
    first = _rows(streams.run_user_action_counts(_stream(spark, stage), lookup, **args))
    assert first == _rows(spark.createDataFrame(
        [(None, None, 1), ("Ada", 31, 2), ("Bo", 45, 1)], "n string, a int, c long"))
    # A copy of an already counted record arrives with the second batch.
    deliver(spark, BATCH_B + BATCH_A[:1], stage, "b")
    progress = []
    second = _rows(streams.run_user_action_counts(_stream(spark, stage), lookup,
                                                  progress=progress, **args))
    assert sum(p["numInputRows"] for p in progress) == 7
    assert second == _rows(spark.createDataFrame(
        [(None, None, 1), ("Ada", 31, 3), ("Bo", 45, 1), (None, None, 3), (None, None, 2)],
        "n string, a int, c long"))
    # A restart with nothing new reads nothing and keeps the result.
    progress = []
    third = _rows(streams.run_user_action_counts(_stream(spark, stage), lookup,
                                                 progress=progress, **args))
    assert sum(p["numInputRows"] for p in progress) == 0
    assert third == second


def test_repeated_lookup_key_multiplies_rows(spark, scratch):
    stage = f"{scratch}/stage"
    deliver(spark, BATCH_A + BATCH_B, stage, "ab")
    lookup = users(spark, USERS + [(1, "Ada2", 32)])
    counts = streams.run_user_action_counts(_stream(spark, stage), lookup,
                                            target=f"{scratch}/c", checkpoint=f"{scratch}/ck1")
    feed = streams.run_enriched_feed(_stream(spark, stage), lookup,
                                     target=f"{scratch}/f", checkpoint=f"{scratch}/ck2")
    assert counts.count() == 6
    assert feed.count() == 13


def test_feed_appends_only_new_records(spark, scratch):
    stage, lookup = f"{scratch}/stage", users(spark, USERS)
    args = dict(target=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    deliver(spark, BATCH_A, stage, "a")
    assert streams.run_enriched_feed(_stream(spark, stage), lookup, **args).count() == 4
    deliver(spark, BATCH_B, stage, "b")
    feed = streams.run_enriched_feed(_stream(spark, stage), lookup, **args)
    assert feed.count() == 10
    assert feed.where(F.col("user_name").isNull()).count() == 6
    assert feed.where(F.col("user_name") == "Cy").count() == 0
    texts = {r.timestamp for r in feed.collect()}
    assert "2026-05-04 00:00:00" in texts and "2026-05-04 00:01:05" in texts


def test_lookup_is_reread_each_batch(spark, scratch):
    stage, lookup_dir = f"{scratch}/stage", f"{scratch}/users"
    args = dict(target=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    users(spark, USERS).write.mode("overwrite").parquet(lookup_dir)
    deliver(spark, BATCH_A, stage, "a")
    streams.run_refreshing_enrichment(_stream(spark, stage), lookup_dir, **args)
    users(spark, [(1, "Ada Renamed", 31), (2, "Bo", 45), (9, "Nine", 20)]) \
        .write.mode("overwrite").parquet(lookup_dir)
    deliver(spark, BATCH_B, stage, "b")
    rows = {r.id: (r.user_name, r["count"]) for r in
            streams.run_refreshing_enrichment(_stream(spark, stage), lookup_dir,
                                              **args).collect()}
    assert rows[1] == ("Ada Renamed", 3) and rows[9] == ("Nine", 3)


def test_batch_counts_one_row_per_batch(spark, scratch):
    stage = f"{scratch}/stage"
    args = dict(target=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    deliver(spark, BATCH_A, stage, "a")
    streams.run_batch_message_counts(_stream(spark, stage), **args)
    deliver(spark, BATCH_B + BATCH_A[:1], stage, "b")
    rows = sorted(streams.run_batch_message_counts(_stream(spark, stage), **args).collect())
    assert [(r.batch_id, r.messages, r.users) for r in rows] == [(0, 4, 3), (1, 6, 2)]


def test_state_partitions_apply_to_first_start_only(spark, scratch):
    stage, lookup = f"{scratch}/stage", users(spark, USERS)
    args = dict(target=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    deliver(spark, BATCH_A, stage, "a")
    streams.run_user_action_counts(_stream(spark, stage), lookup, state_partitions=3, **args)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    stores = [p for p in os.listdir(f"{scratch}/ck/state/0") if p.isdigit()]
    assert sorted(stores) == ["0", "1", "2"]
    deliver(spark, BATCH_B, stage, "b")
    result = streams.run_user_action_counts(_stream(spark, stage), lookup, **args)
    assert sum(r["count"] for r in result.collect()) == 10


def test_state_settings_filled_only_where_unset(spark, scratch):
    stage, lookup = f"{scratch}/stage", users(spark, USERS)
    saved = {key: spark.conf.get(key, None) for key in STATE_DEFAULTS}
    try:
        for key in STATE_DEFAULTS:
            spark.conf.unset(key)
        deliver(spark, BATCH_A, stage, "a")
        result = streams.run_user_action_counts(_stream(spark, stage), lookup,
                                                target=f"{scratch}/out",
                                                checkpoint=f"{scratch}/ck")
        assert sum(r["count"] for r in result.collect()) == 4
        # The session is left as it was; the query kept its state in RocksDB.
        assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)
        files = [name for root, _, names in os.walk(f"{scratch}/ck/state") for name in names]
        assert any(name.endswith(".changelog") for name in files)
        assert not any(name.endswith(".delta") for name in files)
    finally:
        for key, value in saved.items():
            if value is not None:
                spark.conf.set(key, value)
