"""Results do not depend on the session time zone: days, hours and timestamp
text are UTC even when the session runs in a zone with a half-hour offset."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from streaming_inputs import action, users
from tidemark.streaming.actions import run_running_counts, run_user_action_counts
from tidemark import jobs
from tidemark.plans.reference import reference_sql

JOBS = ["daily_active_users", "hourly_volume_anomalies", "send_error_summary",
        "sliding_topic_counts", "offsets_for_times", "replay_from_timestamp",
        "decode_envelope", "partition_throughput_per_minute"]


@pytest.fixture()
def kolkata(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("name", JOBS)
def test_job_is_zone_independent(kolkata, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same(getattr(jobs, name)(kolkata, root), root, reference_sql(name))
