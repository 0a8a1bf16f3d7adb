"""Learned jobs serve their purpose: every user is clustered, every hour forecast."""

from __future__ import annotations

import datetime as dt
import os

from tidemark import jobs


def test_behavior_clusters_cover_users(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.user_behavior_clusters(spark, root).collect()
    summary = jobs.user_activity_summary(spark, root)
    assert len(rows) == summary.count() == len({r.id for r in rows})
    assert {r.cluster for r in rows} <= set(range(4))
    # Cluster 0 holds the fastest senders: its median gap is the smallest.
    gaps = {}
    for r in rows:
        if r.mean_gap_seconds is not None:
            gaps.setdefault(r.cluster, []).append(r.mean_gap_seconds)
    medians = {c: sorted(v)[len(v) // 2] for c, v in gaps.items()}
    assert min(medians, key=medians.get) == min(medians)
    # Fast senders repeat: hardly any user of cluster 0 sent one message only.
    first = [r for r in rows if r.cluster == 0]
    assert sum(r.events == 1 for r in first) < 0.1 * len(first)
    assert next(r for r in rows if r.id == 7).cluster == 0  # the busiest account


def test_forecast_covers_next_day(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.hourly_volume_forecast(spark, root).collect()
    day = dt.datetime(2026, 5, 11)
    expected_hours = {day + dt.timedelta(hours=h) for h in range(24)}
    for topic in ("member-actions", "service-heartbeats"):
        hours = {r.hour for r in rows if r.topic == topic}
        assert hours == expected_hours
    assert all(r.forecast >= 0 for r in rows)
    busy = sum(r.forecast for r in rows if r.topic == "member-actions")
    assert busy > 0
