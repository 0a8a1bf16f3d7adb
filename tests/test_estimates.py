"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from compare import duck_rows
from tidemark import jobs


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def exact(root, body):
    sql = open(os.path.join(os.path.dirname(jobs.__file__), "plans", "sql", "base.sql")).read()
    return duck_rows(root, sql + "\n" + body)[1]


def test_distinct_users_per_hour(spark, root):
    want = {h: (e, u) for h, e, u in exact(root, """
        SELECT date_trunc('hour', "timestamp"), count(*), count(DISTINCT id)
        FROM actions WHERE id IS NOT NULL GROUP BY 1""")}
    got = {r.hour: (r.events, r.users_estimate)
           for r in jobs.approx_distinct_users_per_hour(spark, root).collect()}
    assert set(got) == set(want)
    errors = [abs(got[h][1] - u) / u for h, (e, u) in want.items()]
    assert all(got[h][0] == e for h, (e, _) in want.items())
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_actions_per_day(spark, root):
    want = {d: (n, a) for d, n, a in exact(root, """
        SELECT CAST("timestamp" AS DATE), count(*), count(DISTINCT action)
        FROM actions WHERE action IS NOT NULL GROUP BY 1""")}
    got = {r.day: (r.records, r.actions_estimate)
           for r in jobs.approx_distinct_actions_per_day(spark, root).collect()}
    assert set(got) == set(want)
    for day, (n, a) in want.items():
        assert got[day][0] == n
        assert abs(got[day][1] - a) <= 0.05 * a


def test_heavy_hitters(spark, root):
    counts = dict(exact(root, "SELECT id, count(*) FROM actions GROUP BY id"))
    total = sum(counts.values())
    got = {r.id: r.events_estimate for r in jobs.approx_heavy_hitters(spark, root).collect()}
    heavy = {i for i, c in counts.items() if c >= 0.02 * total}
    assert heavy <= set(got)
    for ident, estimate in got.items():
        assert counts[ident] >= 0.01 * total
        assert abs(estimate - counts[ident]) <= 0.001 * total


def _rank_ok(values, reported, q):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == reported]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_payload_size_quantiles(spark, root):
    sizes = {}
    for topic, size in exact(root, "SELECT topic, coalesce(octet_length(value), 0) FROM records"):
        sizes.setdefault(topic, []).append(size)
    for r in jobs.approx_payload_size_quantiles(spark, root).collect():
        values = sizes[r.topic]
        assert r.records == len(values) and r.max_bytes == max(values)
        for q, v in ((0.5, r.p50_bytes), (0.9, r.p90_bytes), (0.99, r.p99_bytes)):
            assert _rank_ok(values, v, q)


def test_user_activity_quantiles(spark, root):
    per_id = [c for _, c in exact(root, """
        SELECT id, count(*) FROM actions WHERE id IS NOT NULL GROUP BY id""")]
    (r,) = jobs.approx_user_activity_quantiles(spark, root).collect()
    assert r.users == len(per_id) and r.max_events == max(per_id)
    for q, v in ((0.5, r.p50_events), (0.9, r.p90_events), (0.99, r.p99_events)):
        assert _rank_ok(per_id, v, q)


def test_ack_latency_quantiles(spark, root):
    latencies = {}
    for topic, part, ms in exact(root, """
            SELECT topic, "partition", (epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0
            FROM receipts WHERE acked_at IS NOT NULL"""):
        latencies.setdefault((topic, part), []).append(float(ms))
    rows = jobs.ack_latency_quantiles(spark, root).collect()
    assert {(r.topic, r.partition) for r in rows} == set(latencies)
    for r in rows:
        values = latencies[(r.topic, r.partition)]
        assert r.successes == len(values) and math.isclose(r.max_ms, max(values))
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok([round(x, 3) for x in values], round(v, 3), q)


def test_sampled_hourly_counts(spark, root):
    totals = dict(exact(root, "SELECT topic, count(*) FROM records GROUP BY topic"))
    rows = jobs.sampled_hourly_counts(spark, root).collect()
    again = jobs.sampled_hourly_counts(spark, root).collect()
    assert sorted(rows) == sorted(again)
    estimates = Counter()
    for r in rows:
        estimates[r.topic] += r.estimate
        assert r.estimate == r.sampled / 0.01
    for topic, n in totals.items():
        sigma = math.sqrt(n * (1 - 0.01) / 0.01)
        assert abs(estimates[topic] - n) <= 4 * sigma


def test_streaming_distinct_users_total(spark, root):
    (want_records, want_users), = exact(root, """
        SELECT count(*), count(DISTINCT id) FROM actions WHERE id IS NOT NULL""")
    (r,) = jobs.streaming_distinct_users_total(spark, root).collect()
    assert r.records == want_records
    assert abs(r.users_estimate - want_users) <= 0.03 * want_users
