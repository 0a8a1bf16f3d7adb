"""Plan shapes: pushdown, pruning, broadcast lookups, no Python evaluation, and
the exchanges the scale design promises."""

from __future__ import annotations

import os

import pytest

from tidemark import jobs
from tidemark.operators.events import enrich_counts, running_count
from tidemark.sources.tables import BusTables
from tidemark.streaming.actions import action_stream


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables(spark):
    return BusTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_flagship_plan(tables, capsys):
    counts = running_count(action_stream(tables.records).select("id"))
    plan = _plan(enrich_counts(counts, tables.profiles), capsys)
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert "EqualTo(topic,member-actions)" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # De-duplicate by record key, then count by id: two exchanges, each after
    # a partial (map-side) aggregate.
    assert plan.count("+- Exchange (") == 2
    assert "hashpartitioning(topic" in plan and "hashpartitioning(id" in plan


@pytest.mark.parametrize("name", ["hot_key_report", "daily_active_users", "user_event_sequence",
                                  "late_record_report", "user_sessions", "partition_completeness"])
def test_reports_stay_in_the_jvm_and_prune(spark, tables, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, tables.root), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ReadSchema: struct<key:binary,value:binary,topic" not in plan


def test_exactly_once_source_needs_no_record_state(tables, capsys):
    counts = running_count(action_stream(tables.records, dedupe=False).select("id"))
    plan = _plan(enrich_counts(counts, tables.profiles), capsys)
    assert plan.count("+- Exchange (") == 1 and "hashpartitioning(id" in plan
