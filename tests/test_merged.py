"""Tables that merge their own small files, and snapshots that expire. Rows are made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from streaming_inputs import action, deliver, envelope_rows
from tidemark.sources import topics
from tidemark.sources.topics import bounded_topic_stream, stream_topic_folder
from tidemark.streaming import merged
from tidemark.streaming.actions import run_limited_counts
from tidemark.streaming.merged import MergedTable

SCHEMA = StructType().add("n", LongType()).add("kind", StringType())


def _numbers(spark, first: int, last: int):
    return spark.range(first, last).select(F.col("id").alias("n"), F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b").alias("kind"))


@pytest.mark.parametrize("partition_by", [[], ["kind"]])
def test_files_stay_few(spark, scratch, partition_by):
    """Files stay within the bound after each merge, and every state of the table is whole."""
    table = MergedTable(spark, f"{scratch}/t", SCHEMA, partition_by, full=100)
    assert table.read().count() == 0
    for batch in range(24):
        table.append(_numbers(spark, 30 * batch, 30 * batch + 30), batch)
        table.append(_numbers(spark, 0, 30), batch)  # a repeated batch adds nothing
        earlier = table.read()
        if batch % 4 == 3:
            table.merge()
            rows = table.read().select("n", "kind", F.col("_metadata.file_path").alias("file"))
            for group in rows.groupBy(*partition_by).agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files")).collect():
                assert group.files <= 1 + group.rows // 100
            assert rows.groupBy("file").count().agg(F.max("count")).first()[0] <= 200
        for state in (earlier, table.read()):  # a reader that began before the merge can finish
            assert sorted(r.n for r in state.collect()) == list(range(30 * batch + 30))
    assert table.read().where("kind is null").count() == 72
    # Of what merges replaced, only the last merge's is still in storage.
    now = table.version()
    stored = {f.split("/parts/")[1].split("/")[0] for f in glob.glob(f"{scratch}/t/parts/**/*.parquet", recursive=True)}
    assert stored == {part.split("/")[0] for part in (*now.full, *now.small, *now.replaced)} and len(now.replaced) <= 5


def test_large_batches_are_written_once(spark, scratch):
    """What fills files when it arrives is never merged again; the rest is."""
    table = MergedTable(spark, f"{scratch}/t", SCHEMA, ["kind"], full=100)
    for batch in range(2):
        table.append(_numbers(spark, 200 * batch, 200 * batch + 200), batch)
    arrived = table.version()
    assert len(arrived.full) == len(arrived.small) == 2
    table.merge()
    assert table.version().full == arrived.full and len(table.version().small) == 1
    assert sorted(r.n for r in table.read().collect()) == list(range(400))


def test_backlog_batches_are_read_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(topics, "FILE_RECORDS", 100)
    deliver(spark, envelope_rows([action(i % 4) for i in range(2000)]), f"{scratch}/dump", "all")
    dump = spark.read.parquet(f"{scratch}/dump").drop("delivery")
    sizes: list[dict] = []
    run_limited_counts(bounded_topic_stream(dump, f"{scratch}/backlog", 500), f"{scratch}/out", f"{scratch}/ck", progress=sizes)
    assert max(p["numInputRows"] for p in sizes) <= 500 and sum(p["numInputRows"] for p in sizes) == 2000
    files = [spark.read.parquet(f).count() for f in glob.glob(f"{scratch}/backlog/*.parquet")]
    assert max(files) <= 100


def test_failed_merge_changes_nothing(spark, scratch, monkeypatch):
    table = MergedTable(spark, f"{scratch}/t", SCHEMA, full=100)
    for batch in range(3):
        table.append(_numbers(spark, 10 * batch, 10 * batch + 10), batch)
    commit = MergedTable._commit
    monkeypatch.setattr(MergedTable, "_commit", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
    with pytest.raises(OSError):
        table.merge()
    monkeypatch.setattr(MergedTable, "_commit", commit)
    again = MergedTable(spark, f"{scratch}/t", SCHEMA, full=100)
    assert again.read().count() == 30
    again.merge()
    assert sorted(r.n for r in again.read().collect()) == list(range(30))


def test_limited_batches_keep_three_snapshots(spark, scratch):
    """A backlog in batches of at most ten, stopped once on the way."""
    records = envelope_rows([action(i % 4) for i in range(95)])
    deliver(spark, records, f"{scratch}/dump", "all")
    dump = spark.read.parquet(f"{scratch}/dump").drop("delivery")
    args = dict(target=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    sizes: list[dict] = []
    run_limited_counts(bounded_topic_stream(dump, f"{scratch}/backlog", 10), progress=sizes, **args)
    deliver(spark, envelope_rows([action(9)] * 5, first_offset=95), f"{scratch}/more", "b")
    spark.read.parquet(f"{scratch}/more").drop("delivery").write.mode("append").parquet(f"{scratch}/backlog")
    found = run_limited_counts(stream_topic_folder(spark, f"{scratch}/backlog", max_files_per_trigger=1), progress=sizes, **args)
    assert max(p["numInputRows"] for p in sizes) <= 10
    totals = {r.snapshot: r.total for r in found.groupBy("snapshot").agg(F.sum("count").alias("total")).collect()}
    newest = max(totals)
    assert sorted(totals) == [newest - 2, newest - 1, newest] and totals[newest] == 100
    assert all(0 <= totals[i + 1] - totals[i] <= 10 for i in (newest - 2, newest - 1))
    stored = [name for name in os.listdir(f"{scratch}/out") if name.startswith("snapshot=")]
    assert len(stored) == 3 == len([x for x in os.listdir(f"{scratch}/out/_finished_snapshot") if not x.startswith(".")])
