"""The command line: produce to a folder, consume it with a restart, run a report."""

from __future__ import annotations

import os

from tidemark.__main__ import main
from tidemark.schemas import USER_PROFILE


def test_produce_consume_report(spark, scratch, capsys):
    topic, users = f"{scratch}/topic", f"{scratch}/users"
    # A made-up lookup for the generated ids 0-4; id 0 has no row.
    spark.createDataFrame([(1, "u1", 20), (2, "u2", 30), (3, "u3", 40), (4, "u4", 50)],
                          USER_PROFILE).write.parquet(users)
    main(["produce", "--count", "50", "--folder", topic, "--publish-id", "1"])
    consume = ["consume", "--folder", topic, "--users", users,
               "--checkpoint", f"{scratch}/ck", "--target", f"{scratch}/out"]
    main(consume)
    main(["produce", "--count", "30", "--seed", "7", "--folder", topic, "--publish-id", "2"])
    main(consume)
    out = capsys.readouterr().out
    assert "user_name" in out
    from tidemark.streaming.actions import ENRICHED_COUNTS
    from tidemark.streaming.run import latest_snapshot
    total = sum(r["count"] for r in latest_snapshot(spark, f"{scratch}/out",
                                                    ENRICHED_COUNTS).collect())
    assert total == 80
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["report", "topic_delivery_report", "--tables", root, "--out", f"{scratch}/report"])
    assert spark.read.parquet(f"{scratch}/report").count() == 3


def test_console_consumer_runs(spark, scratch):
    topic, users = f"{scratch}/topic", f"{scratch}/users"
    # A made-up one-row lookup.
    spark.createDataFrame([(1, "u1", 20)], USER_PROFILE).write.parquet(users)
    main(["produce", "--count", "20", "--folder", topic, "--publish-id", "3"])
    main(["consume", "--folder", topic, "--users", users, "--checkpoint", f"{scratch}/ck",
          "--console"])
    assert os.path.isdir(f"{scratch}/ck/commits")
