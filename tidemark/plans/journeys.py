"""Visits of the journeys topic, whose actions begin with a family such as ``CART-``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_TARGET_ROWS, with_previous, with_sessions
from tidemark.operators.records import action_events
from tidemark.session import shared_dir

JOURNEYS_TOPIC = "member-journeys"
ORDER = ["timestamp", "partition", "offset"]


def family(action: Column) -> Column:
    """Letters A to Z before the first hyphen; null when anything else, or nothing, stands there."""
    return F.nullif(F.regexp_extract(action, r"\A([A-Z]+)-", 1), F.lit(""))


def journey_sessions(records: DataFrame, gap_seconds: float = 1800.0, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Records with a known id, their family and the number of their session."""
    rows = action_events(records, "timestamp", "id", "action", topic=JOURNEYS_TOPIC, keep=F.col("id").isNotNull())
    steps = rows.select("id", *ORDER, family(F.col("action")).alias("family"))
    return with_sessions(steps, ["id"], ORDER, "timestamp", gap_seconds, target_rows=target_rows)


def session_funnel(records: DataFrame, gap_seconds: float = 1800.0, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per session: its start and the families in the order gone through, repeats in a row once.

    Repeats are dropped before the list is built, by comparing each step with
    the one before it, so only a list's own entries meet in one task.
    """
    shared_dir(records.sparkSession)  # makes sure checkpoint() has its shared folder
    steps = journey_sessions(records, gap_seconds, target_rows).checkpoint()
    starts = steps.groupBy("id", "session").agg(F.min("timestamp").alias("session_start"))
    named = with_previous(steps.where("family is not null"), ["id", "session"], ORDER, ["family"],
                          F.unix_micros("timestamp"), target_rows)
    lists = (named.where("not (family <=> prev_family)").groupBy("id", "session")
             .agg(F.sort_array(F.collect_list(F.struct(*ORDER, "family"))).alias("_steps")))
    return (starts.join(lists, ["id", "session"], "left")
            .select("id", "session_start", F.coalesce(F.col("_steps.family"), F.array().cast("array<string>")).alias("families")))
