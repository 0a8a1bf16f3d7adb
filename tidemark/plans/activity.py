"""User activity over the member-actions topic.

Every report reads distinct records (copies count once) with bodies parsed
by the payload rules. Per-user orderings use the sliced scans in
``operators.ordered`` so that a user sending a third of all messages does
not land in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.aggregates import seconds_between, utc_day, with_totals
from tidemark.operators.joins import small_side
from tidemark.operators.ordered import with_previous, with_row_number, with_sessions
from tidemark.operators.records import action_events

USER_ORDER = ["timestamp", "partition", "offset"]


def _micros():
    return F.unix_micros(F.col("timestamp"))


def known_id_events(records: DataFrame, *columns: str) -> DataFrame:
    """Distinct action records with a non-null parsed id."""
    return action_events(records, *columns, keep=F.col("id").isNotNull())


def events_per_id(records: DataFrame, with_null: bool = False) -> DataFrame:
    rows = action_events(records, "id", keep=None if with_null else F.col("id").isNotNull())
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("events"))


def top_active_users(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` ids with most messages, ties to the smaller id.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k with a small
    merge; only ``k`` rows are ranked at the end.
    """
    top = events_per_id(records).orderBy(F.col("events").desc(), F.col("id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "events")


def hot_key_report(records: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Id groups (null included) holding at least ``threshold`` of all records."""
    per_id = events_per_id(records, with_null=True)
    total = per_id.agg(F.sum("events").alias("_total"))
    share = F.col("events") / F.col("_total")
    # Compared in exact integers, so a group at exactly the threshold is kept.
    part = Fraction(str(threshold))
    at_least = F.col("events") * part.denominator >= F.col("_total") * part.numerator
    return (with_totals(per_id, total)
            .where(at_least)
            .select("id", "events", share.alias("share")))


def _active_days(records: DataFrame) -> DataFrame:
    """Distinct (id, day) pairs of known ids."""
    return (known_id_events(records, "timestamp", "id")
            .select("id", utc_day(F.col("timestamp")).alias("day")).distinct())


def daily_active_users(records: DataFrame) -> DataFrame:
    """Messages and distinct known ids per UTC day."""
    rows = action_events(records, "timestamp", "id")
    per_day_id = rows.groupBy(utc_day(F.col("timestamp")).alias("day"), "id").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_day_id.groupBy("day").agg(F.sum("_n").alias("events"),
                                         F.count("id").alias("users"))


def new_vs_returning_users(records: DataFrame) -> DataFrame:
    """Per day: ids seen for the first time and ids seen on an earlier day."""
    days = _active_days(records)
    first = F.min("day").over(Window.partitionBy("id"))
    marked = days.withColumn("_first", first)
    return marked.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("_first")).alias("new_users"),
        F.count_if(F.col("day") > F.col("_first")).alias("returning_users"))


def retention_cohorts(records: DataFrame, days: int = 7) -> DataFrame:
    """Ids grouped by first day; how many are active ``k`` days later, k < days."""
    active = _active_days(records).withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("id")))
    sizes = active.where(F.col("day") == F.col("cohort_day")).groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    k = F.datediff(F.col("day"), F.col("cohort_day"))
    counts = (active.where(k < days).groupBy("cohort_day", k.cast("int").alias("k"))
              .agg(F.count(F.lit(1)).alias("active")))
    grid = sizes.select("cohort_day", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"))
    return grid.join(counts, on=["cohort_day", "k"], how="left").select(
        "cohort_day", "k", "cohort_size", F.coalesce("active", F.lit(0)).alias("active"))


def user_activity_summary(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per known id: messages, first/last seen, distinct actions, profile present."""
    rows = known_id_events(records, "timestamp", "id", "action")
    per_action = rows.groupBy("id", "action").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_lo"),
        F.max("timestamp").alias("_hi"))
    per_id = per_action.groupBy("id").agg(
        F.sum("_n").alias("events"), F.min("_lo").alias("first_seen"),
        F.max("_hi").alias("last_seen"), F.count("action").alias("distinct_actions"))
    known = profiles.select("id").distinct().withColumn("_p", F.lit(True))
    return per_id.join(small_side(known), on="id", how="left").select(
        "id", "events", "first_seen", "last_seen", "distinct_actions",
        F.coalesce("_p", F.lit(False)).alias("has_profile"))


def events_by_age_band(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Messages and ids per ten-year age band of the joined lookup rows.

    Messages are counted per id first; the join then touches one row per
    id, so the hot id adds nothing to the join's work.
    """
    per_id = events_per_id(records)
    joined = per_id.join(small_side(profiles.select("id", "user_age")), on="id", how="left")
    age = F.col("user_age")
    band = F.when((age >= 0) & (age <= 120), (F.floor(age / 10) * 10).cast("int"))
    # Two steps, so no band's distinct ids are gathered in one task.
    per_band_id = joined.groupBy(band.alias("age_band"), "id").agg(
        F.sum("events").alias("_events"))
    return per_band_id.groupBy("age_band").agg(
        F.sum("_events").alias("events"), F.count(F.lit(1)).alias("users"))


def user_event_sequence(records: DataFrame) -> DataFrame:
    """Each known-id record numbered within its id by time, partition, offset."""
    rows = known_id_events(records, "timestamp", "id")
    numbered = with_row_number(rows, ["id"], USER_ORDER, position=_micros(), name="n")
    return numbered.select("partition", "offset", "id", "n")


def inter_event_gap_stats(records: DataFrame) -> DataFrame:
    """Per id with two or more messages: gaps, mean and largest gap in seconds.

    The mean of consecutive gaps telescopes to (last - first) / gaps; only
    the largest gap needs the ordered scan.
    """
    rows = known_id_events(records, "timestamp", "id")
    paired = with_previous(rows, ["id"], USER_ORDER, ["timestamp"], position=_micros())
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    stats = paired.groupBy("id").agg(
        (F.count(F.lit(1)) - 1).alias("gaps"),
        seconds_between(F.max("timestamp"), F.min("timestamp")).alias("_span"),
        F.max(gap).alias("max_gap_seconds"))
    return (stats.where(F.col("gaps") >= 1)
            .select("id", "gaps", (F.col("_span") / F.col("gaps")).alias("mean_gap_seconds"),
                    "max_gap_seconds"))


def user_sessions(records: DataFrame, gap_seconds: float = 1800.0) -> DataFrame:
    """Per id, runs of messages with no silence longer than ``gap_seconds``."""
    rows = known_id_events(records, "timestamp", "id")
    numbered = with_sessions(rows, ["id"], USER_ORDER, "timestamp", gap_seconds)
    return numbered.groupBy("id", "session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events")).drop("session")


def action_code_reuse(records: DataFrame) -> DataFrame:
    """Action codes held by two or more records, with distinct ids and timestamps."""
    rows = action_events(records, "timestamp", "id", "action", keep=F.col("action").isNotNull())
    per_pair = rows.groupBy("action", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_lo"),
        F.max("timestamp").alias("_hi"))
    per_action = per_pair.groupBy("action").agg(
        F.sum("_n").alias("records"), F.count("id").alias("ids"),
        (F.min("_lo") == F.max("_hi")).alias("same_timestamp"))
    return per_action.where(F.col("records") >= 2)
