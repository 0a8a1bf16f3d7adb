"""Quality of the user lookup and how it matches the ids that events name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.aggregates import with_totals
from tidemark.operators.records import action_events

# White space in names: Java's \s set plus Unicode spaces.
_BLANK = r"(?U)^\s*$"
_PADDED = r"(?U)^\s|\s$"


def _rows_per_id(profiles: DataFrame) -> DataFrame:
    """Per id: number of rows and of distinct rows (nulls equal)."""
    variants = profiles.groupBy("id", "user_name", "user_age").agg(
        F.count(F.lit(1)).alias("_n"))
    return variants.groupBy("id").agg(F.sum("_n").alias("rows"),
                                      F.count(F.lit(1)).alias("variants"))


def profile_quality_report(profiles: DataFrame) -> DataFrame:
    """One row: repeats, conflicts, missing and malformed names and ages."""
    name, age = F.col("user_name"), F.col("user_age")
    blank = name.rlike(_BLANK)
    cells = profiles.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(name.isNull()).alias("null_names"),
        F.count_if(blank).alias("blank_names"),
        F.count_if(~blank & name.rlike(_PADDED)).alias("padded_names"),
        F.count_if(age.isNull()).alias("null_ages"),
        F.count_if((age < 0) | (age > 120)).alias("bad_ages"))
    ids = _rows_per_id(profiles).agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("rows") > 1).alias("repeated_ids"),
        F.count_if(F.col("variants") > 1).alias("conflicting_ids"))
    return with_totals(cells, ids).select(
        "rows", "distinct_ids", "repeated_ids", "conflicting_ids", "null_names",
        "blank_names", "padded_names", "null_ages", "bad_ages")


def conflicting_profile_ids(profiles: DataFrame) -> DataFrame:
    """Ids with two or more distinct lookup rows."""
    return (_rows_per_id(profiles).where(F.col("variants") >= 2)
            .select("id", "variants", "rows"))


def _events_per_id(records: DataFrame) -> DataFrame:
    return (action_events(records, "timestamp", "id", keep=F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("events"),
                               F.min("timestamp").alias("first_seen"),
                               F.max("timestamp").alias("last_seen")))


def unmatched_event_ids(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Payload ids with no lookup row, with their message counts.

    Events are counted per id before the anti-join, so the hot id is one
    row by the time anything is joined.
    """
    known = profiles.select("id").distinct()
    return _events_per_id(records).join(known, on="id", how="left_anti")


def users_without_events(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lookup ids that no member-actions record names."""
    seen = action_events(records, "id", keep=F.col("id").isNotNull()).select("id").distinct()
    per_id = profiles.groupBy("id").agg(F.count(F.lit(1)).alias("profile_rows"))
    return per_id.join(seen, on="id", how="left_anti")


def unique_user_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per id: the row with the greatest age, as ages only rise, then the greatest name."""
    return (profiles.groupBy("id").agg(F.max(F.struct("user_age", "user_name")).alias("_row"))
            .select("id", "_row.user_name", "_row.user_age"))
