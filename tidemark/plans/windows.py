"""Time-window reports: per-hour and sliding counts, skew alerts, anomalies and
heartbeat health."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payload import parse_heartbeat
from tidemark.operators.aggregates import seconds_between, utc_hour, utc_instant
from tidemark.operators.ordered import with_previous
from tidemark.operators.records import action_events, distinct_records, of_topic, with_payload
from tidemark.schemas import ACTIONS_TOPIC, HEARTBEAT_TOPIC


def hourly_user_counts(records: DataFrame) -> DataFrame:
    """Messages per known id and one-hour window of record time."""
    rows = action_events(records, "timestamp", "id", keep=F.col("id").isNotNull())
    return (rows.groupBy("id", F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "events"))


def sliding_topic_counts(records: DataFrame, length: str = "10 minutes",
                         slide: str = "5 minutes", actions_topic: str = ACTIONS_TOPIC) -> DataFrame:
    """Records and distinct member ids per topic in sliding windows.

    Ids are parsed only for the actions topic. Records are de-duplicated
    before the windows multiply them, and ids are counted in two partial
    steps (window and id, then window).
    """
    parsed = with_payload(records.select("topic", "partition", "offset", "timestamp", "value"))
    ids = F.when(F.col("topic") == F.lit(actions_topic), F.col("id"))
    rows = (parsed.select("topic", "partition", "offset", "timestamp", ids.alias("id"))
            .dropDuplicates(["topic", "partition", "offset"]))
    per_id = rows.groupBy("topic", F.window("timestamp", length, slide).alias("w"), "id").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("topic", "w").agg(
        F.sum("_n").alias("records"), F.count("id").alias("users")).select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "records", "users")


def windowed_hot_keys(records: DataFrame, share: float = 0.10, min_records: int = 20) -> DataFrame:
    """Id groups holding more than ``share`` of an hour that has ``min_records`` or more."""
    rows = action_events(records, "timestamp", "id")
    per_id = rows.groupBy(utc_hour(F.col("timestamp")).alias("window_start"), "id").agg(
        F.count(F.lit(1)).alias("events"))
    # One row per hour of data; joined back instead of a window per hour, so
    # no hour's ids are gathered in one task.
    totals = per_id.groupBy("window_start").agg(F.sum("events").alias("_total"))
    ranked = per_id.join(totals, on="window_start")
    part = Fraction(str(share))
    # Exact integer comparison of events / total with the share.
    over = F.col("events") * part.denominator > F.col("_total") * part.numerator
    return (ranked.where((F.col("_total") >= min_records) & over)
            .select("window_start", "id", "events",
                    (F.col("events") / F.col("_total")).alias("share")))


def hourly_volume_anomalies(records: DataFrame, first_hour: dt.datetime | str,
                            days: int = 7, threshold: float = 3.0,
                            topic: str = ACTIONS_TOPIC) -> DataFrame:
    """Each hour of a week against the same hour of day on the other days.

    The grid has ``24 * days`` rows; counts are reduced to it first, and the
    baseline comes from a self-join of that small grid on the hour of day.
    """
    start = utc_instant(first_hour)
    end = start + F.make_interval(hours=F.lit(24 * days))
    rows = distinct_records(of_topic(records, topic), "timestamp")
    counts = (rows.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
              .groupBy(utc_hour(F.col("timestamp")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("_n")))
    grid = records.sparkSession.range(24 * days).select(
        (start + F.make_interval(hours=F.col("id").cast("int"))).alias("hour"),
        (F.col("id") % 24).alias("_hod"))
    filled = grid.join(counts, on="hour", how="left").select(
        "hour", "_hod", F.coalesce("_n", F.lit(0)).alias("count"))
    other = filled.select(F.col("hour").alias("_o_hour"), F.col("_hod"),
                          F.col("count").alias("_o_count"))
    base = (filled.join(other, on="_hod")
            .where(F.col("_o_hour") != F.col("hour"))
            .groupBy("hour", "count")
            .agg(F.avg("_o_count").alias("baseline_mean"),
                 F.stddev_samp("_o_count").alias("baseline_std")))
    z = F.when(F.col("baseline_std") != 0,
               (F.col("count") - F.col("baseline_mean")) / F.col("baseline_std"))
    return base.select("hour", F.col("count").cast("long").alias("count"),
                       "baseline_mean", "baseline_std", z.alias("z"),
                       F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomaly"))


def service_heartbeat_gaps(records: DataFrame, topic: str = HEARTBEAT_TOPIC) -> DataFrame:
    """Per service: heartbeats, bad statuses, longest silence and skipped seq numbers."""
    rows = of_topic(records, topic).select(
        "topic", "partition", "offset", "timestamp",
        parse_heartbeat(F.col("value")).alias("hb"))
    beats = (rows.select("topic", "partition", "offset", "timestamp",
                         F.col("hb.service").alias("service"),
                         F.col("hb.status").alias("status"), F.col("hb.seq").alias("seq"))
             .dropDuplicates(["topic", "partition", "offset"])
             .where(F.col("service").isNotNull()))
    order = ["timestamp", "partition", "offset"]
    timed = with_previous(beats, ["service"], order, ["timestamp"],
                          position=F.unix_micros(F.col("timestamp")))
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    per_service = timed.groupBy("service").agg(
        F.count(F.lit(1)).alias("heartbeats"),
        F.count_if(F.col("status") == "degraded").alias("degraded"),
        F.count_if(F.col("status") == "down").alias("down"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.coalesce(F.max(gap), F.lit(0.0)).alias("max_gap_seconds"))
    seqs = beats.where(F.col("seq").isNotNull()).select("service", "seq").distinct()
    stepped = with_previous(seqs, ["service"], ["seq"], ["seq"], position=F.col("seq"))
    skips = stepped.groupBy("service").agg(
        F.count_if(F.col("seq") - F.col("prev_seq") > 1).alias("seq_gaps"))
    return per_service.join(skips, on="service", how="left").select(
        "service", "heartbeats", "degraded", "down", "first_seen", "last_seen",
        "max_gap_seconds", F.coalesce("seq_gaps", F.lit(0)).cast("long").alias("seq_gaps"))
