"""Where records landed: per-partition delivery, completeness, gaps, copies,
ordering and replay positions.

All functions take the envelope rows of a topic dump (``records``) and, where
needed, the partition offset snapshot (``offsets``); they return lazy
DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import byte_length, utf8_text
from tidemark.operators.aggregates import seconds_between, utc_hour, utc_instant, utc_minute
from tidemark.operators.joins import small_side
from tidemark.operators.ordered import with_previous
from tidemark.operators.records import distinct_records, of_topic
from tidemark.schemas import ACTIONS_TOPIC

PARTITION = ["topic", "partition"]


def topic_delivery_report(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets and the first and last offset."""
    keys = records.select("topic", "partition", "offset").dropDuplicates()
    return keys.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def exact_duplicate_records(records: DataFrame) -> DataFrame:
    """Record keys held by two or more rows of the dump, with the copy count."""
    return (records.groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_payload_messages(records: DataFrame, topic: str = ACTIONS_TOPIC) -> DataFrame:
    """Bodies stored at more than one offset with the same timestamp."""
    rows = distinct_records(of_topic(records, topic).where(F.col("value").isNotNull()),
                            "value", "timestamp")
    return (rows.groupBy("value", "timestamp")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("partition", "offset")).alias("_first"))
            .where(F.col("copies") >= 2)
            .select(utf8_text(F.col("value")).alias("body"), "timestamp", "copies",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset")))


def _with_bounds(keys: DataFrame, offsets: DataFrame) -> DataFrame:
    bounds = offsets.select(*PARTITION, "log_start_offset", "log_end_offset")
    return keys.join(small_side(bounds), on=PARTITION, how="inner")


def partition_completeness(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per snapshot partition: expected, present, missing, out-of-range and re-read counts."""
    per_offset = (records.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_rows")))
    lo, hi, off = F.col("log_start_offset"), F.col("log_end_offset"), F.col("offset")
    counted = (_with_bounds(per_offset, offsets)
               .groupBy(*PARTITION)
               .agg(F.count_if((off >= lo) & (off < hi)).alias("present"),
                    F.count_if(off < lo).alias("below_start"),
                    F.count_if(off >= hi).alias("beyond_end"),
                    (F.sum("_rows") - F.count(F.lit(1))).alias("reread_rows")))
    expected = (F.col("log_end_offset") - F.col("log_start_offset"))
    # One row per topic partition: bounded by the bus's partition count.
    out = offsets.join(F.broadcast(counted), on=PARTITION, how="left").select(
        *PARTITION, expected.alias("expected"),
        F.coalesce("present", F.lit(0)).alias("present"),
        F.coalesce("below_start", F.lit(0)).alias("below_start"),
        F.coalesce("beyond_end", F.lit(0)).alias("beyond_end"),
        F.coalesce("reread_rows", F.lit(0)).alias("reread_rows"))
    return out.select(
        *PARTITION, "expected", "present",
        (F.col("expected") - F.col("present")).alias("missing"),
        "below_start", "beyond_end", "reread_rows",
        F.when(F.col("expected") == 0, F.lit(1.0))
        .otherwise(F.col("present") / F.col("expected")).alias("share_present"))


def offset_gap_report(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Maximal runs of offsets the bus held that no dump row holds.

    Present offsets inside each partition's range are ordered together with
    two sentinels per partition (``start - 1`` and ``end``); every step of
    more than one between neighbours is a gap. The ordering is the sliced
    scan, so a partition holding most of the data is split across tasks.
    """
    keys = records.select("topic", "partition", "offset").dropDuplicates()
    inside = (_with_bounds(keys, offsets)
              .where((F.col("offset") >= F.col("log_start_offset"))
                     & (F.col("offset") < F.col("log_end_offset")))
              .select(*PARTITION, "offset"))
    sentinels = offsets.select(
        *PARTITION,
        F.explode(F.array(F.col("log_start_offset") - 1, F.col("log_end_offset"))).alias("offset"))
    ordered = with_previous(inside.unionByName(sentinels), PARTITION, ["offset"], ["offset"],
                            position=F.col("offset"))
    gaps = ordered.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        *PARTITION, (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def replay_from_timestamp(records: DataFrame, start: dt.datetime | str) -> DataFrame:
    """Records at or after each partition's first offset stamped at or after ``start``."""
    at = utc_instant(start)
    rows = distinct_records(records, "timestamp")
    firsts = (rows.where(F.col("timestamp") >= at).groupBy(*PARTITION)
              .agg(F.min("offset").alias("_start")))
    # One row per topic partition: bounded by the bus's partition count.
    return (rows.join(F.broadcast(firsts), on=PARTITION, how="inner")
            .where(F.col("offset") >= F.col("_start"))
            .select("topic", "partition", "offset", "timestamp"))


def offsets_for_times(records: DataFrame, offsets: DataFrame,
                      first_hour: dt.datetime | str, last_hour: dt.datetime | str) -> DataFrame:
    """Per snapshot partition and hour start: the smallest offset stamped at or after it.

    Records are reduced to the smallest offset per partition and hour
    (later hours folded into ``last_hour``), then a suffix minimum over the
    small hour grid gives each hour's answer.
    """
    lo, hi = utc_instant(first_hour), utc_instant(last_hour)
    hour = F.least(utc_hour(F.col("timestamp")), hi)
    per_hour = (records.where(F.col("timestamp") >= lo)
                .groupBy(*PARTITION, hour.alias("hour_start"))
                .agg(F.min("offset").alias("_min")))
    grid = offsets.select(*PARTITION).distinct().select(
        *PARTITION, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    later = Window.partitionBy(*PARTITION).orderBy(F.col("hour_start").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (grid.join(per_hour, on=[*PARTITION, "hour_start"], how="left")
            .select(*PARTITION, "hour_start", F.min("_min").over(later).alias("offset")))


def future_timestamp_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records stamped after their partition's snapshot time."""
    rows = distinct_records(records, "timestamp")
    snap = offsets.select(*PARTITION, "captured_at")
    return (rows.join(small_side(snap), on=PARTITION, how="inner")
            .where(F.col("timestamp") > F.col("captured_at"))
            .select("topic", "partition", "offset", "timestamp",
                    seconds_between(F.col("timestamp"), F.col("captured_at")).alias("ahead_seconds")))


def _neighbours(records: DataFrame) -> DataFrame:
    rows = distinct_records(records, "timestamp")
    return with_previous(rows, PARTITION, ["offset"], ["timestamp"], position=F.col("offset"))


def out_of_order_share(records: DataFrame) -> DataFrame:
    """Per partition: neighbour pairs in offset order whose time goes backwards."""
    pairs = _neighbours(records)
    stats = pairs.groupBy(*PARTITION).agg(
        (F.count(F.lit(1)) - 1).alias("pairs"),
        F.count_if(F.col("timestamp") < F.col("prev_timestamp")).alias("backward"))
    return (stats.where(F.col("pairs") >= 1)
            .withColumn("share", F.col("backward") / F.col("pairs")))


def late_record_report(records: DataFrame, allowance_seconds: float = 600.0) -> DataFrame:
    """Records stamped more than ``allowance`` before the record preceding them."""
    pairs = _neighbours(records)
    lateness = seconds_between(F.col("prev_timestamp"), F.col("timestamp"))
    return (pairs.where(lateness > F.lit(allowance_seconds))
            .select("topic", "partition", "offset", "timestamp",
                    lateness.alias("lateness_seconds")))


def partition_throughput_per_minute(records: DataFrame) -> DataFrame:
    """Records, body bytes and key bytes per partition per minute of record time."""
    sized = records.select("topic", "partition", "offset", "timestamp",
                           byte_length(F.col("value")).alias("_bytes"),
                           byte_length(F.col("key")).alias("_key_bytes"))
    rows = sized.dropDuplicates(["topic", "partition", "offset"])
    return rows.groupBy(*PARTITION, utc_minute(F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_bytes").alias("bytes"),
        F.sum("_key_bytes").alias("key_bytes"))


def consumer_lag_report(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per snapshot partition: how far the dump's newest record trails the log end.

    ``lag_messages`` counts offsets after the newest dumped record up to the
    log end; ``staleness_seconds`` is the time from that record to the
    snapshot. Partitions without records keep nulls for the dump side.
    """
    newest = (records.groupBy(*PARTITION)
              .agg(F.max("offset").alias("last_offset"),
                   F.max_by("timestamp", "offset").alias("last_timestamp")))
    joined = offsets.join(newest, on=PARTITION, how="left")
    return joined.select(
        *PARTITION, "last_offset", "log_end_offset",
        F.when(F.col("last_offset").isNull(), F.col("log_end_offset") - F.col("log_start_offset"))
        .otherwise(F.greatest(F.col("log_end_offset") - F.col("last_offset") - 1, F.lit(0)))
        .alias("lag_messages"),
        "last_timestamp", "captured_at",
        seconds_between(F.col("captured_at"), F.col("last_timestamp")).alias("staleness_seconds"))
