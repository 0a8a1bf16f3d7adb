"""Named jobs over a folder of bus tables.

Each function takes a session and the folder holding ``topic_records``,
``user_profiles``, ``send_receipts`` and ``partition_offsets`` (one
``<name>.parquet`` each) and returns the job's result as a DataFrame.
Streaming jobs keep their checkpoints and outputs in a fresh folder below
the session's ``spark.checkpoint.dir`` and return what their sink holds.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import events as transforms
from tidemark.operators.records import action_events, distinct_records, of_topic
from tidemark.plans import (
    activity, clocks, delivery, estimates, graph, journeys, models, payloads, profiles, receipts, repair,
    windows,
)
from tidemark.session import run_dir
from tidemark.schemas import ACTIONS_TOPIC, RECORD_KEY
from tidemark.sources.generate import generate_action_events as generate_events
from tidemark.sources.tables import BusTables
from tidemark.sources.topics import (
    KEYED, bounded_topic_stream, keyed_by_user, publish_records, publish_to_folder, read_publications,
    read_topic_folder, stream_topic_folder,
)
from tidemark.streaming import actions as streams
from tidemark.streaming import records as record_streams

# The normal span of the data: the week starting Monday 2026-05-04 (UTC).
WEEK_START = dt.datetime(2026, 5, 4, 0, 0, 0)
WEEK_LAST_HOUR = dt.datetime(2026, 5, 10, 23, 0, 0)
REPLAY_FROM = dt.datetime(2026, 5, 7, 0, 0, 0)


def _tables(spark: SparkSession, root: str) -> BusTables:
    return BusTables(spark, root)


def _topic_stream(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    return stream_topic_folder(spark, root, topic=topic, file_glob="topic_records.parquet")


# Consumer: counts and enrichment ---------------------------------------------------------

def user_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running messages per payload id, left-joined to the user lookup (name, age, count);
    streaming, resumable.
    """
    work = run_dir(spark, "user_action_counts")
    return streams.run_user_action_counts(
        _topic_stream(spark, root), _tables(spark, root).profiles,
        target=f"{work}/out", checkpoint=f"{work}/checkpoint")


def user_counts_with_id(spark: SparkSession, root: str) -> DataFrame:
    """The running counts joined to the lookup with the id kept, so unmatched ids can be told
    apart.
    """
    work = run_dir(spark, "user_counts_with_id")
    return streams.run_user_action_counts(
        _topic_stream(spark, root), _tables(spark, root).profiles,
        target=f"{work}/out", checkpoint=f"{work}/checkpoint", keep_id=True)


def running_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative messages per parsed id (null ids as one group), kept in streaming state."""
    work = run_dir(spark, "running_action_counts")
    return streams.run_running_counts(_topic_stream(spark, root), target=f"{work}/out",
                                      checkpoint=f"{work}/checkpoint")


def enriched_action_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every action record with the user's name and age and its UTC time as text, appended to a
    resumable feed.
    """
    work = run_dir(spark, "enriched_action_feed")
    return streams.run_enriched_feed(_topic_stream(spark, root), _tables(spark, root).profiles,
                                     target=f"{work}/out", checkpoint=f"{work}/checkpoint")



def dimension_refresh_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Running counts joined at every micro-batch to the lookup as it is now, not a startup
    snapshot.
    """
    work = run_dir(spark, "dimension_refresh_enrichment")
    return streams.run_refreshing_enrichment(
        _topic_stream(spark, root), _tables(spark, root).path("user_profiles"),
        target=f"{work}/out", checkpoint=f"{work}/checkpoint")


def batch_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages, distinct known ids and time range of each micro-batch of the consumer."""
    work = run_dir(spark, "batch_message_counts")
    return streams.run_batch_message_counts(_topic_stream(spark, root), target=f"{work}/out",
                                            checkpoint=f"{work}/checkpoint")


def hourly_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per known id and UTC hour, as a streaming aggregate without a lateness cutoff."""
    work = run_dir(spark, "hourly_user_counts")
    return streams.run_hourly_user_counts(_topic_stream(spark, root), target=f"{work}/out",
                                          checkpoint=f"{work}/checkpoint")


# Topic reading, archiving and publishing -------------------------------------------------

def read_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Each record of the actions topic delivered once by a stream that goes on past missing
    offsets.
    """
    work = run_dir(spark, "read_topic_records")
    return record_streams.run_topic_copy(_topic_stream(spark, root, ACTIONS_TOPIC),
                                         target=f"{work}/out", checkpoint=f"{work}/checkpoint")


def topic_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every record archived once into a folder table partitioned by topic and UTC day."""
    work = run_dir(spark, "topic_archive")
    return record_streams.run_topic_archive(_topic_stream(spark, root), target=f"{work}/out",
                                            checkpoint=f"{work}/checkpoint")


def compact_topic_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive by topic and UTC day kept in few files: small ones are merged while the stream goes on."""
    work = run_dir(spark, "compact_topic_archive")
    records = _tables(spark, root).records
    stream = bounded_topic_stream(records, f"{work}/backlog", limit=records.count() // 12 + 1)
    return record_streams.run_merged_archive(stream, target=f"{work}/out", checkpoint=f"{work}/checkpoint")


def limited_count_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Running counts over a backlog taken a tenth at a time, as the newest three snapshots."""
    work = run_dir(spark, "limited_count_snapshots")
    records = of_topic(_tables(spark, root).records, ACTIONS_TOPIC)
    limit = max(1, math.ceil(distinct_records(records.select(*RECORD_KEY)).count() / 10))
    return streams.run_limited_counts(bounded_topic_stream(records, f"{work}/backlog", limit),
                                      target=f"{work}/out", checkpoint=f"{work}/checkpoint")


def stream_payload_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each message body passed once while its repeats arrive within a ten-minute watermark."""
    work = run_dir(spark, "stream_payload_dedup")
    return record_streams.run_payload_dedup(_topic_stream(spark, root, ACTIONS_TOPIC),
                                            target=f"{work}/out",
                                            checkpoint=f"{work}/checkpoint")


def watermarked_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute message counts emitted when a ten-minute watermark closes each window."""
    work = run_dir(spark, "watermarked_window_counts")
    return record_streams.run_watermarked_counts(_topic_stream(spark, root, ACTIONS_TOPIC),
                                                 target=f"{work}/out",
                                                 checkpoint=f"{work}/checkpoint")


def latest_action_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most recent action, merged batch by batch so older late records never win."""
    work = run_dir(spark, "latest_action_per_user")
    return record_streams.run_latest_actions(_topic_stream(spark, root), target=f"{work}/out",
                                             checkpoint=f"{work}/checkpoint")


def streaming_distinct_users_total(spark: SparkSession, root: str) -> DataFrame:
    """Exact records and a HyperLogLog estimate of distinct users, kept in small streaming
    state.
    """
    work = run_dir(spark, "streaming_distinct_users_total")
    return record_streams.run_distinct_users(_topic_stream(spark, root), target=f"{work}/out",
                                             checkpoint=f"{work}/checkpoint")


def receipt_record_join(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledged sends joined to the records they name, as a stream-to-stream join."""
    work = run_dir(spark, "receipt_record_join")
    return record_streams.run_receipt_join(
        spark, root, receipts_glob="send_receipts.parquet", records_glob="topic_records.parquet",
        target=f"{work}/out", checkpoint=f"{work}/checkpoint")


def load_user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The user lookup with its declared types, values kept exactly as stored."""
    return _tables(spark, root).profiles


def generate_action_events(spark: SparkSession, root: str) -> DataFrame:
    """As many synthetic events as the dump has distinct action records."""
    rows = distinct_records(of_topic(_tables(spark, root).records, ACTIONS_TOPIC)).count()
    return generate_events(spark, rows=rows, ids=5, length=20, seed=42)


def publish_actions(spark: SparkSession, root: str) -> DataFrame:
    """Valid action events re-encoded as JSON, published once to a topic folder and read back."""
    work = run_dir(spark, "publish_actions")
    valid = action_events(_tables(spark, root).records, "id", "action",
                          keep=F.col("id").isNotNull() & F.col("action").isNotNull())
    publish_to_folder(transforms.encode_json(valid), f"{work}/topic", "member-actions-out",
                      publish_id=0)
    return read_topic_folder(spark, f"{work}/topic", "member-actions-out")


def rekey_topic_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Action messages published again with the user id as key, each user's in one partition in time order."""
    work = run_dir(spark, "rekey_topic_by_user")
    publish_records(keyed_by_user(_tables(spark, root).records, "member-actions-by-user"), f"{work}/topic", publish_id=0)
    return read_publications(spark, f"{work}/topic", KEYED).select(
        "source_partition", "source_offset", F.col("key").cast("string").alias("key"), "value", "timestamp", "partition", "offset")


# Parsing and validation ------------------------------------------------------------------

def parsed_action_events(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct action record with the id and action parsed from its body (unparseable
    bodies kept).
    """
    return payloads.parsed_action_events(_tables(spark, root).records)


def valid_action_events(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed action messages, written next to a quarantine table of the rest."""
    work = run_dir(spark, "valid_action_events")
    return payloads.split_valid(_tables(spark, root).records, f"{work}/split")[0]


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Action records that fail validation, with the raw body and the first failed check."""
    return payloads.payload_quarantine(_tables(spark, root).records)


def payload_shape_profile(spark: SparkSession, root: str) -> DataFrame:
    """Messages and first/last time per body shape, to spot schema drift and broken producers."""
    return payloads.payload_shape_profile(_tables(spark, root).records)


def quarantine_repair(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages read again leniently; those repaired move to the table of valid ones."""
    return repair.repair_quarantine(_tables(spark, root).records, run_dir(spark, "quarantine_repair"))[0]


# Lookup quality --------------------------------------------------------------------------

def profile_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality summary of the user lookup: repeats, conflicts, bad names and ages."""
    return profiles.profile_quality_report(_tables(spark, root).profiles)


def conflicting_profile_ids(spark: SparkSession, root: str) -> DataFrame:
    """Lookup ids with two or more distinct rows, which multiply or confuse joins."""
    return profiles.conflicting_profile_ids(_tables(spark, root).profiles)


def unique_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The lookup with repeated and conflicting rows settled into one profile per id."""
    return profiles.unique_user_profiles(_tables(spark, root).profiles)


def unmatched_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Payload ids without a lookup row, with their message counts and time range."""
    t = _tables(spark, root)
    return profiles.unmatched_event_ids(t.records, t.profiles)


def users_without_events(spark: SparkSession, root: str) -> DataFrame:
    """Lookup ids that never sent an action message."""
    t = _tables(spark, root)
    return profiles.users_without_events(t.records, t.profiles)


# Delivery and completeness ---------------------------------------------------------------

def topic_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: distinct offsets and the first and last offset."""
    return delivery.topic_delivery_report(_tables(spark, root).records)


def consumer_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot partition: offsets after the dump's newest record and how stale that record
    is.
    """
    t = _tables(spark, root)
    return delivery.consumer_lag_report(t.records, t.offsets)


def exact_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Record keys the dump holds more than once, with the copy count."""
    return delivery.exact_duplicate_records(_tables(spark, root).records)


def duplicate_payload_messages(spark: SparkSession, root: str) -> DataFrame:
    """Bodies stored at several offsets with one timestamp, such as retried sends."""
    return delivery.duplicate_payload_messages(_tables(spark, root).records)


def partition_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: expected, present, missing, out-of-range and re-read offsets."""
    t = _tables(spark, root)
    return delivery.partition_completeness(t.records, t.offsets)


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs of offsets the bus held that the dump lacks."""
    t = _tables(spark, root)
    return delivery.offset_gap_report(t.records, t.offsets)


def replay_from_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Records from each partition's first offset at or after a point in time."""
    return delivery.replay_from_timestamp(_tables(spark, root).records, REPLAY_FROM)


def offsets_for_times(spark: SparkSession, root: str) -> DataFrame:
    """Hourly index from time to the first offset at or after it, per partition."""
    t = _tables(spark, root)
    return delivery.offsets_for_times(t.records, t.offsets, WEEK_START, WEEK_LAST_HOUR)


def future_timestamp_records(spark: SparkSession, root: str) -> DataFrame:
    """Records stamped after their partition's snapshot time (clocks running ahead)."""
    t = _tables(spark, root)
    return delivery.future_timestamp_records(t.records, t.offsets)


def out_of_order_share(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: how often record time goes backwards as offsets advance."""
    return delivery.out_of_order_share(_tables(spark, root).records)


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Records stamped more than ten minutes before the record preceding them."""
    return delivery.late_record_report(_tables(spark, root).records)


def partition_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records, body bytes and key bytes per partition and UTC minute."""
    return delivery.partition_throughput_per_minute(_tables(spark, root).records)


# Producer delivery log -------------------------------------------------------------------

def undelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that no acknowledgement proves delivered, as the work list for sending again."""
    return receipts.undelivered_messages(_tables(spark, root).receipts)


def corrected_record_times(spark: SparkSession, root: str) -> DataFrame:
    """Action records with the time of producers whose clocks run wrong put right."""
    t = _tables(spark, root)
    return clocks.corrected_record_times(t.records, t.receipts)


def publish_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per producer run: messages, attempts, failures, deliveries and acknowledged-but-missing
    records.
    """
    t = _tables(spark, root)
    return receipts.publish_reconciliation(t.receipts, t.records)


def retried_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledged messages whose body landed a second time with the same timestamp."""
    t = _tables(spark, root)
    return receipts.retried_duplicates(t.receipts, t.records)


def unacknowledged_records(spark: SparkSession, root: str) -> DataFrame:
    """Action records no acknowledgement names, and whether an acknowledged twin exists."""
    t = _tables(spark, root)
    return receipts.unacknowledged_records(t.records, t.receipts)


def lost_acknowledged_messages(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledged messages the dump lacks, classed by where the offset lies."""
    t = _tables(spark, root)
    return receipts.lost_acknowledged_messages(t.receipts, t.records, t.offsets)


def send_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed send attempts per UTC hour and error kind."""
    return receipts.send_error_summary(_tables(spark, root).receipts)


def retry_attempt_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Send outcomes by attempt number, to tune retries."""
    return receipts.retry_attempt_distribution(_tables(spark, root).receipts)


def ack_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledgement latency percentiles per partition."""
    return receipts.ack_latency_quantiles(_tables(spark, root).receipts)


# Activity --------------------------------------------------------------------------------

def top_active_users(spark: SparkSession, root: str) -> DataFrame:
    """The hundred ids with most messages, ranked."""
    return activity.top_active_users(_tables(spark, root).records)


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Id groups holding at least 1% of all messages: the keys that skew joins."""
    return activity.hot_key_report(_tables(spark, root).records)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct known ids per UTC day."""
    return activity.daily_active_users(_tables(spark, root).records)


def new_vs_returning_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day, ids seen for the first time and ids seen before."""
    return activity.new_vs_returning_users(_tables(spark, root).records)


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Ids grouped by first day and how many are active on each of the next six days."""
    return activity.retention_cohorts(_tables(spark, root).records)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per known id: messages, first and last seen, distinct actions, profile present."""
    t = _tables(spark, root)
    return activity.user_activity_summary(t.records, t.profiles)


def events_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Messages and ids per ten-year age band of the joined lookup rows."""
    t = _tables(spark, root)
    return activity.events_by_age_band(t.records, t.profiles)


def user_event_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each known-id record numbered within its id in time order."""
    return activity.user_event_sequence(_tables(spark, root).records)


def inter_event_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per id: number, mean and largest of the gaps between consecutive messages."""
    return activity.inter_event_gap_stats(_tables(spark, root).records)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per id, activity sessions split by thirty minutes of silence."""
    return activity.user_sessions(_tables(spark, root).records)


def action_code_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Action codes held by two or more records, with distinct ids and timestamps."""
    return activity.action_code_reuse(_tables(spark, root).records)


def shared_action_user_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ids linked directly or indirectly by sending the same action code."""
    return graph.shared_action_user_groups(_tables(spark, root).records)


# Windows ---------------------------------------------------------------------------------

def sliding_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct ids per topic in ten-minute windows sliding by five."""
    return windows.sliding_topic_counts(_tables(spark, root).records)


def windowed_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids holding more than 10% of an hour with at least 20 messages."""
    return windows.windowed_hot_keys(_tables(spark, root).records)


def hourly_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours of the week whose volume departs from the same hour on the other days."""
    return windows.hourly_volume_anomalies(_tables(spark, root).records, WEEK_START)


def service_heartbeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per service: heartbeats, bad statuses, longest silence and skipped sequence numbers."""
    return windows.service_heartbeat_gaps(_tables(spark, root).records)


# Estimates -------------------------------------------------------------------------------

def approx_distinct_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Exact messages and estimated distinct ids per UTC hour."""
    return estimates.approx_distinct_users_per_hour(_tables(spark, root).records)


def approx_distinct_actions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact records and estimated distinct action codes per UTC day."""
    return estimates.approx_distinct_actions_per_day(_tables(spark, root).records)


def approx_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Heaviest ids from a bounded-memory frequent-items sketch."""
    return estimates.approx_heavy_hitters(_tables(spark, root).records)


def approx_payload_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Body size percentiles per topic."""
    return estimates.approx_payload_size_quantiles(_tables(spark, root).records)


def approx_user_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of messages per id: how skewed activity is."""
    return estimates.approx_user_activity_quantiles(_tables(spark, root).records)


def sampled_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and hour estimated from a keyed 1% sample."""
    return estimates.sampled_hourly_counts(_tables(spark, root).records)


# Models ----------------------------------------------------------------------------------

def user_behavior_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means clusters of users on activity features; cluster 0 sends fastest."""
    return models.user_behavior_clusters(_tables(spark, root).records)


def hourly_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """A linear model of hourly volume per topic and its forecast for the next day."""
    return models.hourly_volume_forecast(_tables(spark, root).records)


# Consumer steps one at a time ------------------------------------------------------------

def decode_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Action records' time as UTC text and body as UTF-8 text."""
    rows = distinct_records(of_topic(_tables(spark, root).records, ACTIONS_TOPIC))
    return transforms.decode_envelope(rows)


def flatten_struct(spark: SparkSession, root: str) -> DataFrame:
    """Action records as (time text, id, action) after decode and parse."""
    rows = distinct_records(of_topic(_tables(spark, root).records, ACTIONS_TOPIC),
                            "value", "timestamp")
    parsed = transforms.parse_json(transforms.decode_envelope(rows))
    return transforms.flatten_struct(parsed, "payload", ["timestamp"])


def encode_json(spark: SparkSession, root: str) -> DataFrame:
    """Each action record's parsed fields re-encoded as compact JSON."""
    rows = action_events(_tables(spark, root).records, "id", "action")
    return transforms.encode_json(rows).select(F.col("value").cast("string").alias("value"))


def sink_append(spark: SparkSession, root: str) -> DataFrame:
    """Action records as (time text, id, action) appended by a stream to a Parquet table."""
    work = run_dir(spark, "sink_append")
    return record_streams.run_flat_events(_topic_stream(spark, root), target=f"{work}/out",
                                          checkpoint=f"{work}/checkpoint")


def sink_complete(spark: SparkSession, root: str) -> DataFrame:
    """Running count per parsed action, written whole after every micro-batch."""
    work = run_dir(spark, "sink_complete")
    return record_streams.run_action_code_counts(_topic_stream(spark, root),
                                                 target=f"{work}/out",
                                                 checkpoint=f"{work}/checkpoint")


# Journeys --------------------------------------------------------------------------------

def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per visit, the order in which the user went through the action families."""
    return journeys.session_funnel(_tables(spark, root).journeys)
