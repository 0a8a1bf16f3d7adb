"""Approximate reports with fixed-size summaries: distinct counts, heavy
hitters, quantiles and hash-based sampling.

Each summary is a mergeable sketch, so Spark builds it partially in every
task and merges small states; no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import byte_length
from tidemark.operators.aggregates import utc_day, utc_hour
from tidemark.operators.records import action_events, distinct_records

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# Quantile sketches keep rank error near 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_hour(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact messages and estimated distinct known ids per UTC hour."""
    rows = action_events(records, "timestamp", "id", keep=F.col("id").isNotNull())
    return rows.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("id", rsd).alias("users_estimate"))


def approx_distinct_actions_per_day(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact records and estimated distinct action codes per UTC day."""
    rows = action_events(records, "timestamp", "action", keep=F.col("action").isNotNull())
    return rows.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("action", rsd).alias("actions_estimate"))


def approx_heavy_hitters(records: DataFrame, report_share: float = 0.015,
                         tracked: int = 10_000) -> DataFrame:
    """Ids whose estimated share is at least ``report_share``, from a frequent-items sketch.

    The sketch tracks ``tracked`` items, so its count error stays near
    ``3.5 / tracked`` of all records (0.035% at the default); reporting at
    1.5% then keeps every id at 2% or more and none below 1%. Null ids are
    one group, counted exactly beside the sketch.
    """
    rows = action_events(records, "id")
    most = int(1 / report_share) + 1
    summary = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("id").isNull()).alias("_nulls"),
        F.expr(f"approx_top_k(id, {most}, {tracked})").alias("_top"))
    items = summary.select("_n", F.explode("_top").alias("_item")).select(
        "_n", F.col("_item.item").cast("long").alias("id"),
        F.col("_item.count").cast("long").alias("events_estimate"))
    nulls = summary.select("_n", F.lit(None).cast("long").alias("id"),
                           F.col("_nulls").alias("events_estimate"))
    both = items.unionByName(nulls)
    return (both.where(F.col("events_estimate") >= F.col("_n") * F.lit(report_share))
            .select("id", "events_estimate"))


def approx_payload_size_quantiles(records: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per topic: records, largest body and body-size percentiles."""
    sized = records.select("topic", "partition", "offset",
                           byte_length(F.col("value")).alias("size"))
    rows = sized.dropDuplicates(["topic", "partition", "offset"])
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.max("size").alias("max_bytes"), q.alias("_q")
    ).select("topic", "records", "max_bytes", F.col("_q")[0].alias("p50_bytes"),
             F.col("_q")[1].alias("p90_bytes"), F.col("_q")[2].alias("p99_bytes"))


def approx_user_activity_quantiles(records: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: known ids, the most messages of one id, and percentiles per id."""
    per_id = (action_events(records, "id", keep=F.col("id").isNotNull())
              .groupBy("id").agg(F.count(F.lit(1)).alias("events")))
    q = F.percentile_approx("events", [0.5, 0.9, 0.99], accuracy)
    return per_id.agg(F.count(F.lit(1)).alias("users"), F.max("events").alias("max_events"),
                      q.alias("_q")).select(
        "users", "max_events", F.col("_q")[0].alias("p50_events"),
        F.col("_q")[1].alias("p90_events"), F.col("_q")[2].alias("p99_events"))


def sample_fraction(seed: int, *key: str):
    """A uniform number in [0, 1) that depends only on ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed), *key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def sampled_hourly_counts(records: DataFrame, rate: float = 0.01, seed: int = 7) -> DataFrame:
    """Records per topic and hour estimated from a keyed Bernoulli sample.

    A record is kept by a hash of the seed and its key, so copies and reruns
    agree, and the sample is taken before de-duplication: only the kept
    records are shuffled.
    """
    kept = records.where(sample_fraction(seed, "topic", "partition", "offset") < F.lit(rate))
    rows = distinct_records(kept, "timestamp")
    return rows.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("sampled")).withColumn(
        "estimate", F.col("sampled") / F.lit(rate))
