"""Correcting message times of producers whose clocks run wrong.

A partition's offsets rise as the bus takes messages in, so a record's
neighbours tell about when it was sent, whatever its own clock said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_TARGET_ROWS, with_row_number
from tidemark.operators.records import distinct_records, of_topic
from tidemark.plans.receipts import successes
from tidemark.schemas import ACTIONS_TOPIC, RECORD_KEY
from tidemark.session import shared_dir


def lower_median(values: Column) -> Column:
    """Middle value of an array, the lower one of two; null for an empty array."""
    return F.get(F.sort_array(values), F.floor((F.size(values) + 1) / 2).cast("int") - 1)


def with_neighbour_median(records: DataFrame, reach: int = 10, block: int = 1_000_000,
                          target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``usual``: the median time (microseconds) of the ``reach`` records before and after each one.

    A partition is cut into blocks of ``block`` records, at least ``reach``;
    records near a border are copied into the next block, so that every window is complete.
    """
    numbered = with_row_number(records, ["partition"], ["offset"], F.col("offset"), "_n", target_rows)
    place = F.col("_n") - 1
    own = F.floor(place / block)
    copies = F.array_distinct(F.array(own, F.floor((place - reach) / block), F.floor((place + reach) / block)))
    spread = numbered.withColumn("_own", own).withColumn("_block", F.explode(copies)).withColumn("_at", F.unix_micros("timestamp"))
    order = Window.partitionBy("partition", "_block").orderBy("_n")
    around = F.concat(F.collect_list("_at").over(order.rowsBetween(-reach, -1)), F.collect_list("_at").over(order.rowsBetween(1, reach)))
    return (spread.withColumn("_around", around).where("_own = _block")
            .withColumn("usual", lower_median(F.col("_around"))).select(*records.columns, "usual"))


def corrected_record_times(records: DataFrame, receipts: DataFrame, block: int = 1_000_000,
                           target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each action record with its time less its producer's clock error.

    The error is the median of how far the producer's records lie from their
    neighbours. Producers are found in the delivery log; records without one keep their time.
    """
    rows = distinct_records(of_topic(records, ACTIONS_TOPIC), "timestamp")
    senders = successes(receipts, "producer_id", *RECORD_KEY).groupBy(*RECORD_KEY).agg(F.min("producer_id").alias("producer_id"))
    shared_dir(records.sparkSession)  # makes sure checkpoint() has its shared folder
    lags = (with_neighbour_median(rows, block=block, target_rows=target_rows).join(senders, RECORD_KEY, "left")
            .withColumn("_lag", F.unix_micros("timestamp") - F.col("usual")).drop("usual").checkpoint())
    known = lags.where("producer_id is not null and _lag is not null").select("producer_id", "partition", "offset", "_lag")
    ranked = with_row_number(known, ["producer_id"], ["_lag", "partition", "offset"], F.col("_lag"), "_n", target_rows)
    middle = known.groupBy("producer_id").agg(F.floor((F.count("*") + 1) / 2).alias("_n"))
    errors = ranked.join(middle, ["producer_id", "_n"]).select("producer_id", F.col("_lag").alias("_error"))
    exact = F.timestamp_micros(F.unix_micros("timestamp") - F.coalesce("_error", F.lit(0)))
    return lags.join(errors, "producer_id", "left").select("partition", "offset", "producer_id", "timestamp", exact.alias("corrected_timestamp"))
