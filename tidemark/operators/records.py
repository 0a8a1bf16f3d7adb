"""Record-level steps on envelope rows: topic selection, de-duplication, parsing.

A record is identified by ``(topic, partition, offset)``. Overlapping
exports put identical copies of a record in the dump; every report counts a
record once.

De-duplication is the first shuffle of most plans, so it is built to stay
cheap at scale:

* callers project the columns they need *before* de-duplicating (bodies are
  parsed into a few small columns first), so the shuffle carries ids and
  codes rather than whole message bodies;
* ``dropDuplicates`` becomes a hash aggregate with a map-side partial step,
  so copies collapse inside each input task before the exchange -- a record
  copied a million times still sends one row per map task;
* the exchange hashes the full record key, which is unique per record, so
  no reducer receives more than its share even when one topic partition
  holds most of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payload import parse_payload
from tidemark.schemas import ACTIONS_TOPIC, RECORD_KEY


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic; the filter is pushed into the Parquet scan."""
    return records.where(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per record, keeping the record key plus ``columns``.

    Copies are identical in every column, so which copy survives does not
    matter. With no ``columns`` all envelope columns are kept.
    """
    keep = list(dict.fromkeys([*RECORD_KEY, *columns])) if columns else records.columns
    return records.select(*keep).dropDuplicates(RECORD_KEY)


def with_payload(records: DataFrame) -> DataFrame:
    """Add ``id`` and ``action`` parsed from ``value`` by the payload rules."""
    parsed = parse_payload(F.col("value"))
    return records.withColumn("_payload", parsed).select(
        "*", F.col("_payload.id").alias("id"), F.col("_payload.action").alias("action")
    ).drop("_payload")


def action_events(records: DataFrame, *columns: str, topic: str = ACTIONS_TOPIC,
                  keep: Column | None = None) -> DataFrame:
    """Distinct records of the actions topic with parsed ``id``/``action``.

    Output columns are the record key, then ``columns`` drawn from the
    envelope and from the parsed payload (``id``, ``action``). Bodies are
    parsed before the de-duplicating shuffle so only small columns move.
    ``keep`` is a row predicate on the output. It is applied after the
    shuffle: Catalyst would push an earlier filter below the parse by
    copying the parse expression, which parses every body twice.
    """
    wanted = list(dict.fromkeys(columns or ("timestamp", "id", "action")))
    rows = distinct_records(with_payload(of_topic(records, topic)), *wanted)
    return rows if keep is None else rows.where(keep)
