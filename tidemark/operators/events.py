"""Event transforms that work on tables and on streaming DataFrames alike.

These are the steps of the consumer: decode the envelope, parse the body,
flatten the payload, count per key and enrich from the user lookup. None of
them triggers a job, so they compose into one plan on either kind of input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.payload import JSON_OPTIONS, parse_payload
from tidemark.functions.text import utc_text, utf8_text
from tidemark.operators.joins import enrich

ENRICHED_EVENT_COLUMNS = ["user_name", "user_age", "action", "timestamp"]
ENRICHED_COUNT_COLUMNS = ["user_name", "user_age", "count"]


def decode_envelope(envelope: DataFrame) -> DataFrame:
    """Record time as UTC text and the body as UTF-8 text."""
    return envelope.select(utc_text(F.col("timestamp")).alias("timestamp"),
                           utf8_text(F.col("value")).alias("value"))


def parse_json(df: DataFrame, column: str = "value", schema: StructType | None = None,
               alias: str = "payload") -> DataFrame:
    """Add a struct parsed from a JSON column against a declared schema.

    With no schema the column is read by the payload rules (``id``,
    ``action``). Unparseable text gives nulls and the row is kept.
    """
    if schema is None:
        parsed = parse_payload(F.col(column))
    else:
        parsed = F.from_json(F.col(column), schema, JSON_OPTIONS)
    return df.withColumn(alias, parsed)


def flatten_struct(df: DataFrame, struct: str = "payload",
                   keep: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Lift a struct's fields to top-level columns next to ``keep``."""
    return df.select(*keep, f"{struct}.*")


def encode_json(df: DataFrame, columns: Sequence[str] = ("id", "action")) -> DataFrame:
    """One UTF-8 JSON object per row, as a binary ``value`` column.

    Null fields are written as JSON nulls rather than dropped.
    """
    body = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return df.select(body.cast("binary").alias("value"))


def running_count(events: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """``COUNT(*)`` per key; on a stream the counts accumulate in state."""
    return events.groupBy(*keys).count()


def enrich_events(events: DataFrame, users: DataFrame, key: str = "id",
                  timestamp_text: bool = True) -> DataFrame:
    """Each event left-joined to every lookup row with its key, key dropped."""
    joined = enrich(events, users, on=key, how="left")
    ts = utc_text(F.col("timestamp")) if timestamp_text else F.col("timestamp")
    return joined.select("user_name", "user_age", "action", ts.alias("timestamp"))


def enrich_counts(counts: DataFrame, users: DataFrame, key: str = "id",
                  keep_key: bool = False) -> DataFrame:
    """Counts left-joined to the lookup after aggregation.

    Grouping comes first, so distinct unknown ids stay separate rows of
    ``(null, null, count)``.
    """
    joined = enrich(counts, users, on=key, how="left")
    cols = ([key] if keep_key else []) + ENRICHED_COUNT_COLUMNS
    return joined.select(*cols)
