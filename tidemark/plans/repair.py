"""Second reading of quarantined messages, for those that only lack proper form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import ACTION_CODE_PATTERN
from tidemark.plans.payloads import VALID, split_valid
from tidemark.streaming.run import committed_attempt, write_attempt

REPAIRED = "partition int, offset long, timestamp timestamp, body string, reason string, repaired boolean, id long, action string"


def lenient_payload(body: Column) -> Column:
    """``struct<id string, action string>`` of a JSON object, read with allowances.

    Member names may differ in the case of letters when no name fits exactly;
    an id may be quoted; an action's white space at the ends goes and its
    letters become capitals. An action that isn't a string is null.
    """
    # All in one function, so that it reaches workers as a whole.
    def read(texts: pd.Series) -> pd.DataFrame:
        import json
        import re

        def no_constant(name):
            raise ValueError(name)

        decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: ("object", pairs), parse_constant=no_constant)
        upper = {code: code - 32 for code in range(ord("a"), ord("z") + 1)}

        def member(pairs, name):
            exact = [value for key, value in pairs if key == name]
            alike = [value for key, value in pairs if key.translate(upper) == name.upper()]
            return (exact or alike or [None])[-1]

        def payload(text):
            try:
                kind, pairs = decoder.raw_decode(text.strip(" \t\r\n"))[0]
                assert kind == "object"
            except (ValueError, TypeError, AttributeError, AssertionError, RecursionError):
                return None, None
            number, action = member(pairs, "id"), member(pairs, "action")
            if isinstance(number, str) and re.fullmatch("-?[0-9]{1,4000}", number.strip(" \t\r\n")):
                number = int(number.strip(" \t\r\n"))
            known = type(number) is int and -2**63 <= number < 2**63
            return str(number) if known else None, action.strip(" \t\r\n").translate(upper) if isinstance(action, str) else None

        return pd.DataFrame([payload(text) for text in texts], columns=["id", "action"], dtype=object)

    return F.pandas_udf(read, "id string, action string")(body)


def repaired_messages(quarantine: DataFrame) -> DataFrame:
    """Quarantined messages with ``repaired`` and, where that is true, their ``id`` and ``action``."""
    read = quarantine.withColumn("_read", lenient_payload(F.col("body")))
    good = F.coalesce(F.col("_read.id").isNotNull() & F.col("_read.action").rlike(ACTION_CODE_PATTERN), F.lit(False))
    return (read.withColumn("repaired", good)
            .select(*quarantine.columns, "repaired", F.when(F.col("repaired"), F.col("_read.id").cast("long")).alias("id"),
                    F.when(F.col("repaired"), F.col("_read.action")).alias("action")))


def message_tables(spark: SparkSession, folder: str, valid: DataFrame, quarantine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid and the quarantined messages as the newest repair in ``folder`` leaves them."""
    path = committed_attempt(spark, folder, "repair")
    if path is None:
        return valid, quarantine
    read = spark.read.schema(REPAIRED).parquet(path)
    return (valid.unionByName(read.where("repaired").select(*VALID.names)),
            read.where("not repaired").select(*quarantine.columns))


def repair_quarantine(records: DataFrame, folder: str, number: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the messages, repair the quarantined ones, and return the outcome and both tables.

    A repair is one write: until it has ended, both tables are as before, and
    then each repaired message has moved. Valid messages aren't written again.
    """
    spark = records.sparkSession
    valid, quarantine = split_valid(records, f"{folder}/split")
    write_attempt(repaired_messages(quarantine), folder, "repair", number)
    outcome = spark.read.schema(REPAIRED).parquet(committed_attempt(spark, folder, "repair"))
    return outcome.select("partition", "offset", "repaired", "id", "action"), *message_tables(spark, folder, valid, quarantine)
