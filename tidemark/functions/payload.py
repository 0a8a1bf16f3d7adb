"""Parsing of message bodies.

The payload rules, shared by every query that reads a body:

* the body is the message value decoded as UTF-8 JSON;
* ``id`` is the ``"id"`` member when it is a whole number within signed
  64 bits; quoted, fractional, exponent, over-range and null values give
  null;
* ``action`` is the ``"action"`` member: a string is kept exactly (escapes
  decoded, case, blanks and Unicode untouched); a number, boolean, object
  or array is kept as its compact JSON text; missing or null gives null;
* member names are case-sensitive, extra members are ignored, a repeated
  member takes its last value and text after the closing brace is ignored;
* a null, empty, truncated, non-object or otherwise unparseable body gives
  both fields null, and the record is kept.

Spark's ``from_json`` with a declared schema and strict JSON options does
nearly all of this inside the JVM. Two corner cases need a second look,
and both are limited to the rare rows where they can occur so the common
path stays a single typed parse:

* a repeated ``id`` member whose last value is not an integer keeps the
  earlier integer in a typed parse; rows whose body names ``"id"`` twice
  or has escapes are re-read with a ``variant`` field that records the last value's type;
* a 20-digit number as ``action`` renders as text that looks like a valid
  action code; such rows are re-read to learn whether it was a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark import schemas

# Strict JSON: no single quotes, no NaN/Infinity, no comments, no leading
# zeros (the last two are Spark's defaults already).
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def body_text(value: Column) -> Column:
    """Message value as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _variant_field(body: Column, name: str) -> Column:
    parsed = F.from_json(body, f"`{name}` variant", JSON_OPTIONS)
    return parsed.getField(name)


def parse_payload(value: Column) -> Column:
    """``struct<id bigint, action string>`` of a message value (binary or text)."""
    body = body_text(value)
    typed = F.from_json(body, schemas.PAYLOAD, JSON_OPTIONS)
    typed_id = typed.getField("id")
    # Only bodies that name "id" twice, perhaps with an escape, can disagree with the typed parse.
    first = F.position(F.lit('"id"'), body)
    repeated_id = (((first > 0) & (F.position(F.lit('"id"'), body, first + 1) > 0))
                   | F.contains(body, F.lit("\\u00")))
    last_id = _variant_field(body, "id")
    checked_id = (
        F.when(~repeated_id | typed_id.isNull(), typed_id)
        .when(F.schema_of_variant(last_id).isin(*_INTEGER_VARIANT_TYPES), typed_id)
    )
    return F.struct(checked_id.alias("id"), typed.getField("action").alias("action"))


ACTION_CODE_PATTERN = r"\A[A-Z0-9]{20}\z"


def is_action_code(value: Column, action: Column) -> Column:
    """Whether ``action`` is a JSON string of exactly 20 characters A-Z, 0-9.

    A number renders as digits, so an all-digit code is re-read to check
    that the member really was a string; other rows skip that parse.
    """
    shaped = F.coalesce(action.rlike(ACTION_CODE_PATTERN), F.lit(False))
    all_digits = action.rlike(r"^[0-9]+$")
    from_string = F.schema_of_variant(_variant_field(body_text(value), "action")) == "STRING"
    return F.when(~shaped, F.lit(False)).when(~all_digits, F.lit(True)).otherwise(
        F.coalesce(from_string, F.lit(False)))


def _typed_member(member: Column, types: tuple[str, ...], target: str) -> Column:
    return F.when(F.schema_of_variant(member).isin(*types),
                  F.variant_get(member, "$", target))


def parse_heartbeat(value: Column) -> Column:
    """``struct<service string, status string, seq bigint>`` of a heartbeat body.

    Each member keeps its value only when it has the declared JSON type; a
    member of another type, or an unparseable body, gives null.
    """
    parsed = F.from_json(body_text(value),
                         "service variant, status variant, seq variant", JSON_OPTIONS)
    return F.struct(
        _typed_member(parsed.getField("service"), ("STRING",), "string").alias("service"),
        _typed_member(parsed.getField("status"), ("STRING",), "string").alias("status"),
        _typed_member(parsed.getField("seq"), _INTEGER_VARIANT_TYPES, "bigint").alias("seq"),
    )
