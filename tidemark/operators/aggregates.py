"""Aggregation helpers: whole-table totals as scalar subqueries, time differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach each column of a one-row global aggregate to every row of ``df``.

    The row becomes one scalar subquery: Spark runs the aggregate once and
    uses its value in the projection, without a join. When ``totals`` is
    derived from ``df``, the shared exchange is reused rather than rebuilt.
    """
    row = totals.select(F.struct(*totals.columns).alias("_totals")).scalar()
    return df.select("*", *[row.getField(name).alias(name) for name in totals.columns])


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000.0)


_MICROS_PER = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _floor_micros(ts: Column, unit: str) -> Column:
    step = _MICROS_PER[unit]
    return F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step)


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session zone."""
    return F.timestamp_micros(_floor_micros(ts, "hour"))


def utc_minute(ts: Column) -> Column:
    """Timestamp truncated to its UTC minute, whatever the session zone."""
    return F.timestamp_micros(_floor_micros(ts, "minute"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER["day"])).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day, 0-23."""
    return (F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER["hour"])) % 24).cast("int")


def utc_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and ISO strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)
