"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(timestamp_ntz: Column) -> Column:
    """Convert a timestamp without time zone to microseconds since the Unix epoch."""
    seconds = (timestamp_ntz - F.expr(_EPOCH)).cast("decimal(19,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp without time zone. Inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros.cast("bigint")


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
