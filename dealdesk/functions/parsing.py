"""Strict parsing of exported strings into numbers and timestamps. Malformed input yields null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealdesk.functions.numeric import finite_or_null

# Spark's casts are more lenient than these patterns, accepting values such as '7d', 'inf' or a bare year.
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"\A(?:\d\d?/\d\d?/{_YEAR_PATTERN}|{_YEAR_PATTERN}-\d\d-\d\d)(?: \d\d?:\d\d(?::\d\d)?)?\z"


def parse_number(text: Column) -> Column:
    """Parse a trimmed decimal string, with optional sign and exponent, as a finite double."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column, to: str = "int") -> Column:
    """Parse a trimmed string such as '41', '41.0' or '4e1' as an integer, or null if fractional or out of range."""
    number = text.try_cast("double")
    integer = number.try_cast(to)
    if to == "bigint":
        # Doubles lose integer precision from 2^53 upward.
        magnitude = F.abs(number)
        exact = text.try_cast("decimal(38, 18)")
        integer = F.when(magnitude < 2.0**53, integer).when(
            (magnitude < 1e19) & (exact % 1 == 0), exact.try_cast(to)
        )
    return F.when(text.rlike(_NUMBER_PATTERN) & (number == F.rint(number)), integer)


def parse_timestamp(text: Column) -> Column:
    """Parse trimmed ``M/d/yyyy`` or ``yyyy-MM-dd``, with optional `` H:mm`` or `` H:mm:ss``, as ``timestamp_ntz``."""
    year_first = F.regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return F.when(text.rlike(_DATE_PATTERN), year_first.try_cast("timestamp_ntz"))
