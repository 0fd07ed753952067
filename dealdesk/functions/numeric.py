"""Numeric expressions with explicit handling of null, NaN and infinity."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and +/-infinity, and null for null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even at ``decimals`` places by scaling, rounding and rescaling in double precision."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the expressions row-wise, returning 0 if there are none."""
    return reduce(operator.add, terms, F.lit(0.0))


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy a condition."""
    return F.avg(condition.cast("int"))
