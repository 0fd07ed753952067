"""Assign values to bins using the same bin edges that are displayed in reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.operators.sizing import attach_summary, pin

# Padding for the outer bin edges, as a fraction of the column's range (or of its value, if constant).
_EDGE_MARGIN = 0.001


def with_bin_number(
    df: DataFrame,
    value_col: str,
    edge_fn: Callable[[Column], Column],
    bins: int,
    right_closed: bool,
) -> DataFrame:
    """Add ``bin_no``, the zero-based bin index, using the ascending interior edges 1 to ``bins - 1``.

    Uses a binary search over the edges, with one projection per step, because dividing by the bin
    width could assign values that fall exactly on an edge to either adjacent bin.
    """
    value = F.col(value_col)
    df = df.withColumn("bin_no", F.lit(0))
    for power in reversed(range((bins - 1).bit_length())):
        candidate_bin = F.col("bin_no") + 2**power
        is_past_edge = (
            edge_fn(candidate_bin) < value
            if right_closed
            else edge_fn(candidate_bin) <= value
        )
        df = df.withColumn(
            "bin_no",
            F.when((candidate_bin < bins) & is_past_edge, candidate_bin).otherwise(
                F.col("bin_no")
            ),
        )
    return df


def even_edge(number: Column) -> Column:
    """Return the equal-width bin edge at index ``number``. Requires ``lo`` and ``width`` columns."""
    return F.col("lo") + number * F.col("width")


def fill_missing_bins(
    per_bin_df: DataFrame, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and ``bin_no``, adding missing bins with null measures."""
    measure_cols = [name for name in per_bin_df.columns if name not in (*by, "bin_no")]
    measures_by_bin = F.map_from_entries(
        F.collect_list(F.struct("bin_no", F.struct(*measure_cols)))
    )
    return (
        per_bin_df.groupBy(*by)
        .agg(measures_by_bin.alias("_bins"))
        .filter("size(_bins) > 0")
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(*by, "bin_no", F.col("_bins")[F.col("bin_no")].alias("_bin"))
        .select(*by, "bin_no", "_bin.*")
    )


def aggregate_by_bin(
    df: DataFrame,
    value_col: str,
    measures: Sequence[Column],
    bins: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over equal-width, right-closed bins between each group's min and max of ``value_col``.

    Returns ``by``, ``bin_no``, ``bin_lo``, ``bin_hi`` and the measures, which are null for empty bins.
    The lowest edge is reported slightly below the minimum, since the first bin includes the minimum.
    """
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    padding = (
        F.when(min_value != max_value, 0.0)
        .when(min_value == 0, _EDGE_MARGIN)
        .otherwise(F.abs(min_value) * _EDGE_MARGIN)
    )
    bounds_df = pin(
        df.groupBy(*by).agg(
            (min_value - padding).alias("lo"),
            (((max_value + padding) - (min_value - padding)) / bins).alias("width"),
            ((max_value - min_value) * _EDGE_MARGIN).alias("margin"),
        )
    )
    non_null_df = df.filter(F.col(value_col).isNotNull())
    binned_df = with_bin_number(
        attach_summary(non_null_df, bounds_df, by),
        value_col,
        even_edge,
        bins,
        right_closed=True,
    )
    per_bin_df = fill_missing_bins(
        binned_df.groupBy(*by, "bin_no").agg(*measures), bins, by
    )
    bin_no = F.col("bin_no")
    return attach_summary(per_bin_df, bounds_df, by).select(
        *by,
        "bin_no",
        (even_edge(bin_no) - F.when(bin_no == 0, F.col("margin")).otherwise(0.0)).alias(
            "bin_lo"
        ),
        even_edge(bin_no + 1).alias("bin_hi"),
        *per_bin_df.columns[len(by) + 1 :],
    )
