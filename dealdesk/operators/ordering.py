"""Row numbers and running aggregates that avoid sorting a whole table or group in a single task.

The sort key is partitioned into ranges of similar size. A window runs within each range, and the offset
from preceding ranges is joined in from a small table of per-range totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealdesk.operators.sizing import is_small, pin
from dealdesk.session import materialize

ROWS_PER_RANGE = 50_000
MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 100


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be computed by combining partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum over preceding rows, which is null if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum over preceding rows, which is null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def _range_count(n_rows: int) -> int:
    return min(math.ceil(n_rows / ROWS_PER_RANGE), MAX_RANGES)


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return boundaries that split a numeric column into similar-sized ranges, or ``[]`` if one range is enough."""
    n_rows = df.count()
    if (n_ranges := _range_count(n_rows)) <= 1:
        return []
    sample_df = df.select(column).sample(
        min(1.0, _SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0
    )
    return sorted(
        set(
            sample_df.approxQuantile(
                column, [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges
            )
        )
    )


def uniform_range_boundaries(n_rows: int) -> list[float]:
    """Return boundaries like :func:`compute_range_boundaries` for uniformly distributed bigints, without a scan."""
    n_ranges = _range_count(n_rows)
    return [(i / n_ranges - 0.5) * 2.0**64 for i in range(1, n_ranges)]


def with_range_id(
    df: DataFrame, column: str, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Bucket a numeric column by ``boundaries`` and add the range ID as ``output_col``."""
    if not boundaries:
        return df.withColumn(output_col, F.lit(0.0))
    return Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol=output_col
    ).transform(df)


def with_running_aggregates(
    df: DataFrame,
    order_col: str,
    boundaries: Sequence[float],
    columns: Mapping[str, RunningAggregate],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``order_col`` must be numeric, non-null and unique within a group. ``boundaries`` only affect
    partitioning, so they may come from any table with a similar distribution, such as an aggregation's input.
    """

    def aggregate_preceding(
        value_exprs: Mapping[str, Column], partition_cols: Sequence[str], sort_col: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: columns[name].aggregate(value).over(window)
            for name, value in value_exprs.items()
        }

    value_exprs = {name: running_agg.value for name, running_agg in columns.items()}
    if not boundaries:
        return df.withColumns(aggregate_preceding(value_exprs, by, order_col))

    # A single struct key lets the window and the join share a shuffle, and makes the join null-safe.
    partition_key = F.struct(*by, "_range").alias("_part")
    bucketed_df = with_range_id(df, order_col, boundaries, "_range")
    totals_df = bucketed_df.groupBy(*by, "_range").agg(
        *[columns[name].aggregate(value_exprs[name]).alias(name) for name in columns]
    )
    offset_exprs = aggregate_preceding(
        {name: F.col(name) for name in columns}, by, "_range"
    )
    offsets_df = totals_df.select(
        partition_key,
        *[value.alias(f"_carry_{name}") for name, value in offset_exprs.items()],
    )
    return (
        bucketed_df.select("*", partition_key)
        .withColumns(aggregate_preceding(value_exprs, ["_part"], order_col))
        .join(offsets_df, "_part")
        .select(
            *df.columns,
            *[
                running_agg.combine(F.col(f"_carry_{name}"), F.col(name)).alias(name)
                for name, running_agg in columns.items()
            ],
        )
    )


def with_row_index(
    df: DataFrame,
    order_col: str,
    output_col: str,
    boundaries: Sequence[float] | None = None,
) -> DataFrame:
    """Add a zero-based row index, ordered by a unique numeric column."""
    boundaries = (
        compute_range_boundaries(df, order_col) if boundaries is None else boundaries
    )
    indexed_df = with_running_aggregates(
        df, order_col, boundaries, {output_col: running_sum(F.lit(1))}
    )
    return indexed_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def with_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a one-based row number for any sort order. Sorted rows are materialized first to keep their order stable."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_order", F.monotonically_increasing_id())
    )
    return (
        with_row_index(sorted_df, "_order", output_col)
        .withColumn(output_col, F.col(output_col) + 1)
        .drop("_order")
    )


def with_rank(
    summary_df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a one-based row number to a summary, using a single-partition window if the summary is small."""
    summary_df = pin(summary_df)
    if is_small(summary_df):
        return summary_df.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order_by))
        )
    return with_row_number(summary_df, output_col, *order_by).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def top_k(df: DataFrame, k: int, output_col: str, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows in sort order, numbered from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )
