"""Column profiling and summary statistics. The number of scans is independent of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from dealdesk.functions.numeric import finite_or_null, nan_to_null
from dealdesk.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from dealdesk.operators.columns import columns_of_type
from dealdesk.operators.ordering import with_rank
from dealdesk.operators.quantiles import QUARTILES, group_quantiles, quantiles
from dealdesk.operators.sizing import (
    attach_summary,
    coalesce_for_sketches,
    create_local_dataframe,
)

# These sketch sizes give about 0.6% error on distinct counts, and a frequency error of at most 0.1% of the value count.
_DISTINCT_SKETCH_BITS = 15
_MAX_TRACKED_VALUES = 4096


def aggregate_per_column(
    df: DataFrame, name_col: str, aggs_by_column: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute named aggregates for several columns in one scan, and return a row for each column."""
    row_structs = [
        F.struct(
            F.lit(column).alias(name_col),
            *[expr.alias(name) for name, expr in aggs.items()],
        )
        for column, aggs in aggs_by_column.items()
    ]
    return df.agg(F.array(*row_structs).alias("_rows")).select(F.inline("_rows"))


def non_null_count_exprs(df: DataFrame) -> list[Column]:
    """Return the aggregates used by :func:`null_profile`: the row count and each column's non-null, non-NaN count."""
    float_cols = columns_of_type(df, DoubleType, FloatType)
    non_null_counts = [
        F.count(nan_to_null(F.col(name)) if name in float_cols else name)
        for name in df.columns
    ]
    return [
        F.count("*").alias("rows"),
        *[count.alias(f"filled_{i}") for i, count in enumerate(non_null_counts)],
    ]


def null_profile(df: DataFrame, counts: Mapping[str, int] | None = None) -> DataFrame:
    """Return each column's data type and missing-value count, ranked by most missing first.

    If :func:`non_null_count_exprs` was observed during an earlier job, pass the result as ``counts`` to avoid a scan.
    """
    counts = counts or df.agg(*non_null_count_exprs(df)).first().asDict()
    sorted_stats = sorted(
        (counts[f"filled_{i}"], *field) for i, field in enumerate(df.dtypes)
    )
    rows = [
        (counts["rows"], *stats, rank) for rank, stats in enumerate(sorted_stats, 1)
    ]
    schema = "n_rows bigint, n_filled bigint, column_name string, data_type string, missing_rank int"
    return create_local_dataframe(df.sparkSession, rows, schema).selectExpr(
        "column_name",
        "data_type",
        "n_rows",
        "n_filled",
        "n_rows - n_filled AS n_missing",
        "try_divide(n_rows - n_filled, n_rows) AS missing_fraction",
        "missing_rank",
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each column's finite values."""
    finite_df = df.select(
        *[finite_or_null(F.col(name).cast("double")).alias(name) for name in columns]
    )
    agg_funcs = {
        "n_values": F.count,
        "mean_value": F.avg,
        "std_value": F.std,
        "min_value": F.min,
        "max_value": F.max,
    }
    stats_df = aggregate_per_column(
        finite_df,
        "feature",
        {
            column: {name: agg_func(column) for name, agg_func in agg_funcs.items()}
            for column in columns
        },
    )
    quartiles_df = quantiles(finite_df, columns, QUARTILES, exact=exact).drop(
        "n_values"
    )
    return attach_summary(stats_df, quartiles_df, ["feature"]).selectExpr(
        "feature AS column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def pad_column_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a zero ``count`` row for each ``column_name`` so that empty columns still appear in the output."""
    zeros_df = create_local_dataframe(
        counts_df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count bigint",
    )
    return counts_df.unionByName(zeros_df, allowMissingColumns=True)


def mode_with_count(
    value_col: str, where: Column | None = None
) -> tuple[Column, Column]:
    """Return aggregates for the mode and its frequency from a ``count`` column. Ties resolve to the smallest value."""
    is_eligible = F.col(value_col).isNotNull() if where is None else where
    mode_struct = F.min(
        F.when(is_eligible, F.struct((-F.col("count")).alias("rarity"), value_col))
    )
    return mode_struct[value_col], F.coalesce(-mode_struct["rarity"], F.lit(0))


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, exact distinct count and mode of each string column, ignoring nulls."""
    counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    top_value, top_count = mode_with_count("value")
    return (
        pad_column_counts(counts_df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_values"),
            F.count("value").alias("n_unique"),
            top_value.alias("top_value"),
            top_count.alias("top_count"),
        )
    )


def sketch_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate :func:`describe_categorical`, shuffling fixed-size sketches instead of values."""
    aggs_by_column = {}
    for name in columns:
        # The top-k sketch counts null as a value, and returns nothing if no frequency exceeds its error bound.
        top_entry = F.expr(
            f"get(filter(approx_top_k(`{name}`, 2, {_MAX_TRACKED_VALUES}), top -> top.item IS NOT NULL), 0)"
        )
        # Hash first so the distinct count includes empty strings, which the HLL sketch would skip.
        hll_sketch = F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _DISTINCT_SKETCH_BITS
        )
        aggs_by_column[name] = {
            "n_values": F.count(name),
            "n_unique": F.hll_sketch_estimate(hll_sketch),
            "top_value": F.coalesce(top_entry["item"], F.min(name)),
            "top_count": F.coalesce(
                top_entry["count"], F.least(F.count(name), F.lit(1))
            ),
        }
    return aggregate_per_column(
        coalesce_for_sketches(df), "column_name", aggs_by_column
    )


def _round_to_second(total_micros: Column, count: Column) -> Column:
    """Return ``total_micros / count`` as a timestamp, rounded half up to a second without casting to double."""
    divisor = count.cast("decimal(25,0)") * MICROS_PER_SECOND
    shifted_micros = total_micros + F.call_function("div", divisor, F.lit(2))
    return from_micros(
        F.call_function(
            "div", shifted_micros - F.pmod(shifted_micros, divisor), divisor
        )
        * MICROS_PER_SECOND
    )


def _interpolate_micros(below: Column, above: Column, fraction: Column) -> Column:
    return below + F.coalesce(
        F.floor((above - below) * fraction.cast("decimal(7,6)")).cast("bigint"),
        F.lit(0),
    )


def describe_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Summarize a timezone-naive timestamp column in one row: counts, range, and quartiles and mean to the nearest second."""
    timestamps_df = df.select(column, to_micros(F.col(column)).alias("micros"))
    stats_df = timestamps_df.agg(
        F.count(column).alias("n_values"),
        F.count_if(F.col(column).isNull()).alias("n_missing"),
        F.min(column).alias("first_date"),
        F.max(column).alias("last_date"),
        F.sum(F.col("micros").cast("decimal(20,0)")).alias("total"),
    )
    quartiles_df = group_quantiles(
        timestamps_df, "micros", QUARTILES, between=_interpolate_micros
    ).drop("n_values")
    return attach_summary(stats_df, quartiles_df).select(
        "n_values",
        "n_missing",
        "first_date",
        *[_round_to_second(F.col(name), F.lit(1)).alias(name) for name in QUARTILES],
        "last_date",
        _round_to_second(F.col("total"), F.nullifzero("n_values")).alias("mean_date"),
    )


def value_counts(df: DataFrame, *columns: str, count_name: str = "n_rows") -> DataFrame:
    """Count rows per value, including null, and add ``frequency_rank`` ordered by descending count, then value."""
    counts_df = df.groupBy(*columns).agg(F.count("*").alias(count_name))
    return with_rank(
        counts_df, "frequency_rank", F.desc(count_name), *map(F.asc_nulls_last, columns)
    )


def pricing_summary(deals_df: DataFrame, by: str) -> DataFrame:
    """Compute deal count, closed rate, discount outliers and price ratio range per group and overall (null ``by``)."""
    price_ratio = F.try_divide("priceeach", "msrp")
    # The null placeholder is not counted as a deal, but makes the rollup emit a grand total even for empty input.
    placeholder_df = create_local_dataframe(
        deals_df.sparkSession, [(None,)], "is_closed int"
    )
    return (
        deals_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(by)
        .agg(
            F.count("is_closed").alias("n_deals"),
            F.avg("is_closed").alias("closed_rate"),
            F.count_if(F.col("discount_outlier_flag") == 1).alias("n_outliers"),
            F.min(price_ratio).alias("min_ratio"),
            F.max(price_ratio).alias("max_ratio"),
        )
        .filter((F.col("n_deals") > 0) | (F.grouping(by) == 1))
    )
