"""Exact and approximate quantiles.

Spark's exact ``percentile`` collects every distinct value of a group in one task. The exact quantiles
here use iterative histogram refinement instead. The first scan builds a histogram and finds the bin
containing each target rank; each later scan subdivides only those bins, until each holds a single
distinct value. Only counts are shuffled, and a trillion rows usually take three scans.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from dealdesk.functions.literals import double_sql
from dealdesk.operators.sizing import coalesce_for_sketches, join_lookup, pin

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Bins per power of two in the initial histogram. The log scale means no min/max bounds are needed.
CELLS_PER_OCTAVE = 256
# Bins with up to SORTABLE_ROWS rows are split by distinct value, larger ones into SLICES equal-width sub-bins.
SORTABLE_ROWS = 1_000_000
SLICES = 4096
_MAX_BINS_IN_FILTER = 48

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def unpivot_features(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value`` rows so they can be processed in one scan."""
    return df.unpivot(
        list(by),
        [F.col(name).cast("double").alias(name) for name in columns],
        "feature",
        "value",
    )


def _log_scale_bin(value: Column) -> Column:
    # log2 of a positive double is above -1075, so the bins of positive and negative values never overlap.
    return F.coalesce(
        F.signum(value) * F.rint((F.log2(F.abs(value)) + 1100) * CELLS_PER_OCTAVE),
        F.lit(0.0),
    )


def _select_bins_with_ranks(bins_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep sub-bins that contain a target rank. Each parent bin is identified by ``_below``, its preceding row count."""
    cumulative_window = Window.partitionBy(*by, "_below").orderBy("_lo")
    return (
        bins_df.withColumn(
            "_below",
            F.col("_below") + F.sum("_rows").over(cumulative_window) - F.col("_rows"),
        )
        .withColumn(
            "_ranks", F.expr("filter(_ranks, r -> r >= _below AND r < _below + _rows)")
        )
        .filter("size(_ranks) > 0")
        .select(*by, "n_values", "_cell", "_lo", "_hi", "_rows", "_below", "_ranks")
    )


def _bin_stats_exprs() -> list[Column]:
    return [
        F.expr(sql)
        for sql in ("count(*) AS _rows", "min(_value) AS _lo", "max(_value) AS _hi")
    ]


def _build_bin_prefilter(bins: Sequence[Row]) -> str:
    """Build a SQL predicate that drops values outside the bins before the join, or ``true`` if there are too many bins."""
    if len(bins) > _MAX_BINS_IN_FILTER:
        return "true"
    to_literal = double_sql if isinstance(bins[0]["_lo"], float) else "{}L".format
    return " OR ".join(
        f"_value >= {to_literal(row['_lo'])} AND _value <= {to_literal(row['_hi'])}"
        for row in bins
    )


def _refine_bins(
    bins_df: DataFrame, values_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Split bins into sub-bins, count their values and keep the sub-bins that contain a target rank."""
    value_key = F.expr(f"IF(_rows <= {SORTABLE_ROWS}, _value, NULL)")
    sub_bin_index = F.expr(f"floor((_value - _lo) / (_hi - _lo) * {SLICES})")
    matched_df = join_lookup(values_df, bins_df, [*by, "_cell"], "inner").filter(
        "_value BETWEEN _lo AND _hi"
    )
    sub_bins_df = matched_df.groupBy(
        *by, "n_values", "_cell", "_below", "_ranks", sub_bin_index, value_key
    ).agg(*_bin_stats_exprs())
    return _select_bins_with_ranks(sub_bins_df, by)


def order_statistics(
    df: DataFrame, value_col: str, ranks: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the values at the given zero-based ranks within each group, ignoring nulls.

    ``value_col`` must hold integers or non-NaN doubles. ``ranks`` is an array expression that may reference
    the ``by`` columns and ``n_values``, the group size. Returns ``by``, ``n_values``, ``rank``
    and ``value``, omitting ranks that are out of range for a group.
    """
    values_df = df.filter(F.col(value_col).isNotNull()).select(
        *by,
        F.col(value_col).alias("_value"),
        _log_scale_bin(F.col(value_col).cast("double")).alias("_cell"),
    )
    histogram_df = (
        values_df.groupBy(*by, "_cell")
        .agg(*_bin_stats_exprs(), F.lit(0).alias("_below"))
        .withColumn("n_values", F.sum("_rows").over(Window.partitionBy(*by)))
        .withColumn("_ranks", F.array_distinct(ranks))
    )
    bins_df = _select_bins_with_ranks(histogram_df, by)
    has_converged = False
    while not has_converged:
        bins_df = pin(bins_df)
        unresolved_df = bins_df.filter("_lo < _hi")
        largest_bins = unresolved_df.orderBy(F.desc("_rows")).take(
            _MAX_BINS_IN_FILTER + 1
        )
        has_converged = all(row["_rows"] <= SORTABLE_ROWS for row in largest_bins)
        if largest_bins:
            bins_df = _refine_bins(
                unresolved_df, values_df.filter(_build_bin_prefilter(largest_bins)), by
            ).unionByName(bins_df.filter("_lo = _hi"))
    return bins_df.select(
        *by,
        "n_values",
        F.explode_outer("_ranks").alias("rank"),
        F.col("_lo").alias("value"),
    )


def _quantile_position(n_values: Column, probability: float) -> tuple[Column, Column]:
    """Return the integer and fractional parts of ``probability * (n_values - 1)`` without rounding error."""
    ratio = Fraction(probability).limit_denominator(100_000)
    scaled_rank = (n_values - 1) * ratio.numerator
    return (
        F.call_function("div", scaled_rank, F.lit(ratio.denominator)),
        scaled_rank % ratio.denominator / ratio.denominator,
    )


def interpolate(below: Column, above: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``below`` to ``above`` by ``fraction``."""
    return F.when((fraction == 0) | (below == above), below).otherwise(
        below + (above - below) * fraction
    )


def group_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    between: Callable[[Column, Column, Column], Column] = interpolate,
    only_where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per non-empty group with ``by``, ``n_values`` and an exact quantile per named probability.

    A quantile named in ``only_where`` is computed only for groups that meet its condition.
    """
    positions = {
        name: _quantile_position(F.col("n_values"), probability)
        for name, probability in probabilities.items()
    }
    for name, condition in (only_where or {}).items():
        positions[name] = F.when(condition, positions[name][0]), positions[name][1]
    target_ranks = F.array(
        *[rank + offset for rank, _ in positions.values() for offset in (0, 1)]
    )
    order_stats_df = order_statistics(df, value_col, target_ranks, by)
    value_by_rank = F.col("_at_rank")
    return (
        order_stats_df.groupBy(*by, "n_values")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias(
                "_at_rank"
            )
        )
        .select(
            *by,
            "n_values",
            *[
                between(value_by_rank[rank], value_by_rank[rank + 1], fraction).alias(
                    name
                )
                for name, (rank, fraction) in positions.items()
            ],
        )
    )


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    exact: bool = True,
    only_where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute quantiles of several columns, returning ``by``, ``feature``, ``n_values`` and a column per named probability.

    Null and NaN are ignored. Exact quantiles interpolate linearly between adjacent values. Approximate quantiles
    take a single scan and return values present in the column. See :func:`group_quantiles` for ``only_where``.
    """
    values_df = unpivot_features(df, columns, by).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    if exact:
        return group_quantiles(
            values_df, "value", probabilities, [*by, "feature"], only_where=only_where
        )
    approx_quantiles = F.percentile_approx(
        "value", list(probabilities.values()), SKETCH_ACCURACY
    )
    estimates = [
        approx_quantiles[i].alias(name) for i, name in enumerate(probabilities)
    ]
    return (
        coalesce_for_sketches(values_df)
        .groupBy(*by, "feature")
        .agg(F.count("*").alias("n_values"), *estimates)
    )
