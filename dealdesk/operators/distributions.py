"""Histogram and box plot statistics for features before and after standardization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealdesk.operators.binning import even_edge, with_bin_number, fill_missing_bins
from dealdesk.operators.encoding import fit_scales, scale_aggregates, standardize
from dealdesk.operators.profiling import describe_numeric, aggregate_per_column
from dealdesk.operators.quantiles import QUARTILES, quantiles, unpivot_features
from dealdesk.operators.sizing import attach_summary, join_lookup, pin

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

# Magnitudes below this are floating-point noise, such as sin(pi) in the cyclical encoding of June.
_EPSILON = 1e-9


def _compute_feature_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each feature's minimum (``least``), maximum (``most``), and the ``mean`` and ``deviation`` for scaling."""
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    statistics = {
        name: {"least": F.min(name), "most": F.max(name), **scale_aggregates(name)}
        for name in columns
    }
    return pin(aggregate_per_column(numeric_df, "feature", statistics))


def _z_score(value: Column) -> Column:
    return (value - F.col("mean")) / F.col("deviation")


def _bin_layout(min_value: Column, max_value: Column, bins: int) -> list[Column]:
    """Return ``lo`` and ``width`` for equal-width bins over the value range, or a unit range centered on a constant."""
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    return [
        (min_value - padding).alias("lo"),
        (((max_value + padding) - (min_value - padding)) / bins).alias("width"),
    ]


def _count_per_bin(values_df: DataFrame, bins: int, by: Sequence[str]) -> DataFrame:
    binned_df = with_bin_number(
        values_df.filter("value IS NOT NULL"),
        "value",
        even_edge,
        bins,
        right_closed=False,
    )
    return fill_missing_bins(
        binned_df.groupBy(*by, "bin_no").agg(F.count("*").alias("n_values")), bins, by
    ).fillna(0)


def _bin_edges() -> list[Column]:
    return [
        even_edge(F.col("bin_no")).alias("bin_lo"),
        even_edge(F.col("bin_no") + 1).alias("bin_hi"),
    ]


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Compute counts and densities for each column in left-closed bins; the last bin includes the maximum.

    Standardization does not change bin membership, so ``z_lo`` and ``z_density`` describe the same bins in z-score units.
    """
    bin_layouts = _compute_feature_stats(df, columns).select(
        "*", *_bin_layout(F.col("least"), F.col("most"), bins)
    )
    counts = _count_per_bin(
        join_lookup(unpivot_features(df, columns), bin_layouts, ["feature"]),
        bins,
        ["feature"],
    )
    density = F.try_divide(
        "n_values",
        F.sum("n_values").over(Window.partitionBy("feature")) * F.col("width"),
    )
    return join_lookup(counts, bin_layouts, ["feature"]).select(
        "feature",
        "bin_no",
        *_bin_edges(),
        "n_values",
        density.alias("density"),
        _z_score(even_edge(F.col("bin_no"))).alias("z_lo"),
        (density * F.col("deviation")).alias("z_density"),
    )


def pooled_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 60
) -> DataFrame:
    """Compute a single histogram over the standardized values of all the given columns."""
    feature_stats = _compute_feature_stats(df, columns)
    bin_layout = pin(
        feature_stats.agg(
            *_bin_layout(
                F.min(_z_score(F.col("least"))), F.max(_z_score(F.col("most"))), bins
            )
        )
    )
    z_scores = join_lookup(
        unpivot_features(df, columns), feature_stats, ["feature"]
    ).select(_z_score(F.col("value")).alias("value"))
    counts = _count_per_bin(attach_summary(z_scores, bin_layout), bins, by=())
    return attach_summary(counts, bin_layout).select(
        "bin_no", *_bin_edges(), "n_values"
    )


def box_stats(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts, with one 'raw' and one 'scaled' row per column."""
    value = F.col("value")
    q25 = F.col("q25")
    q75 = F.col("q75")
    lower_fence = q25 - WHISKER_IQR_MULTIPLIER * (q75 - q25)
    upper_fence = q75 + WHISKER_IQR_MULTIPLIER * (q75 - q25)
    stats_df = (
        attach_summary(
            unpivot_features(df, columns),
            quantiles(df, columns, QUARTILES, exact=exact),
            ["feature"],
        )
        .groupBy("feature", *QUARTILES)
        .agg(
            F.least(F.min(F.when(value >= lower_fence, value)), q25).alias(
                "whisker_lo"
            ),
            F.greatest(F.max(F.when(value <= upper_fence, value)), q75).alias(
                "whisker_hi"
            ),
            F.count_if(~value.between(lower_fence, upper_fence)).alias("n_outliers"),
            *[
                aggregate.alias(name)
                for name, aggregate in scale_aggregates("value").items()
            ],
        )
    )
    stat_columns = ("whisker_lo", *QUARTILES, "whisker_hi")
    raw = F.struct(F.lit("raw").alias("scale_name"), *stat_columns)
    scaled = F.struct(
        F.lit("scaled").alias("scale_name"),
        *[_z_score(F.col(name)).alias(name) for name in stat_columns],
    )
    return stats_df.select("feature", F.inline(F.array(raw, scaled)), "n_outliers")


def scaling_comparison(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each column's mean and standard deviation before and after standardization.

    Scaled statistics are measured on the scaled data. ``mean_abs_mean`` and ``mean_abs_std_gap`` are the mean
    absolute differences from mean 0 and standard deviation 1 across all columns.
    """
    statistics = {
        name: {
            "raw_mean": F.avg(name),
            "raw_std": F.stddev_samp(name),
            "scaled_mean": F.avg(f"z_{name}"),
            "scaled_std": F.stddev_samp(f"z_{name}"),
            "scaled_std_pop": F.stddev_pop(f"z_{name}"),
        }
        for name in columns
    }
    feature_stats = aggregate_per_column(
        standardize(df, fit_scales(df, columns)), "feature", statistics
    )
    overall_stats = feature_stats.agg(
        F.collect_list(F.struct("*")).alias("_features"),
        F.round(F.avg(F.abs("scaled_mean")), 4).alias("mean_abs_mean"),
        F.round(F.avg(F.abs(F.col("scaled_std_pop") - 1)), 4).alias("mean_abs_std_gap"),
    )
    comparison_df = overall_stats.select(
        F.inline("_features"), "mean_abs_mean", "mean_abs_std_gap"
    )
    return comparison_df.withColumn("scaled_mean", F.round("scaled_mean", 4))


def describe_on_both_scales(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`describe_numeric` statistics with two rows per ``feature``: ``scale_name`` 'raw' and 'scaled'.

    Standardization preserves ordering, so scaled statistics are derived from the raw ones without a second pass.
    Floating-point noise is reported as 0, and columns with no values are omitted.
    """
    is_scaled = F.col("scale_name") == "scaled"
    n_values = F.col("n_values")
    population_std = F.col("std_value") * F.sqrt((n_values - 1) / n_values)
    has_variance = F.col("min_value") < F.col("max_value")

    def rescale(name: str, center: Column) -> Column:
        raw = F.col(name)
        value = (
            F.when(~is_scaled, raw)
            .when(has_variance, F.try_divide(raw - center, population_std))
            .otherwise(raw - raw)
        )
        return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)

    mean = F.col("mean_value")
    location_stats = {
        name: rescale(name, mean)
        for name in ("mean_value", "min_value", *QUARTILES, "max_value")
    }
    summary = describe_numeric(df, columns).filter("n_values > 0")
    scale_name = F.explode(F.lit(["raw", "scaled"])).alias("scale_name")
    exploded_df = summary.select(
        F.col("column_name").alias("feature"), scale_name, *summary.columns[1:]
    )
    return exploded_df.withColumns(
        {**location_stats, "std_value": rescale("std_value", F.lit(0))}
    )
