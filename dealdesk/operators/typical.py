"""Representative deals built from per-segment medians, means and modes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.functions.numeric import sum_columns, finite_or_null
from dealdesk.operators.profiling import mode_with_count
from dealdesk.operators.quantiles import quantiles
from dealdesk.operators.sizing import attach_summary, pin

_AMOUNT_COLUMNS = ("quantityordered", "msrp", "priceeach")
_CALENDAR_COLUMNS = ("month_id", "year_id")
DEAL_FIELDS = (*_AMOUNT_COLUMNS, *_CALENDAR_COLUMNS)


def compute_medians_and_modes(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    by: Sequence[str] = (),
    further: Mapping[str, float] | None = None,
    further_for: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Compute ``n_rows``, numeric column medians and categorical column modes for each non-empty group.

    Mode ties resolve to the smallest value. ``further`` names additional quantiles to compute for the
    numeric columns in ``further_for``, returned as ``<column>_<name>``.
    """
    further = further or {}
    quantile_filters = dict.fromkeys(further, F.col("feature").isin(*further_for))
    feature_quantiles = quantiles(
        df, numeric, {"median": 0.5, **further}, by, exact, quantile_filters
    )
    counts = df.groupingSets(
        [[*by, name] for name in categorical], *by, *categorical
    ).count()

    def pivot_quantile(column: str, quantile: str):
        return F.max(F.when(F.col("feature") == column, F.col(quantile)))

    return (
        feature_quantiles.unionByName(counts, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.max("n_values").alias("n_rows"),
            *[mode_with_count(name)[0].alias(name) for name in categorical],
            *[pivot_quantile(name, "median").alias(name) for name in numeric],
            *[
                pivot_quantile(name, quantile).alias(f"{name}_{quantile}")
                for name in further_for
                for quantile in further
            ],
        )
        .filter("n_rows > 0")
    )


def filter_segment(
    deals: DataFrame, segment: str | None, by: str = "productline"
) -> DataFrame:
    """Filter deals to one segment, or return all deals if ``segment`` is None."""
    return deals if segment is None else deals.filter(F.col(by) == segment)


def get_largest_segment(deals: DataFrame, by: str = "productline") -> str | None:
    """Return the segment with the most deals (first by name on ties), or None if there are no deals."""
    return deals.groupBy(by).count().agg(mode_with_count(by)[0]).first()[0]


def median_deals(
    deals: DataFrame, by: str = "productline", exact: bool = True
) -> DataFrame:
    """Return each segment's median amounts and modal month and year, with quantity truncated to an integer."""
    summary = pin(
        compute_medians_and_modes(
            deals, _AMOUNT_COLUMNS, _CALENDAR_COLUMNS, [by], exact=exact
        )
    )
    truncated = summary.withColumn(
        "quantityordered", F.col("quantityordered").cast("int")
    )
    return truncated.select(by, F.col("n_rows").alias("n_deals"), *DEAL_FIELDS)


def mean_deals(deals: DataFrame, by: str = "productline") -> DataFrame:
    """Return each segment's unrounded mean amounts and modal month and year in one scan. Expects complete deals."""
    totals = [
        F.count("*").alias("count"),
        *[F.sum(F.col(name).cast("double")).alias(name) for name in _AMOUNT_COLUMNS],
    ]
    # The grouping sets count each deal once per calendar column, which does not affect the means.
    subtotals = deals.groupingSets(
        [[by, name] for name in _CALENDAR_COLUMNS], by, *_CALENDAR_COLUMNS
    ).agg(*totals)
    return subtotals.groupBy(by).agg(
        F.expr(f"sum(count) DIV {len(_CALENDAR_COLUMNS)} AS n_deals"),
        *[(F.sum(name) / F.sum("count")).alias(name) for name in _AMOUNT_COLUMNS],
        *[mode_with_count(name)[0].alias(name) for name in _CALENDAR_COLUMNS],
    )


def build_segment_contexts(
    deals: DataFrame, by: str = "productline", exact: bool = True
) -> DataFrame:
    """Build two pricing contexts per segment, its median deal and its mean deal, labelled by ``center``."""
    medians = median_deals(deals, by, exact)
    means = mean_deals(deals, by)
    contexts = medians.withColumn("center", F.lit("median")).unionByName(
        means.withColumn("center", F.lit("mean"))
    )
    return contexts.select(by, "center", "n_deals", *DEAL_FIELDS)


def impute_missing_fields(
    requests: DataFrame, defaults: DataFrame, by: str = "productline"
) -> DataFrame:
    """Impute null, NaN and infinite fields from the segment's ``defaults``, counting imputed fields in ``n_filled``.

    Zero and negative values are not treated as missing. Requests whose segment has no defaults are unchanged.
    """
    aliases = {name: f"_typical_{name}" for name in DEAL_FIELDS}
    joined = attach_summary(
        requests, defaults.select(by, *aliases).withColumnsRenamed(aliases), [by]
    )
    should_impute = {
        name: finite_or_null(F.col(name).cast("double")).isNull()
        & F.isnotnull(aliases[name])
        for name in aliases
    }
    imputed = {
        name: F.when(should_impute[name], F.col(alias)).otherwise(F.col(name))
        for name, alias in aliases.items()
    }
    n_filled = sum_columns(flag.cast("int") for flag in should_impute.values()).cast(
        "int"
    )
    return joined.withColumns({**imputed, "n_filled": n_filled}).drop(*aliases.values())
