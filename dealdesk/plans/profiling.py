"""Jobs that profile the deals and the raw export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from dealdesk.models.base import STATUS_LINEAR_FEATURES
from dealdesk.operators import profiling, typical
from dealdesk.operators.columns import columns_of_type
from dealdesk.operators.features import (
    DISCOUNT_COLUMN,
    labelled_deals,
    filter_priced_deals,
    scorable_deals,
)
from dealdesk.operators.ordering import top_k
from dealdesk.operators.quantiles import quantiles
from dealdesk.operators.sizing import attach_summary, repartition_small_input
from dealdesk.sources.tables import read_table


def preview_deals(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the deals with the lowest IDs, with their values as stored."""
    preview_columns = (
        "orderdate",
        "productline",
        "quantityordered",
        "priceeach",
        "msrp",
        "status",
    )
    return top_k(
        read_table(spark, data_dir, "deals"), rows, "row_no", "deal_id"
    ).select("deal_id", "row_no", *preview_columns)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing values of each deal column, most missing values first."""
    return profiling.null_profile(read_table(spark, data_dir, "deals"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the integer and double columns of the deals, with exact quartiles."""
    deals = read_table(spark, data_dir, "deals")
    return profiling.describe_numeric(
        deals, columns_of_type(deals, IntegerType, DoubleType)
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the string columns of the deals: count, distinct count and mode."""
    deals = read_table(spark, data_dir, "deals")
    return profiling.describe_categorical(deals, columns_of_type(deals, StringType))


def describe_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, quartiles and mean of the deals' order dates."""
    return profiling.describe_timestamps(
        read_table(spark, data_dir, "deals"), "orderdate"
    )


def approx_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and mode of the raw export's string columns using sketches."""
    columns = [
        "status",
        "productline",
        "productcode",
        "customername",
        "phone",
        "city",
        "state",
        "country",
        "territory",
    ]
    return profiling.sketch_categorical(
        repartition_small_input(read_table(spark, data_dir, "raw_order_lines")), columns
    )


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals by raw status value and by outcome class to expose unmapped statuses."""
    deals = filter_priced_deals(read_table(spark, data_dir, "deals"))
    counts = profiling.value_counts(
        deals, "status", "status_class", count_name="n_deals"
    )
    class_totals = counts.groupBy("status_class").agg(
        F.sum("n_deals").alias("class_deals")
    )
    with_totals = attach_summary(counts, class_totals, ["status_class"])
    return with_totals.select(
        "status", "n_deals", "status_class", "class_deals", "frequency_rank"
    )


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deal count, close rate, discount outliers and price ratios per product line and overall."""
    return profiling.pricing_summary(
        filter_priced_deals(read_table(spark, data_dir, "deals")), "productline"
    )


def _percentile_rows(
    deals: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    group_columns: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    probabilities = {str(percentile): percentile / 100 for percentile in percentiles}
    wide = quantiles(deals, columns, probabilities, group_columns, exact)
    return wide.unpivot(
        [*group_columns, "feature", "n_values"],
        list(probabilities),
        "pct",
        "quantile_value",
    ).selectExpr(
        *group_columns,
        "feature",
        "int(pct) AS pct",
        "n_values AS n_deals",
        "quantile_value",
    )


def deal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantiles used as boundaries for size buckets and what-if ranges."""
    deals = scorable_deals(read_table(spark, data_dir, "deals"))
    columns = ["quantityordered", "deal_size", "log_deal_size", DISCOUNT_COLUMN]
    return _percentile_rows(deals, columns, [1, 33, 66, 99]).drop("n_deals")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of each product line's pricing features in a single scan."""
    deals = scorable_deals(
        repartition_small_input(read_table(spark, data_dir, "deals"), "deal_id")
    )
    columns = [
        "quantityordered",
        "msrp",
        "priceeach",
        DISCOUNT_COLUMN,
        "log_deal_size",
        "price_to_msrp_ratio",
    ]
    return _percentile_rows(
        deals, columns, [1, 25, 50, 75, 99], ["productline"], exact=False
    )


def typical_deal_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pricing contexts from each product line's median and mean deals."""
    return typical.build_segment_contexts(
        filter_priced_deals(read_table(spark, data_dir, "deals"))
    )


def baseline_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature values held constant in what-if grids: numeric medians and categorical modes."""
    features = STATUS_LINEAR_FEATURES
    deals = labelled_deals(read_table(spark, data_dir, "deals"))
    baseline = typical.compute_medians_and_modes(
        deals, features.numeric, features.categorical
    ).select(*features.names)
    # Round off floating-point error: sin(pi) evaluates to about 1e-16 instead of 0.
    return baseline.withColumns(
        {name: F.round(name, 12) for name in ("month_sin", "month_cos")}
    )
