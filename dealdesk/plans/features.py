"""Jobs that build model-ready feature tables and publish deals for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.functions.pricing import closed_flag, discount_pct_rounded, status_class
from dealdesk.operators import features
from dealdesk.operators.profiling import pricing_summary
from dealdesk.operators.sizing import repartition_small_input
from dealdesk.sources.csv_files import missing_as_null
from dealdesk.sources.outputs import Outputs
from dealdesk.sources.tables import read_table


def rounded_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's discount percentage, rounded to two decimal places, and its closed flag."""
    return read_table(spark, data_dir, "deals").select(
        "deal_id",
        discount_pct_rounded(F.col("msrp"), F.col("priceeach")).alias(
            "discount_percentage"
        ),
        closed_flag(status_class(F.col("status"))).alias("is_closed"),
    )


def _publish_model_ready(outputs: Outputs, table_name: str, df: DataFrame) -> DataFrame:
    written = outputs.table(table_name).replace(df)
    outputs.report(**{table_name: pricing_summary(written, "productline")})
    return written


def model_ready_v1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table for the close models, along with a pricing summary report."""
    features_df = features.model_ready_v1(read_table(spark, data_dir, "deals"))
    return _publish_model_ready(
        Outputs(spark, output_dir), "model_ready_v1", features_df
    )


def model_ready_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table for the three-class models, along with a pricing summary report."""
    features_df = features.model_ready_v2(read_table(spark, data_dir, "deals"))
    return _publish_model_ready(
        Outputs(spark, output_dir), "model_ready_v2", features_df
    )


def approx_deal_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket deals as Small, Medium or Large using approximate quantiles from a single-pass sketch."""
    bucketed = features.with_size_buckets(
        features.filter_complete_deals(read_table(spark, data_dir, "deals")),
        exact=False,
    )
    return bucketed.select(
        "deal_id", "deal_size", *features.SIZE_EDGE_QUANTILES, "deal_size_buckets"
    )


def model_input_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deals excluded from three-class training to ``rejected_deals``, each with its rejection reason.

    Raise ``RuntimeError`` if the accepted and rejected row counts do not reconcile with the input.
    """
    deals = read_table(spark, data_dir, "deals")
    validation_results = features.with_reject_reason(deals).select(
        "deal_id", "reason", "missing_columns"
    )
    rejected = (
        Outputs(spark, output_dir)
        .table("rejected_deals")
        .replace(validation_results.filter("reason IS NOT NULL"))
    )
    n_deals = deals.count()
    n_accepted = features.labelled_deals(deals).count()
    n_rejected = rejected.count()
    if n_accepted + n_rejected != n_deals:
        raise RuntimeError(
            f"{n_accepted} accepted and {n_rejected} rejected deals do not add up to {n_deals}"
        )
    return rejected


def publish_deals_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``deals`` CSV table and return it as a downstream consumer would read it."""
    deals = repartition_small_input(read_table(spark, data_dir, "deals"), "deal_id")
    return missing_as_null(Outputs(spark, output_dir).csv_table("deals").replace(deals))
