"""Jobs that recommend discounts with the stored close model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.models.linear import LinearCloseModel
from dealdesk.operators import discounts, features
from dealdesk.operators.cleaning import clean_sales, strip_text
from dealdesk.operators.columns import with_row_id
from dealdesk.operators.sizing import create_local_dataframe, repartition_small_input
from dealdesk.operators.typical import (
    DEAL_FIELDS,
    impute_missing_fields,
    filter_segment,
    get_largest_segment,
    mean_deals,
    median_deals,
    build_segment_contexts,
)
from dealdesk.sources.lookups import LOOKUP_TABLES, read_lookups
from dealdesk.sources.outputs import Outputs
from dealdesk.sources.tables import fingerprint, read_table


def _load_close_model(spark: SparkSession, data_dir: str) -> LinearCloseModel:
    return LinearCloseModel.from_terms(
        read_table(spark, data_dir, "model_terms"), "close"
    )


def _recommend_or_quarantine(
    outputs: Outputs, data_dir: str, requests: DataFrame, quarantine_table: str
) -> DataFrame:
    """Recommend discounts for valid requests and write invalid ones to ``quarantine_table``."""
    model = _load_close_model(outputs.spark, data_dir)
    validated = discounts.validate_requests(requests)
    outputs.table(quarantine_table).replace(validated.filter("reason IS NOT NULL"))
    model_summary = create_local_dataframe(
        outputs.spark,
        [("close", len(model.weights[1]))],
        "model_name string, n_terms int",
    )
    outputs.report(advice_model=model_summary)
    return discounts.recommend_discount(
        validated.filter("reason IS NULL"), model, "context_id"
    )


def recommend_discounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the discount with the highest expected revenue for every open deal.

    Invalid requests are written to ``rejected_contexts`` with a rejection reason. The ``advice_model``
    report counts the model's terms; if there are none, every close probability is 0.5.
    """
    requests = read_table(spark, data_dir, "deal_contexts")
    recommendations = _recommend_or_quarantine(
        Outputs(spark, output_dir), data_dir, requests, "rejected_contexts"
    )
    return recommendations.select("context_id", *discounts.RECOMMENDATION_COLUMNS)


def price_line_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    productline: str | None = None,
) -> DataFrame:
    """Recommend discounts for open deals in one or all product lines, imputing missing fields with the line's means.

    A request that specifies only its product line gets the recommendation for that line's mean deal. Requests
    that are still invalid after imputation are written to ``rejected_line_quotes`` with a rejection reason.
    """
    deals = filter_segment(
        features.filter_priced_deals(read_table(spark, data_dir, "deals")), productline
    )
    requests = filter_segment(
        strip_text(read_table(spark, data_dir, "deal_contexts"), ["productline"]),
        productline,
    )
    imputed = impute_missing_fields(requests, mean_deals(deals))
    recommendations = _recommend_or_quarantine(
        Outputs(spark, output_dir), data_dir, imputed, "rejected_line_quotes"
    )
    return recommendations.select(
        "context_id",
        "productline",
        *DEAL_FIELDS,
        "n_filled",
        *discounts.RECOMMENDATION_COLUMNS,
    )


def discount_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid open deal's close probability and expected revenue at every discount in its grid."""
    contexts = discounts.valid_contexts(
        repartition_small_input(
            read_table(spark, data_dir, "deal_contexts"), "context_id"
        )
    )
    curves = discounts.discount_curve(
        contexts, _load_close_model(spark, data_dir), "context_id"
    )
    return curves.select(
        "context_id",
        "grid_no",
        "discount",
        "p_close",
        "expected_revenue",
        "scaled_p_close",
    )


def segment_discount_curves(
    spark: SparkSession, data_dir: str, productline: str | None = None
) -> DataFrame:
    """Score the median deal of one or all product lines at discounts of 0 to 40% and flag the best discount."""
    medians = median_deals(
        filter_segment(
            features.filter_complete_deals(read_table(spark, data_dir, "deals")),
            productline,
        )
    )
    return discounts.discount_curve(
        medians, _load_close_model(spark, data_dir), "productline"
    ).selectExpr(
        "productline",
        "int(discount) AS discount",
        "p_close",
        "expected_profit",
        "expected_revenue",
        "is_best",
    )


def product_line_curve(
    spark: SparkSession, data_dir: str, productline: str | None = None
) -> DataFrame:
    """Score one product line's median deal at discounts of 0 to 40%. Defaults to the line with the most deals."""
    deals = features.filter_complete_deals(read_table(spark, data_dir, "deals"))
    medians = median_deals(
        filter_segment(deals, productline or get_largest_segment(deals))
    )
    curve = discounts.discount_curve(
        medians, _load_close_model(spark, data_dir), "productline"
    )
    return curve.withColumn("discount", F.col("discount").cast("int")).drop("grid_no")


def typical_deal_advice(
    spark: SparkSession, data_dir: str, productline: str | None = None
) -> DataFrame:
    """Recommend discounts for the median and mean deals of one or all product lines, with and without markups."""
    segment_contexts = build_segment_contexts(
        filter_segment(
            features.filter_priced_deals(read_table(spark, data_dir, "deals")),
            productline,
        )
    )
    grid_bounds_expr = "stack(2, 0D, 40D, -30D, 15D) AS (discount_min, discount_max)"
    contexts = segment_contexts.selectExpr("*", grid_bounds_expr).withColumn(
        "context", F.struct("productline", "center", "discount_min")
    )
    recommendations = discounts.recommend_discount(
        contexts, _load_close_model(spark, data_dir), "context"
    )
    return recommendations.select(
        "productline",
        "center",
        "discount_min",
        "discount_max",
        "list_revenue",
        *discounts.RECOMMENDATION_COLUMNS,
    )


def discount_policy_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the expected revenue uplift from recommended discounts on historical deals, by product line and year."""
    deals = features.scorable_deals(read_table(spark, data_dir, "deals"))
    return discounts.policy_uplift(
        deals, _load_close_model(spark, data_dir), "deal_id", "productline", "year_id"
    )


def export_to_recommendation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from the raw export to the best discount for each product line's median deal.

    The stages write ``identified_order_lines``, ``model_ready_lines`` and ``line_recommendations``, each reading
    the previous stage's table. A restart skips stages already completed for the same input files.
    """
    raw = read_table(spark, data_dir, "raw_order_lines")
    lookups = read_lookups(spark, data_dir)
    model = _load_close_model(spark, data_dir)
    export_fingerprint = fingerprint(spark, data_dir, "raw_order_lines", *LOOKUP_TABLES)
    model_fingerprint = fingerprint(spark, data_dir, "model_terms")
    outputs = Outputs(spark, output_dir)

    def clean() -> DataFrame:
        return with_row_id(
            clean_sales(repartition_small_input(raw), lookups), "line_id"
        )

    def derive_features() -> DataFrame:
        return features.model_ready_v2(
            outputs.table("identified_order_lines").build_once(
                export_fingerprint, clean
            ),
            "line_id",
        )

    def recommend() -> DataFrame:
        model_ready_lines = outputs.table("model_ready_lines").build_once(
            export_fingerprint, derive_features
        )
        medians = median_deals(model_ready_lines).withColumnRenamed(
            "n_deals", "n_lines"
        )
        return discounts.recommend_discount(medians, model, "productline").select(
            *medians.columns, *discounts.RECOMMENDATION_COLUMNS
        )

    return outputs.table("line_recommendations").build_once(
        f"{export_fingerprint}-{model_fingerprint}", recommend
    )
