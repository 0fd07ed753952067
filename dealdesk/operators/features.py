"""Pricing features and the progressively stricter deal filters used by the jobs.

    filter_complete_deals   requires the close model's fields and a non-zero list price
    filter_priced_deals     also requires a quarter and positive list and sale prices
    scorable_deals          also requires a non-negative quantity, so every feature is defined
    labelled_deals          also requires a status that maps to an outcome class

Each filter returns all features; Spark prunes the columns that a job does not use.
"""

from __future__ import annotations

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.functions import pricing
from dealdesk.functions.numeric import is_finite
from dealdesk.functions.text import has_content, strip
from dealdesk.operators.columns import normalize_headers
from dealdesk.operators.quantiles import quantiles
from dealdesk.operators.sizing import attach_summary

DISCOUNT_COLUMN = "discount_pct_clipped"
REQUIRED_FIELDS = (
    "month_id",
    "msrp",
    "priceeach",
    "productline",
    "quantityordered",
    "year_id",
)

# Deal size quantiles that define the upper edges of the Small and Medium buckets.
SIZE_EDGE_QUANTILES = {"edge_33": 0.33, "edge_66": 0.66}

_MODEL_READY_COLUMNS = (
    "orderdate",
    "year_id",
    "month_id",
    "qtr_id",
    "productline",
    "quantityordered",
    "msrp",
    "priceeach",
    "discount_percentage",
    "discount_pct_clipped",
    "discount_outlier_flag",
    "status",
    "is_closed",
    "deal_size",
)
_POSITIVE_PRICES = "msrp > 0 AND priceeach > 0"


@cache
def _derived_columns() -> dict[str, Column]:
    msrp, price = F.col("msrp"), F.col("priceeach")
    discount = pricing.discount_pct(msrp, price)
    deal_size = price * F.col("quantityordered")
    month_sin, month_cos = pricing.cyclic_encode(F.col("month_id"))
    outcome = pricing.status_class(F.col("status"))
    return {
        "productline": strip(F.col("productline")),
        "status": strip(F.col("status")),
        "discount_percentage": discount,
        DISCOUNT_COLUMN: pricing.clip_discount(discount),
        "discount_outlier_flag": pricing.discount_outlier_flag(discount),
        "deal_size": deal_size,
        "log_deal_size": F.log1p(deal_size),
        "price_to_msrp_ratio": F.try_divide(price, msrp),
        "is_q4": pricing.flag(F.col("qtr_id") == 4),
        "is_year_end": pricing.flag(F.col("month_id") == 12),
        "month_sin": month_sin,
        "month_cos": month_cos,
        "is_closed": pricing.closed_flag(outcome),
        "status_class": outcome,
    }


def add_derived_features(deals_df: DataFrame) -> DataFrame:
    """Trim product line and status, and add all row-level features and labels."""
    return deals_df.withColumns(_derived_columns())


@cache
def is_filled(name: str) -> Column:
    """Return a predicate that is true if a required field has a usable value, and false or null otherwise."""
    if name == "productline":
        return has_content(F.col(name))
    return (
        is_finite(F.col(name))
        if name in ("msrp", "priceeach")
        else F.col(name).isNotNull()
    )


def filter_complete_deals(deals_df: DataFrame) -> DataFrame:
    """Return deals with all required fields and a non-zero list price, so the discount is defined."""
    deals_df = normalize_headers(deals_df)
    return add_derived_features(
        deals_df.filter(reduce(operator.and_, map(is_filled, REQUIRED_FIELDS))).filter(
            "msrp <> 0"
        )
    )


def filter_valid_prices(deals_df: DataFrame) -> DataFrame:
    """Return deals whose list price and sale price are both finite and positive."""
    return deals_df.filter(is_filled("msrp") & is_filled("priceeach")).filter(
        _POSITIVE_PRICES
    )


def filter_priced_deals(deals_df: DataFrame) -> DataFrame:
    """Return complete deals with a non-null quarter and positive prices."""
    return filter_complete_deals(deals_df).filter(
        f"qtr_id IS NOT NULL AND {_POSITIVE_PRICES}"
    )


def scorable_deals(deals_df: DataFrame) -> DataFrame:
    """Return priced deals with a non-negative quantity, which the three-class models can score."""
    return filter_priced_deals(deals_df).filter("quantityordered >= 0")


def labelled_deals(deals_df: DataFrame) -> DataFrame:
    """Return scorable deals with a known outcome, used to train the three-class models."""
    return scorable_deals(deals_df).filter("status_class IS NOT NULL")


def with_reject_reason(deals_df: DataFrame) -> DataFrame:
    """Add the ``reason`` a deal is excluded from :func:`labelled_deals`, and any ``missing_columns``."""
    missing_name_exprs = [
        F.when(is_filled(name), None).otherwise(name)
        for name in sorted([*REQUIRED_FIELDS, "qtr_id"])
    ]
    reason = (
        F.when(F.col("missing_columns").isNotNull(), "incomplete")
        .when(~F.expr(_POSITIVE_PRICES), "bad_price")
        .when(F.col("quantityordered") < 0, "negative_quantity")
        .when(pricing.status_class(F.col("status")).isNull(), "unknown_status")
    )
    missing_columns = F.nullif(F.concat_ws(",", *missing_name_exprs), F.lit(""))
    return deals_df.withColumn("missing_columns", missing_columns).withColumn(
        "reason", reason
    )


def with_size_buckets(deals_df: DataFrame, exact: bool = True) -> DataFrame:
    """Add ``deal_size_buckets`` and its two edges, computed as quantiles of the input deal sizes."""
    edges_df = quantiles(
        deals_df, ["deal_size"], SIZE_EDGE_QUANTILES, exact=exact
    ).select(*SIZE_EDGE_QUANTILES)
    bucket = pricing.size_bucket(F.col("deal_size"), *map(F.col, SIZE_EDGE_QUANTILES))
    return attach_summary(deals_df, edges_df).withColumn("deal_size_buckets", bucket)


def model_ready_v1(deals_df: DataFrame, key_col: str = "deal_id") -> DataFrame:
    """Build the feature table for the close models: discount features, the closed label and size buckets."""
    return with_size_buckets(filter_complete_deals(deals_df)).select(
        key_col, *_MODEL_READY_COLUMNS, "deal_size_buckets"
    )


def model_ready_v2(deals_df: DataFrame, key_col: str = "deal_id") -> DataFrame:
    """Build the feature table for the three-class models, with size, price ratio and calendar features.

    Deals with a non-positive price are included when computing bucket edges and filtered out afterwards.
    """
    bucketed_df = with_size_buckets(
        filter_complete_deals(deals_df).filter("qtr_id IS NOT NULL")
    )
    extra_cols = (
        "log_deal_size",
        "price_to_msrp_ratio",
        "is_q4",
        "is_year_end",
        "deal_size_buckets",
        "status_class",
    )
    return bucketed_df.filter(_POSITIVE_PRICES).select(
        key_col, *_MODEL_READY_COLUMNS, *extra_cols
    )
