"""Structured Streaming jobs.

Each job processes the input files added since its last run with the same ``output_dir`` and returns its
output table. Late data is never dropped, so results do not depend on arrival order or batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.functions.times import utc_date
from dealdesk.models.linear import LinearCloseModel
from dealdesk.operators import discounts, evaluation, locations
from dealdesk.operators.cleaning import clean_lines
from dealdesk.operators.features import DISCOUNT_COLUMN, filter_priced_deals
from dealdesk.operators.sizing import repartition_small_input
from dealdesk.sources.files import total_bytes
from dealdesk.sources.lookups import read_lookup, read_lookups
from dealdesk.sources.outputs import Outputs
from dealdesk.sources.tables import find_table, read_table, stream_table
from dealdesk.streaming.repeats import deduplicate_stream
from dealdesk.streaming.sinks import append_stream, create_stream_session, upsert_stream

FILES_PER_BATCH = 10_000


def _read_input_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    return stream_table(create_stream_session(spark), data_dir, table, files_per_batch)


def stream_clean_order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean and deduplicate incoming order lines, and append them to the output table."""
    raw_df = _read_input_stream(spark, data_dir, "raw_order_lines", files_per_batch)
    input_bytes = total_bytes(spark, find_table(spark, data_dir, "raw_order_lines"))
    cleaned_df = deduplicate_stream(
        clean_lines(
            repartition_small_input(raw_df, size=input_bytes),
            read_lookups(spark, data_dir),
        )
    )
    return append_stream(cleaned_df, Outputs(spark, output_dir), "streamed_order_lines")


def stream_new_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a geocoding queue of incoming order locations that are missing from the gazetteer."""
    raw_df = _read_input_stream(spark, data_dir, "raw_order_lines", files_per_batch)
    export_time_aggs = [
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    ]
    normalized_df = locations.normalize_locations(
        raw_df, read_lookup(spark, data_dir, "city_fixes")
    )
    unmatched_df = locations.find_unmatched_locations(
        normalized_df, read_lookup(spark, data_dir, "gazetteer"), export_time_aggs
    )
    return upsert_stream(
        unmatched_df,
        Outputs(spark, output_dir),
        "geocoding_queue",
        locations.LOCATION_COLUMNS,
        locations.LOCATION_COLUMNS,
    )


def stream_recommend_discounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append one recommendation per incoming quote request: the best discount, or nulls if the request is invalid."""
    model = LinearCloseModel.from_terms(
        read_table(spark, data_dir, "model_terms"), "close"
    )
    requests_df = _read_input_stream(spark, data_dir, "deal_contexts", files_per_batch)
    recommendations_df = discounts.recommend_for_requests(
        requests_df, model, "context_id"
    )
    output_df = recommendations_df.select(
        "context_id", "requested_at", "is_valid", *discounts.RECOMMENDATION_COLUMNS
    )
    return append_stream(output_df, Outputs(spark, output_dir), "quote_answers")


def stream_monthly_pricing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the close rate, discount metrics and deal value per month and product line."""
    month_columns = ("year_id", "month_id")
    deals_df = filter_priced_deals(
        _read_input_stream(spark, data_dir, "deals", files_per_batch)
    )
    summary_df = deals_df.groupBy(*month_columns, "productline").agg(
        F.count("*").alias("n_deals"),
        F.avg("is_closed").alias("closed_rate"),
        F.sum("discount_outlier_flag").alias("n_outliers"),
        F.avg(DISCOUNT_COLUMN).alias("mean_discount"),
        F.sum("deal_size").alias("total_deal_size"),
    )
    return upsert_stream(
        summary_df,
        Outputs(spark, output_dir),
        "monthly_pricing",
        [*month_columns, "productline"],
        month_columns,
    )


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each model's daily accuracy, log loss and confidence, deduplicating redelivered scores."""
    scores_df = evaluation.filter_labelled_scores(
        _read_input_stream(spark, data_dir, "score_log", files_per_batch),
        "actual_class",
    )
    grouped_scores = deduplicate_stream(scores_df).groupBy(
        "model_name", utc_date(F.col("scored_at")).alias("score_date")
    )
    daily_metrics_df = grouped_scores.agg(
        F.count("*").alias("n_rows"),
        evaluation.accuracy("actual_class").alias("accuracy"),
        evaluation.log_loss("actual_class").alias("log_loss"),
        F.avg(F.greatest(*evaluation.OUTCOME_PROBABILITIES)).alias("mean_top_p"),
    )
    merge_keys = ["model_name", "score_date"]
    return upsert_stream(
        daily_metrics_df,
        Outputs(spark, output_dir),
        "daily_scores",
        merge_keys,
        stored_by=["score_date"],
    )
