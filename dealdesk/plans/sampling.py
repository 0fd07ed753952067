"""Jobs that split, sample, perturb and batch the deals. Results are deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealdesk.operators import sampling, scenarios
from dealdesk.operators.features import DISCOUNT_COLUMN, labelled_deals, scorable_deals
from dealdesk.operators.sizing import create_local_dataframe
from dealdesk.sources.tables import read_table


def _read_labelled_deals(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return labelled_deals(read_table(spark, data_dir, "deals")).select(
        "deal_id", *columns
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the labelled deals, stratified by outcome class."""
    return sampling.stratified_split(
        _read_labelled_deals(spark, data_dir, "status_class"), "deal_id", "status_class"
    )


def sample_deals(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """Sample labelled deals without replacement for inspection or plotting."""
    deals = _read_labelled_deals(
        spark, data_dir, "productline", "quantityordered", "msrp", "priceeach"
    )
    return sampling.sample_rows(deals, "deal_id", n)


def bootstrap_deals(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Sample labelled deals with replacement, including each deal's size."""
    return sampling.bootstrap(
        _read_labelled_deals(spark, data_dir, "productline", "deal_size"), "deal_id", n
    )


def jitter_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a perturbed copy of each deal with 3% noise on its price features and a new random discount."""
    deals = scorable_deals(read_table(spark, data_dir, "deals"))
    return scenarios.perturb(deals, "deal_id", deals).selectExpr(
        "deal_id",
        *scenarios.JITTERED_FEATURES,
        f"{DISCOUNT_COLUMN} AS discount",
        "lo AS discount_lo",
        "hi AS discount_hi",
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labelled deals to batches of 64."""
    return sampling.assign_batches(_read_labelled_deals(spark, data_dir), "deal_id")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance lost, pending and won deals in training."""
    class_counts = sampling.count_rows_by_class(
        _read_labelled_deals(spark, data_dir, "status_class"), "status_class"
    )
    rows = [
        (label, class_counts[label], weight)
        for label, weight in sampling.compute_class_weights(class_counts).items()
    ]
    return create_local_dataframe(
        spark, rows, "status_class int, n_deals bigint, class_weight double"
    )
