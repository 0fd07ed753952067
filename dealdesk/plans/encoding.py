"""Jobs that encode deals as model inputs and compute diagnostics for the encoded features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealdesk.models import pca
from dealdesk.models.base import (
    CLOSE_FEATURES,
    STATUS_LINEAR_FEATURES,
    STATUS_NETWORK_FEATURES,
)
from dealdesk.operators import distributions, encoding
from dealdesk.operators.cleaning import strip_text
from dealdesk.operators.encoding import Encoding
from dealdesk.operators.features import (
    DISCOUNT_COLUMN,
    labelled_deals,
    filter_priced_deals,
)
from dealdesk.operators.sampling import sample_rows
from dealdesk.sources.outputs import Outputs
from dealdesk.sources.tables import read_table


def _read_labelled_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_deals(read_table(spark, data_dir, "deals"))


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the labelled deals for the logistic model and write the column order to ``design_matrix_names``."""
    deals = _read_labelled_deals(spark, data_dir)
    encoder = Encoding.fit(deals, STATUS_LINEAR_FEATURES)
    Outputs(spark, output_dir).table("design_matrix_names").replace(
        encoding.column_names(deals, encoder)
    )
    return encoding.design_matrix(deals, encoder, ["deal_id", "status_class"])


def design_matrix_sample(
    spark: SparkSession, data_dir: str, n_rows: int = 200
) -> DataFrame:
    """Return the cells of a random sample of design matrix rows, for plotting as a heat map."""
    deals = _read_labelled_deals(spark, data_dir)
    encoder = Encoding.fit(deals, STATUS_LINEAR_FEATURES)
    return encoding.matrix_cells(
        sample_rows(deals, "deal_id", n_rows), encoder, "deal_id"
    )


def encode_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode open deals using a vocabulary and scaling parameters fitted on historical deals only."""
    deals = filter_priced_deals(read_table(spark, data_dir, "deals"))
    contexts = strip_text(read_table(spark, data_dir, "deal_contexts"), ["productline"])
    indexed = encoding.with_frequency_index(
        contexts, deals, "productline", "line_index"
    )
    scales = encoding.fit_scales(deals, CLOSE_FEATURES.numeric)
    scales["discount"] = scales.pop(DISCOUNT_COLUMN)
    scaled = encoding.standardize(
        indexed.withColumnRenamed("asked_discount", "discount"), scales
    )
    return scaled.select("context_id", "line_index", *[f"z_{name}" for name in scales])


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each numeric feature, both raw and standardised."""
    histograms = distributions.histograms(
        _read_labelled_deals(spark, data_dir), STATUS_NETWORK_FEATURES.numeric
    )
    return histograms.withColumnRenamed("n_values", "n_deals")


def pooled_scaled_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool all standardised feature values into one 60-bin histogram to reveal spikes and long tails."""
    return distributions.pooled_histogram(
        _read_labelled_deals(spark, data_dir), STATUS_LINEAR_FEATURES.numeric
    )


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature, both raw and standardised."""
    return distributions.box_stats(
        _read_labelled_deals(spark, data_dir), STATUS_NETWORK_FEATURES.numeric
    )


def scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's raw mean and standard deviation with the standardised ones, which should be 0 and 1."""
    return distributions.scaling_comparison(
        _read_labelled_deals(spark, data_dir), STATUS_LINEAR_FEATURES.numeric
    )


def describe_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, moments, min, max and quartiles of each numeric model input, both raw and standardised."""
    return distributions.describe_on_both_scales(
        _read_labelled_deals(spark, data_dir), STATUS_LINEAR_FEATURES.numeric
    )


def top_indicator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most frequent one-hot indicators, to detect dominant or malformed categories."""
    return encoding.indicator_frequencies(
        _read_labelled_deals(spark, data_dir), STATUS_LINEAR_FEATURES.categorical
    )


def design_matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and sparsity of the logistic model's design matrix."""
    return encoding.matrix_density(
        _read_labelled_deals(spark, data_dir), STATUS_LINEAR_FEATURES
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each labelled deal onto the first two principal components of the design matrix."""
    deals = _read_labelled_deals(spark, data_dir)
    return pca.pca_projection(
        deals, Encoding.fit(deals, STATUS_LINEAR_FEATURES), ["deal_id", "status_class"]
    )
