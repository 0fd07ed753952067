"""Test quantiles, binning and running totals against NumPy, and check sketch error bounds."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealdesk.operators.binning import aggregate_by_bin
from dealdesk.operators.distributions import histograms
from dealdesk.operators.ordering import (
    compute_range_boundaries,
    running_max,
    running_sum,
    with_running_aggregates,
)
from dealdesk.operators.profiling import sketch_categorical
from dealdesk.operators.quantiles import order_statistics, quantiles
from dealdesk.operators.sizing import collect_bounded, create_local_dataframe
from dealdesk.plans.features import approx_deal_size_buckets
from dealdesk.plans.profiling import approx_export_profile, approx_feature_quantiles

PROBABILITIES = {"least": 0.0, "low": 0.01, "third": 0.33, "median": 0.5, "most": 1.0}


def test_exact_quantiles_of_edge_case_distributions(spark, as_if_large):
    rng = np.random.default_rng(0)
    groups = {
        "around zero": rng.normal(size=500),
        "crowded": 1.7e9 + rng.random(700) * 1e-3,
        "one hot value": np.append(np.full(400, 3.25), rng.random(300) * 4),
        "vast": np.array([-1e300, -1e-300, -0.0, 0.0, 5e-324, 1.0, 1e300]),
        None: np.array([42.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    result_df = quantiles(
        create_local_dataframe(spark, rows, "name string, x double").repartition(3),
        ["x"],
        PROBABILITIES,
        ["name"],
    )
    assert {
        row.name: [row[column] for column in PROBABILITIES]
        for row in result_df.collect()
    } == {
        name: pytest.approx(
            np.quantile(values, list(PROBABILITIES.values())), rel=1e-14, abs=0
        )
        for name, values in groups.items()
    }


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(2**62, 2**62 + 99),
        min_size=40,
        max_size=90,
    )
)
def test_order_statistics_preserve_bigint_precision(spark, as_if_large, values):
    result_df = order_statistics(
        create_local_dataframe(spark, zip(values), "x bigint"),
        "x",
        F.expr("sequence(0, n_values, 7)"),
    )
    assert [row.value for row in result_df.orderBy("rank").collect()] == sorted(values)[
        ::7
    ]


def test_running_aggregates_span_range_partitions(spark, as_if_large):
    df = spark.range(200).selectExpr(
        "id * id * id AS place", "nullif(id % 3, 0) AS kind", "id * 37 % 101 AS x"
    )
    boundaries = compute_range_boundaries(df, "place")
    assert max(Counter(np.searchsorted(boundaries, np.arange(200) ** 3)).values()) <= 12
    aggregates = {"total": running_sum(F.col("x")), "peak": running_max(F.col("x"))}
    actual = with_running_aggregates(
        df, "place", boundaries, aggregates, ["kind"]
    ).collect()
    assert len(actual) == 200
    for row in actual:
        preceding = [
            other.x
            for other in actual
            if other.kind == row.kind and other.place < row.place
        ]
        assert (row.total, row.peak) == (
            (sum(preceding), max(preceding)) if preceding else (None, None)
        )


def test_discount_bins_are_right_closed_and_histogram_bins_are_left_closed(spark):
    df = create_local_dataframe(spark, zip([0, 5, 10, None]), "x double")
    binned = (
        aggregate_by_bin(df, "x", [F.count("*").alias("n")], bins=2)
        .orderBy("bin_no")
        .collect()
    )
    assert [(row.bin_lo, row.bin_hi, row.n) for row in binned] == [
        (-0.01, 5, 2),
        (5, 10, 1),
    ]
    assert [
        row.n_values
        for row in histograms(df, ["x"], bins=2).orderBy("bin_no").collect()
    ] == [1, 2]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 colours"):
        collect_bounded(spark.range(4), 3, "colours")


def assert_within_rank_tolerance(values, estimate, probability):
    epsilon = 1e-9 * abs(estimate)
    assert (values < estimate - epsilon).sum() <= (probability + 0.001) * len(
        values
    ) + 1
    assert (values <= estimate + epsilon).sum() >= (probability - 0.001) * len(
        values
    ) - 1


def assert_sketch_is_close(row, values):
    counts = Counter(value for value in values if value is not None)
    assert row.n_values == counts.total()
    assert abs(row.n_unique - len(counts)) <= max(2, 0.05 * len(counts))
    assert row.top_value in counts if counts else row.top_value is None
    assert (
        max(counts.values(), default=0) - counts[row.top_value] <= 0.01 * row.n_values
    )
    assert abs(row.top_count - counts[row.top_value]) <= 0.01 * row.n_values


@pytest.mark.parametrize("n_rows", [0, 60_000])
def test_sketches_of_unique_empty_and_mostly_null_columns(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "string(id) AS unique_",
        "string(NULL) AS absent",
        "'' AS empty",
        "IF(id % 9 = 0, string(id % 2), NULL) AS rare",
    )
    arrow_table = df.toArrow()
    for row in sketch_categorical(df, df.columns).collect():
        assert_sketch_is_close(row, arrow_table[row.column_name].to_pylist())
