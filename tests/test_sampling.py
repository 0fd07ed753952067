"""Sampling jobs produce exact sizes and the expected distributions, and are deterministic under any partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealdesk.functions.randomness import random_bits
from dealdesk.operators import sampling
from dealdesk.operators.scenarios import JITTERED_FEATURES
from dealdesk.plans import sampling as jobs
from tests.helpers import assert_same_rows, run_sql_statement

OPERATORS = {
    "split": lambda df: sampling.stratified_split(df, "id", "label"),
    "sample": lambda df: sampling.sample_rows(df, "id", 40),
    "bootstrap": lambda df: sampling.bootstrap(df, "id", 40),
    "jitter": lambda df: sampling.jitter(df, "id", ["x"]),
    "batches": lambda df: sampling.assign_batches(df, "id"),
}


def make_labelled_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id", "int(id % 7 % 3) AS label", "double(id) AS x"
    )


@pytest.fixture(scope="module")
def labelled(medium_dir):
    return (
        run_sql_statement("labelled_deals", medium_dir).to_pandas().set_index("deal_id")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_independent_of_row_order_and_partitioning(spark, name):
    df = make_labelled_df(spark, 300)
    operator = OPERATORS[name]
    assert_same_rows(
        operator(df.repartition(5).sortWithinPartitions(F.desc("id"))), operator(df)
    )
    assert operator(df.where("id < 0")).collect() == []


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ({0: 5, 1: 5, 2: 5}, 0.2, {0: 1, 1: 1, 2: 1}),
        ({0: 2, 1: 2, 2: 2}, 0.2, {0: 1, 1: 1, 2: 0}),
        ({0: 1, 2: 9}, 0.25, {0: 0, 2: 3}),
        ({0: 19, 1: 12, 2: 70}, 0.2, {0: 4, 1: 2, 2: 15}),
    ],
)
def test_holdout_counts_use_largest_remainder_method(sizes, share, quotas):
    assert sampling.allocate_holdout_counts(sizes, share) == quotas


@pytest.mark.parametrize("digit_bits", [2, 12])
def test_holdout_contains_rows_with_lowest_random_keys(spark, monkeypatch, digit_bits):
    monkeypatch.setattr(sampling, "_DIGIT_BITS", digit_bits)
    split = sampling.stratified_split(
        make_labelled_df(spark, 500), "id", "label"
    ).withColumn("lot", random_bits("id", "split"))
    rows = split.toPandas().sort_values("lot")
    assert (
        (rows.groupby("label").cumcount() < rows.class_test_rows)
        == (rows.split_name == "test")
    ).all()


def test_split_randomly_fills_each_class_quota(spark, medium_dir, labelled):
    split = jobs.stratified_split(spark, medium_dir).toPandas()
    holdout = split[split.split_name == "test"]
    quotas = sampling.allocate_holdout_counts(
        labelled.status_class.value_counts().to_dict(), 0.2
    )
    assert sorted(split.deal_id) == sorted(labelled.index) and len(
        holdout
    ) == math.ceil(len(labelled) / 5)
    assert holdout.status_class.value_counts().to_dict() == quotas
    assert (split.class_test_rows == split.status_class.map(quotas)).all()
    assert (holdout.deal_id < split.deal_id.median()).mean() == pytest.approx(
        0.5, abs=0.03
    )


def test_split_and_batches_are_exact_on_large_table_code_paths(spark, as_if_large):
    df = make_labelled_df(spark, 701)
    assert (
        sampling.stratified_split(df, "id", "label")
        .where("split_name = 'test'")
        .count()
        == 141
    )
    assert sorted(
        row.shuffle_position for row in sampling.assign_batches(df, "id").collect()
    ) == list(range(701))


def test_split_rejects_null_labels(spark):
    with pytest.raises(ValueError, match="have no label"):
        sampling.stratified_split(
            make_labelled_df(spark, 9).withColumn("label", F.nullifzero("label")),
            "id",
            "label",
        )


def test_sample_is_representative_subset_of_deals(spark, medium_dir, labelled):
    sample = jobs.sample_deals(spark, medium_dir).toPandas().set_index("deal_id")
    assert len(sample) == 5000 and sample.index.is_unique
    assert sample.equals(labelled.loc[sample.index, sample.columns])
    assert (sample.index < np.median(labelled.index)).mean() == pytest.approx(
        0.5, abs=0.03
    )


def test_bootstrap_rows_match_source_deals(spark, medium_dir, labelled):
    draws = jobs.bootstrap_deals(spark, medium_dir).toPandas()
    assert sorted(draws.draw_id) == list(range(200))
    assert list(draws.deal_size) == list(labelled.deal_size[draws.deal_id])


def test_bootstrap_draws_are_uniform_and_independent(spark):
    drawn_ids = (
        sampling.bootstrap(make_labelled_df(spark, 4), "id", 4000)
        .toPandas()
        .sort_values("draw_id")
        .id.to_numpy()
    )
    assert np.bincount(drawn_ids[:-1] * 4 + drawn_ids[1:]) == pytest.approx(
        np.full(16, 250), abs=55
    )


def test_jitter_is_independent_normal_noise(spark, medium_dir):
    deals = (
        run_sql_statement("scorable_deals", medium_dir).to_pandas().set_index("deal_id")
    )
    jittered = (
        jobs.jitter_deals(spark, medium_dir)
        .toPandas()
        .set_index("deal_id")
        .loc[deals.index]
    )
    noise = (
        (jittered[list(JITTERED_FEATURES)] / deals[list(JITTERED_FEATURES)] - 1)
        .dropna()
        .to_numpy()
    )
    assert noise.mean(axis=0) == pytest.approx(0, abs=0.001)
    assert noise.std(axis=0) == pytest.approx(0.03, abs=0.001)
    assert (abs(noise) < 0.03).mean() == pytest.approx(0.6827, abs=0.01)
    assert np.corrcoef(noise.T) == pytest.approx(np.eye(4), abs=0.03)
    bounds = deals.discount_pct_clipped.quantile([0.01, 0.99]).to_numpy()
    assert np.allclose(jittered[["discount_lo", "discount_hi"]], bounds)
    bin_counts = np.histogram(jittered.discount, 4, bounds)[0]
    assert bin_counts.sum() == len(deals) and bin_counts / len(deals) == pytest.approx(
        0.25, abs=0.015
    )


def test_batches_cover_every_position_once(spark, medium_dir, labelled):
    batches = jobs.training_batches(spark, medium_dir).toPandas()
    assert sorted(batches.shuffle_position) == list(range(len(labelled)))
    assert (batches.batch_id == batches.shuffle_position // 64).all()
    assert (
        batches.batch_rows == batches.groupby("batch_id").deal_id.transform("size")
    ).all()
    assert set(batches.n_batches) == {math.ceil(len(labelled) / 64)}
    assert abs(batches.shuffle_position.corr(batches.deal_id)) < 0.03
