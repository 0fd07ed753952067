"""Exact-size splitting and sampling, plus shuffling and noise injection.

All randomness is derived from a unique ``key`` column and a seed, so results are independent of input
ordering and partitioning, and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealdesk.functions.randomness import (
    SEED,
    normal,
    random_bits,
    uniform,
    uniform_between,
)
from dealdesk.operators.ordering import uniform_range_boundaries, top_k, with_row_index
from dealdesk.operators.quantiles import quantiles
from dealdesk.operators.sizing import attach_summary, collect_bounded

BATCH_SIZE = 64

# Quantile bounds for what-if sampling and grids, so that outliers do not inflate the range.
RANGE_QUANTILES = {"lo": 0.01, "hi": 0.99}

_MAX_CLASSES = 1_000
_DIGIT_BITS = 12
_MOST_LISTED_LOTS = 1 << 15


def count_rows_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each observed class. Raise ``ValueError`` if any label is null."""
    class_counts = dict(
        collect_bounded(df.groupBy(label).count(), _MAX_CLASSES, f"classes in {label}")
    )
    if None in class_counts:
        raise ValueError(f"{class_counts[None]} rows have no {label}")
    return dict(sorted(class_counts.items()))


def compute_class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return balanced class weights: every class has the same total weight and the mean row weight is 1."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * size)
        for label, size in class_counts.items()
    }


def allocate_holdout_counts(
    class_counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate ``ceil(test_share * n)`` test rows across classes by largest remainder; ties go to the lower class."""
    total = sum(class_counts.values())
    n_test = math.ceil(Fraction(str(test_share)) * total)
    quotas = {
        label: divmod(n_test * size, total) for label, size in class_counts.items()
    }
    n_unallocated = n_test - sum(base_count for base_count, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda label: (-quotas[label][1], label))[
        :n_unallocated
    ]
    return {
        label: base_count + (label in rounded_up)
        for label, (base_count, _) in quotas.items()
    }


def _lookup_by_class(label: str, values: Mapping[int, int]) -> Column:
    if not values:
        return F.lit(None).cast("bigint")
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col(label)
    ].cast("bigint")


def _digit_counts(lots: DataFrame, label: str, shift: int) -> dict[int, dict[int, int]]:
    """Count rows by class and high-bit prefix of the random value ``_lot``, both in ascending order."""
    counts = defaultdict(dict)
    counts_df = lots.groupBy(label, F.shiftright("_lot", shift)).count()
    for class_id, prefix, n_rows in collect_bounded(
        counts_df, _MAX_CLASSES << _DIGIT_BITS, f"counts by {label}"
    ):
        counts[class_id][prefix] = n_rows
    if None in counts:
        raise ValueError(f"{sum(counts[None].values())} rows have no {label}")
    return {
        class_id: dict(sorted(buckets.items()))
        for class_id, buckets in sorted(counts.items())
    }


def stratified_split(
    df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` ('train' or 'test') and ``class_test_rows``, the exact test row count of the row's class.

    The rows with the lowest random values in each class form the test set. Radix selection finds each cutoff,
    twelve bits per scan, without sorting or shuffling the rows. The first scan also yields the class counts.
    Once few candidates remain, one scan resolves all remaining bits, so 100 million rows take two scans.
    """
    random_value = random_bits(key, "split", seed)
    shift = 64 - _DIGIT_BITS
    random_df = df.select(label, random_value.alias("_lot"))
    counts = _digit_counts(random_df, label, shift)
    quotas = allocate_holdout_counts(
        {class_id: sum(buckets.values()) for class_id, buckets in counts.items()},
        test_share,
    )
    remaining = {class_id: quota for class_id, quota in quotas.items() if quota}
    cutoffs = {}
    while remaining:
        boundary_prefixes = {}
        for class_id in list(remaining):
            for prefix, n_rows in counts[class_id].items():
                if n_rows > remaining[class_id] and shift:
                    boundary_prefixes[class_id] = prefix
                    break
                cutoffs[class_id] = ((prefix + 1) << shift) - 1
                remaining[class_id] -= n_rows
                if remaining[class_id] <= 0:
                    del remaining[class_id]
                    break
        if boundary_prefixes:
            candidates = random_df.filter(
                F.shiftright("_lot", shift)
                == _lookup_by_class(label, boundary_prefixes)
            )
            n_candidates = sum(
                counts[class_id][prefix]
                for class_id, prefix in boundary_prefixes.items()
            )
            shift = (
                max(shift - _DIGIT_BITS, 0) if n_candidates > _MOST_LISTED_LOTS else 0
            )
            counts = _digit_counts(candidates, label, shift)
    split_name = F.when(
        random_value <= _lookup_by_class(label, cutoffs), "test"
    ).otherwise("train")
    return df.withColumns(
        {"split_name": split_name, "class_test_rows": _lookup_by_class(label, quotas)}
    )


def _take_random_rows(
    df: DataFrame, n_rows: int, n: int, key: str, salt: str, seed: int
) -> DataFrame:
    """Return the ``n`` rows with the lowest random values, ranked from 1 in ``_slot``.

    Without the pre-filter, every task would send ``n`` rows to the final top-k task. The filter has a margin
    of ten standard deviations, so the probability that it changes the result is below 1e-20.
    """
    random_value = uniform(key, salt, seed)
    candidates = df.filter(random_value * n_rows <= n + 10 * math.sqrt(n) + 100)
    return top_k(candidates, n, "_slot", random_value, key)


def sample_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows without replacement, or return all rows if there are fewer."""
    return _take_random_rows(df, df.count(), n, key, "sample", seed).drop("_slot")


def bootstrap(df: DataFrame, key: str, n: int = 200, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows with replacement, indexed by ``draw_id``.

    Each draw picks a random row index. Only the pattern of repeats matters, so the distinct indices are
    mapped to a sample without replacement, which avoids indexing the full table.
    """
    n_rows = df.count()
    row_index = F.floor(uniform("draw_id", "bootstrap", seed) * n_rows)
    draws = df.sparkSession.range(n).select(F.col("id").cast("int").alias("draw_id"))
    ranked_draws = draws.withColumn(
        "_slot", F.dense_rank().over(Window.orderBy(row_index))
    )
    return ranked_draws.join(
        _take_random_rows(df, n_rows, n, key, "bootstrap order", seed), "_slot"
    ).drop("_slot")


def jitter(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    stddev: float = 0.05,
    seed: int = SEED,
) -> DataFrame:
    """Multiply each value by ``1 + e``, where ``e`` is independent zero-mean Gaussian noise with the given ``stddev``."""
    return df.withColumns(
        {
            name: F.col(name) * (1 + stddev * normal(key, f"jitter {name}", seed))
            for name in columns
        }
    )


def resample_uniform(
    df: DataFrame, key: str, column: str, reference_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Resample a column uniformly between its ``RANGE_QUANTILES`` in ``reference_df``, added as ``lo`` and ``hi``."""
    bounds = quantiles(reference_df, [column], RANGE_QUANTILES).select(*RANGE_QUANTILES)
    sampled_value = uniform_between(
        F.col("lo"), F.col("hi"), key, f"redraw {column}", seed
    )
    return attach_summary(df, bounds).withColumn(column, sampled_value)


def with_batch_id(
    df: DataFrame, index_column: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_id`` based on a zero-based row index."""
    return df.withColumn("batch_id", F.expr(f"`{index_column}` DIV {size}"))


def assign_batches(
    df: DataFrame,
    key: str,
    size: int = BATCH_SIZE,
    seed: int = SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Shuffle rows into batches, adding ``shuffle_position``, ``batch_id``, ``batch_rows`` and ``n_batches``.

    Pass ``n_rows`` to avoid an extra scan if the row count is already known.
    """
    n_rows = df.count() if n_rows is None else n_rows
    random_df = df.withColumn("_lot", random_bits(key, "shuffle", seed))
    shuffled = with_row_index(
        random_df, "_lot", "shuffle_position", uniform_range_boundaries(n_rows)
    ).drop("_lot")
    return with_batch_id(shuffled, "shuffle_position", size).withColumns(
        {
            "batch_rows": F.least(F.lit(size), n_rows - F.col("batch_id") * size).cast(
                "int"
            ),
            "n_batches": F.lit(math.ceil(n_rows / size)).cast("bigint"),
        }
    )
