"""Principal component analysis of the design matrix, used to check whether the outcome classes are separable.

MLlib's PCA materialises the full covariance matrix, which is quadratic in the number of categories. Sums grouped by
the categorical columns are sufficient statistics for that matrix and need only one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.functions.randomness import SEED
from dealdesk.operators.encoding import Encoding

# Subspace dimension and number of power iterations used to approximate the principal axes.
_SUBSPACE, _PRODUCTS = 64, 30


def _principal_axes(
    df: DataFrame, encoding: Encoding, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature means, top ``k`` axes as rows, and explained variance ratios; all zeros for constant data."""
    scaled_exprs = encoding.scaled_sql()
    index = {name: i for i, name in enumerate(encoding.names)}
    n_features = len(index)
    n_numeric = len(scaled_exprs)
    totals = F.array(*[F.expr(f"sum({expr})") for expr in scaled_exprs]).alias("totals")
    pairs = [sorted([left, right]) for left in scaled_exprs for right in scaled_exprs]
    products = F.array(
        *[F.expr(f"sum(({left}) * ({right}))") for left, right in pairs]
    ).alias("products")
    groups = (
        df.groupBy(*encoding.vocabularies)
        .agg(F.count("*").alias("n_rows"), totals, products)
        .collect()
    )
    if len(groups) <= 1 and not any(any(group.products) for group in groups):
        return np.zeros(n_features), np.zeros((k, n_features)), np.zeros(k)

    n_rows = sum(group.n_rows for group in groups)
    group_weights = np.array([[group.n_rows] for group in groups]) / n_rows
    weighted_means = np.array([group.totals for group in groups]) / n_rows
    moments = (
        np.sum([group.products for group in groups], axis=0).reshape(
            n_numeric, n_numeric
        )
        / n_rows
    )
    onehot_idx = np.array(
        [
            [index[f"{col}_{group[col]}"] for group in groups]
            for col in encoding.vocabularies
        ]
    )
    mean = np.append(weighted_means.sum(axis=0), np.zeros(n_features - n_numeric))
    for indices in onehot_idx:
        np.add.at(mean, indices, group_weights[:, 0])

    def multiply_by_covariance(vectors: np.ndarray) -> np.ndarray:
        numeric_part = vectors[:n_numeric]
        onehot_part = vectors[onehot_idx].sum(axis=0)
        result = -np.outer(mean, mean @ vectors)
        result[:n_numeric] += moments @ numeric_part + weighted_means.T @ onehot_part
        for indices in onehot_idx:
            np.add.at(
                result,
                indices,
                weighted_means @ numeric_part + group_weights * onehot_part,
            )
        return result

    basis = np.random.default_rng(SEED).normal(
        size=(n_features, min(n_features, _SUBSPACE))
    )
    for _ in range(_PRODUCTS):
        basis = np.linalg.qr(multiply_by_covariance(basis))[0]
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_covariance(basis))
    total_variance = np.trace(moments) + len(onehot_idx) - mean @ mean
    return (
        mean,
        (basis @ eigenvectors).T[::-1][:k],
        eigenvalues[::-1][:k].clip(min=0) / total_variance,
    )


def pca_projection(
    df: DataFrame, encoding: Encoding, passthrough_cols: Sequence[str], k: int = 2
) -> DataFrame:
    """Project centred rows onto ``pc1``, ``pc2``, ... and add the explained variance ratios ``explained_1``, ...

    The axes are fitted on all rows. Each axis is signed so that its largest-magnitude loading is positive.
    """
    mean, axes, variance_ratios = _principal_axes(df, encoding, k)
    loadings = {
        f"pc{i}": axis * np.sign(axis[np.abs(axis).argmax()])
        for i, axis in enumerate(axes, 1)
    }
    coordinates = [
        (F.col(name) - float(mean @ axis)).alias(name)
        for name, axis in loadings.items()
    ]
    explained = [
        F.lit(ratio).alias(f"explained_{i}")
        for i, ratio in enumerate(variance_ratios.tolist(), 1)
    ]
    return encoding.with_products(df, loadings).select(
        *passthrough_cols, *coordinates, *explained
    )
