"""Deterministic pseudorandom numbers derived by hashing a row's key.

``rand(seed)`` depends on partitioning and may change when a task is retried. These expressions depend
only on the key, the seed and a namespace, which keeps the draws of different steps independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
_FRACTION_BITS = 52


def random_bits(key: str, namespace: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed bigint. The hash is injective on integers, so distinct ids never collide."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), key)


def uniform(key: str, namespace: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(random_bits(key, namespace, seed), 64 - _FRACTION_BITS)
    return (bits + 0.5) / 2.0**_FRACTION_BITS


def uniform_between(
    lower: Column, upper: Column, key: str, namespace: str, seed: int = SEED
) -> Column:
    """Return a uniformly distributed double between ``lower`` and ``upper``."""
    return lower + uniform(key, namespace, seed) * (upper - lower)


def normal(key: str, namespace: str, seed: int = SEED) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(key, f"{namespace} radius", seed)))
    return radius * F.cos(math.tau * uniform(key, f"{namespace} angle", seed))
