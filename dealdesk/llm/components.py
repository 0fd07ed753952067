"""Distributed connected components for graphs too large to fit on one machine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealdesk.llm.frames import salted_join
from dealdesk.session import materialize

EDGES_PER_SHARD = 500_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find. On input and output, ``roots[i]`` is the smallest member of i's set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_shard_components(edges: pa.Table) -> pa.Table:
    nodes, indices = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    roots = union_pairs(np.arange(len(nodes)), *np.split(indices, 2))
    return pa.table({"node": nodes, "local_root": nodes[roots]})


def connected_components(
    edges: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Map each ``node`` in ``edges`` (``src``, ``dst``: bigint) to its ``root``, the smallest node in its component.

    Edges are hash-partitioned on both endpoints into shards of bounded size, so high-degree nodes do not cause skew.
    Each shard is contracted to its local roots, and local roots that share a node form the edges of the next, smaller
    graph. This repeats until no edges remain. Every level is materialized to shared storage.
    """
    edges = materialize(edges.select("src", "dst"))
    n_edges, levels = edges.count(), []
    while n_edges or not levels:
        n_shards = max(1, math.ceil(n_edges / edges_per_shard))
        sharded_edges = edges.withColumn(
            "shard",
            F.pmod(F.xxhash64("src", "dst", F.lit(len(levels))), F.lit(n_shards)),
        )
        local_roots = sharded_edges.groupBy("shard").applyInArrow(
            _find_shard_components, "node bigint, local_root bigint"
        )
        # A node has at most one row per shard, which bounds the window partition size.
        level = materialize(
            local_roots.withColumn(
                "root", F.min("local_root").over(Window.partitionBy("node"))
            )
        )
        levels.append(level.select("node", "root").distinct())
        edges = (
            level.filter("local_root != root")
            .selectExpr("local_root AS src", "root AS dst")
            .distinct()
        )
        n_edges = edges.count()

    roots = levels.pop()
    for level in reversed(levels):
        root_lookup = roots.selectExpr("node AS root", "root AS final_root")
        joined = salted_join(level, root_lookup, "root", F.col("node"))
        roots = materialize(
            joined.select("node", F.coalesce("final_root", "root").alias("root"))
        )
    return roots
