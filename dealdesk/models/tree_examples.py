"""Tree training data, binned once and cached on the executors, with distributed histogram aggregation."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.models.tree_blocks import (
    Pair,
    Split,
    Tree,
    covering_groups,
    negative_gradients,
    predict_margins,
    sum_by_column_pairs,
    predict_nodes,
)
from dealdesk.models.workers import settle_worker
from dealdesk.operators.encoding import Encoding

# MLlib's defaults for the number of bins and the approximate sample size used to compute their edges.
_BINS = 32
_BIN_SAMPLE_ROWS = 10_000

_PIECE_ROWS = 32_768
_FEWEST_TASK_ROWS = 100_000
_MOST_TASK_ROWS = 4_000_000
# Each pass evaluates the trees missing from the cached margins, so refresh the cache after this many trees.
_UNCACHED_TREES = 10
# Above this many indicators, histograms for all feature pairs cost more than the pass they save.
_MAX_PAIRED_INDICATORS = 1_000


def _sample_for_binning(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Draw the same sample as MLlib's tree trainer for this seed. ``DataFrame.sample`` would select different rows."""
    if fraction >= 1:
        return rows
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _compute_bin_edges(samples: np.ndarray, n_expected: float) -> np.ndarray:
    """Return quantile bin edges at value midpoints. As in MLlib, a sample below ``n_expected`` rows is zero-padded."""
    values, counts = np.unique(samples[samples != 0].astype(float), return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > 0.5:
        zero_idx = values.searchsorted(0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= _BINS:
        return midpoints
    edges = []
    target_count = n_expected / _BINS
    cumulative_counts = counts.cumsum()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += n_expected / _BINS
    return np.array(edges)


def _smaller_children(
    splits: Sequence[Split], parents: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the index of the child with fewer rows for each node in the ``parents`` histograms."""
    *numeric, lines = (histogram[0] for histogram in parents)
    n_rows = lines.sum(axis=0)
    n_right = np.zeros(len(n_rows))
    for node, feature, bin_idx, _ in splits:
        n_right[node] = (
            numeric[feature][bin_idx + 1 :, node].sum()
            if feature < len(numeric)
            else lines[feature, node]
        )
    return 2 * np.arange(len(n_rows)) + (2 * n_right <= n_rows)


@dataclass
class BinnedExamples:
    """Binned training data, cached as an RDD of blocks.

    Each block in ``pieces`` holds bin indices, one-hot indices, labels (-1 or 1) and the margins of the first
    ``n_applied`` trees. ``edges`` holds each numeric feature's bin edges, and ``widths`` the bin counts followed by the
    size of the one-hot index range. ``paired`` caches row counts and target sums for every feature pair, computed for
    the tree at index ``n_paired``.
    """

    pieces: RDD
    edges: Sequence[np.ndarray]
    widths: Sequence[int]
    n_applied: int = 0
    paired: dict[Pair, np.ndarray] = field(default_factory=dict)
    n_paired: int | None = None

    def _apply(self, trees: Sequence[Tree]) -> None:
        stale_rdd = self.pieces
        new_trees = trees[self.n_applied :]
        self.pieces = stale_rdd.map(
            lambda block: (*block[:3], predict_margins(new_trees, *block[:2], block[3]))
        )
        try:
            self.pieces.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
        finally:
            stale_rdd.unpersist()
        self.n_applied = len(trees)

    def _sums(
        self,
        trees: Sequence[Tree],
        levels: Sequence[Sequence[Split]],
        pairs: Sequence[Pair],
        count_rows: bool,
        only_nodes: Sequence[int] = (),
    ) -> dict[Pair, np.ndarray]:
        """Sum targets by column pair in one pass. The columns are the numeric bins, one-hot index and node index.

        The first tree's targets are the labels; later trees use the negative gradients of the log loss.
        Row counts are stored in the imaginary part, so one addition updates both the sum and the count.
        """
        if len(trees) - self.n_applied >= _UNCACHED_TREES:
            self._apply(trees)
        new_trees = trees[self.n_applied :]
        is_first = not trees
        n_bins = [*self.widths, 2 ** len(levels)]
        groups = covering_groups(pairs, n_bins)
        increment = 1j if count_rows else 0.0

        def prepare_block(
            bins: np.ndarray, onehot_idx: np.ndarray, y: np.ndarray, margin: np.ndarray
        ) -> tuple:
            nodes = predict_nodes(levels, bins, onehot_idx)
            if only_nodes:
                idx = np.flatnonzero(
                    np.any([nodes == node for node in only_nodes], axis=0)
                )
                bins, onehot_idx, y, nodes = (
                    arr.take(idx, -1, mode="clip")
                    for arr in (bins, onehot_idx, y, nodes)
                )
                margin = margin.take(idx, mode="clip") if np.ndim(margin) else margin
            targets = (
                y
                if is_first
                else negative_gradients(
                    predict_margins(new_trees, bins, onehot_idx, margin), y
                )
            )
            return [*bins, onehot_idx, nodes], targets + increment

        def aggregate_partition(
            blocks: Iterator[tuple],
        ) -> list[dict[Pair, np.ndarray]]:
            settle_worker()
            return [
                sum_by_column_pairs(
                    (prepare_block(*block) for block in blocks),
                    groups,
                    n_bins,
                    type(increment),
                )
            ]

        return self.pieces.mapPartitions(aggregate_partition).reduce(
            lambda acc, x: {k: acc[k] + x[k] for k in acc}
        )

    def _upper_histograms(
        self, trees: Sequence[Tree], levels: Sequence[Sequence[Split]]
    ) -> list[np.ndarray]:
        """Derive histograms for the root or its children from the pairwise histograms.

        Node assignment at these depths depends on at most one feature, so one pass covers both levels.
        """
        columns = range(len(self.widths))
        if self.n_paired != len(trees):
            cached = self.paired
            sums = self._sums(
                trees, [], list(combinations(columns, 2)), count_rows=not cached
            )
            self.paired = {
                k: np.array([cached[k][0] if cached else hist.imag, hist.real])
                for k, hist in sums.items()
            }
            self.n_paired = len(trees)
        root_col = min(
            [split.place for splits in levels for split in splits] + [columns[-1]]
        )
        values = np.arange(self.widths[root_col])
        node_mask = np.eye(2 ** len(levels))[
            predict_nodes(levels, np.tile(values, (columns[-1], 1)), values)
        ]
        preceding = [self.paired[column, root_col] for column in columns[:root_col]]
        following = [
            self.paired[root_col, column].swapaxes(1, 2)
            for column in columns[root_col + 1 :]
        ]
        histograms = [pair_hist @ node_mask for pair_hist in preceding + following]
        histograms.insert(
            root_col, (preceding + following)[0].sum(axis=1)[..., None] * node_mask
        )
        return histograms

    def _node_histograms(
        self,
        trees: Sequence[Tree],
        levels: Sequence[Sequence[Split]],
        only_nodes: Sequence[int] = (),
    ) -> list[np.ndarray]:
        pairs = [(column, len(self.widths)) for column in range(len(self.widths))]
        sums = self._sums(trees, levels, pairs, count_rows=True, only_nodes=only_nodes)
        return [np.array([sums[pair].imag, sums[pair].real]) for pair in pairs]

    def histograms(
        self,
        trees: Sequence[Tree],
        levels: Sequence[Sequence[Split]],
        parents: Sequence[np.ndarray] = (),
    ) -> list[np.ndarray]:
        """Return the next tree's row counts and target sums by bin and node, per numeric feature and one-hot index.

        If the ``parents`` histograms are given, aggregate only each smaller child and get its sibling by subtraction.
        """
        if len(levels) <= 1 and self.widths[-1] <= _MAX_PAIRED_INDICATORS:
            return self._upper_histograms(trees, levels)
        if not parents:
            return self._node_histograms(trees, levels)
        smaller_nodes = _smaller_children(levels[-1], parents)
        histograms = self._node_histograms(trees, levels, smaller_nodes.tolist())
        for histogram, parent in zip(histograms, parents):
            histogram[..., smaller_nodes ^ 1] = parent - histogram[..., smaller_nodes]
            # Clear the floating-point error that the subtraction leaves in empty bins.
            histogram[1, histogram[0] == 0] = 0
        return histograms


@contextmanager
def binned_examples(
    shards: DataFrame, encoding: Encoding, label: str, seed: int
) -> Iterator[BinnedExamples]:
    """Bin and cache all training rows.

    Shards must be of bounded size. ``encoding`` must have one categorical column and leave numeric features unscaled.
    """
    n_rows = shards.count()
    n_cores = shards.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        math.ceil(n_rows / _FEWEST_TASK_ROWS),
        n_cores * math.ceil(n_rows / _MOST_TASK_ROWS / n_cores),
    )
    fraction = min(_BIN_SAMPLE_ROWS / n_rows, 1.0)
    n_indices = len(encoding.names) + 1
    sample = _sample_for_binning(
        shards.select(*encoding.scales), fraction, seed
    ).toArrow()
    edges = [
        _compute_bin_edges(column.to_numpy(), fraction * n_rows)
        for column in sample.columns
    ]
    encoded_df, numeric_cols, index_cols = encoding.compact(shards)

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(filter(len, batches))):
            return
        flat_values = np.concatenate(
            [
                batch.column(0).flatten().to_numpy(zero_copy_only=False)
                for batch in batches
            ]
        )
        labels, onehot_idx, *numeric = flat_values.reshape(
            sum(map(len, batches)), -1
        ).T.copy()
        if (
            any(np.isnan(column).any() for column in numeric)
            or not np.isin(labels, (0, 1)).all()
        ):
            raise ValueError(
                f"An input is missing or NaN, or {label} is neither 0 nor 1"
            )
        bins = np.array(
            [
                col_edges.searchsorted(column).astype(np.uint8)
                for col_edges, column in zip(edges, numeric)
            ]
        )
        arrays = (
            bins,
            onehot_idx.astype(np.min_scalar_type(n_indices)),
            (2 * labels - 1).astype(np.int8),
        )
        n_blocks = math.ceil(len(labels) / _PIECE_ROWS)
        blocks = zip(*[np.array_split(array, n_blocks, axis=-1) for array in arrays])
        for block_idx, block in enumerate(
            blocks, TaskContext.get().partitionId() * n_blocks
        ):
            yield pa.record_batch(
                {
                    "partition": [block_idx % n_tasks],
                    "piece": [pickle.dumps((*block, 0.0))],
                }
            )

    # Spark transfers one array column to Python faster than the equivalent scalar columns.
    packed_df = encoded_df.select(
        F.array(F.col(label).cast("double"), *index_cols, *numeric_cols).alias("row")
    )
    keyed_rdd = packed_df.mapInArrow(
        bin_partition, "partition bigint, piece binary"
    ).rdd
    blocks = (
        keyed_rdd.partitionBy(n_tasks, int)
        .values()
        .map(pickle.loads)
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    examples = BinnedExamples(
        blocks, edges, [*[len(col_edges) + 1 for col_edges in edges], n_indices]
    )
    try:
        yield examples
    finally:
        examples.pieces.unpersist()
