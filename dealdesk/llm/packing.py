"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

A document is split only if it exceeds the context window. The pieces are hash-partitioned into shards of bounded
size, and each shard is packed from its length histogram: a window starts with the longest remaining piece, then
subset-sum dynamic programming on a bitset finds the multiset of other lengths that fills it closest to capacity.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.llm.frames import text_of
from dealdesk.llm.tokens import BatchTokenizer

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
PIECES_PER_SHARD = 12_000

_TEXT_BYTES_PER_BATCH = 4 << 20
_SEQUENCE_BITS = 24


def solve_subset_sum(length_counts: Counter[int], max_sum: int) -> Counter[int]:
    """Return the multiset from ``length_counts`` with the largest sum up to ``max_sum``, preferring longer lengths.

    Bit s of ``reachable`` is set if the lengths processed so far can sum to s. Backtracking through the earlier
    bitsets selects the fewest copies needed of each shorter length, which saves short pieces for later gaps.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length in sorted(
        (length for length in length_counts if length <= max_sum), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(length_counts[length], max_sum // length)):
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> remaining) & 1:
            selected[length] += 1
            remaining -= length
    return selected


def minimum_slack_windows(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield windows as indices into ``lengths``. Each pattern is solved once and reused while enough pieces remain."""
    indices_by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        indices_by_length[length].append(index)
    length_counts = Counter(dict(sorted(Counter(lengths).items())))
    while length_counts:
        longest = next(reversed(length_counts))
        length_counts[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(
            length_counts, capacity - longest
        )
        for _ in range(
            min(
                len(indices_by_length[length]) // count
                for length, count in pattern.items()
            )
        ):
            yield [indices_by_length[length].pop() for length in pattern.elements()]
        for length in pattern:
            length_counts[length] = len(indices_by_length[length])
            if not length_counts[length]:
                del length_counts[length]


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    n_slices = max(1, math.ceil(batch.nbytes / _TEXT_BYTES_PER_BATCH))
    for start, end in pairwise(
        np.unique(np.linspace(0, batch.num_rows, n_slices + 1, dtype=int))
    ):
        yield batch.slice(start, end - start)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's documents and split them into pieces. Duplicate rows get a ``salt`` to avoid shard skew.

    The salt counts only identical rows, so a retried task yields the same pieces regardless of row order.
    """
    tokenizer = BatchTokenizer(definition.value)
    seen_counts = Counter()
    for docs in (
        batch_slice for batch in batches for batch_slice in _slice_batch(batch)
    ):
        rows = zip(
            *(docs[name].to_pylist() for name in ("doc_id", "row_hash", "partition"))
        )
        pieces = []
        for (doc_id, row_hash, partition), token_ids in zip(
            rows, tokenizer.encode(docs["text"]), strict=True
        ):
            token_ids = np.append(token_ids, np.uint32(end_id)).astype(
                "<u4", copy=False
            )
            salt = (
                (partition << 32) + seen_counts[row_hash]
                if seen_counts[row_hash]
                else 0
            )
            seen_counts[row_hash] += 1
            for start in range(0, len(token_ids), capacity):
                piece = token_ids[start : start + capacity]
                pieces.append(
                    (doc_id, salt, start, len(piece), len(token_ids), piece.tobytes())
                )
        *int_columns, payloads = zip(*pieces)
        columns = [pa.array(column, pa.int64()) for column in int_columns] + [
            pa.array(payloads, pa.binary())
        ]
        yield pa.record_batch(
            columns, ["doc_id", "salt", "start", "length", "doc_tokens", "ids"]
        )


def _place(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids_crc32", "doc_tokens")]
    )
    lengths = shard["length"].to_pylist()
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    first_id = shard["shard"][0].as_py() << _SEQUENCE_BITS
    for sequence_id, window in enumerate(
        minimum_slack_windows(lengths, capacity), first_id
    ):
        offset = 0
        for piece_index in window:
            sequence_ids[piece_index], offsets[piece_index] = sequence_id, offset
            offset += lengths[piece_index]
    return (
        shard.drop_columns("shard")
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    with_ids: bool = True,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``end_id`` to each and assign every token to one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``ids`` as little-endian uint32 values, their checksum ``ids_crc32``, and its ``offset`` in the sequence
    ``sequence_id``. Sequence IDs are unique but not contiguous. If ``with_ids`` is false, token IDs are neither
    shuffled nor returned. ``tokenizer_file`` is read on the driver and broadcast to the executors.

    Null or empty text produces only ``end_id``. Duplicate rows and rows with a null ID are each packed. If document
    IDs are unique, the result is independent of input partitioning. Other columns are ignored, and empty input
    produces an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    docs = docs.select(F.col("doc_id").cast("bigint"), text_of("text").alias("text"))
    # Each token covers at least one byte, so byte length bounds the piece count without tokenizing twice.
    max_pieces = (
        docs.agg(F.sum(F.floor(F.octet_length("text") / capacity) + 1)).first()[0] or 1
    )
    n_shards = math.ceil(max_pieces / pieces_per_shard)

    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize = partial(
        _tokenize_and_split, definition=definition, capacity=capacity, end_id=end_id
    )
    pieces_df = (
        docs.withColumns(
            {
                "row_hash": F.xxhash64("doc_id", "text"),
                "partition": F.spark_partition_id(),
            }
        )
        .mapInArrow(
            tokenize,
            "doc_id long, salt long, start long, length long, doc_tokens long, ids binary",
        )
        .withColumn("ids_crc32", F.crc32("ids"))
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("doc_id", "salt", "start", "ids_crc32"), F.lit(n_shards)),
        )
        .select(
            "shard",
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            *(["ids"] if with_ids else []),
        )
    )
    output_schema = (
        pieces_df.drop("shard").schema.add("sequence_id", "long").add("offset", "long")
    )
    return pieces_df.groupBy("shard").applyInArrow(
        lambda shard: _place(shard, capacity), output_schema
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of :func:`pack_documents` into one row per training sequence.

    ``ids`` holds the ``n_tokens`` tokens and is padded to ``capacity``, unless ``n_tokens`` is a power of two and the
    sequence can be batched as is. ``doc_ids`` and ``offsets`` give the document boundaries for the attention mask.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
