"""Near-duplicate detection with SimHash, using Golay-code fuzzy keys for candidate generation.

Texts are read once; after that only 64-bit fingerprints are shuffled. Fingerprints are deduplicated before the
search, so a group of exact duplicates costs the same as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.llm import golay
from dealdesk.llm.components import connected_components, union_pairs
from dealdesk.llm.frames import (
    document_key,
    apply_row_udf,
    salted_join,
    text_of,
    unused_column_name,
)
from dealdesk.operators.sizing import join_lookup
from dealdesk.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_ROWS = 8192

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MEMBERS_PER_BATCH = 1 << 18


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority vote over the XXH64 hashes of word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = golay.fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _self_join_buckets(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Self-join each bucket on Hamming distance and return only a spanning forest of the matches."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_end[left]]
        matches = left[
            np.bitwise_count((members[left] ^ members[left + offset]).view(np.uint64))
            <= max_distance
        ]
        roots = union_pairs(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
    )


def _verify_candidate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sub_batch_ids = (
            np.cumsum(batch["members"].value_lengths()) // _MEMBERS_PER_BATCH
        )
        for start, end in pairwise(
            [*np.unique(sub_batch_ids, return_index=True)[1], len(sub_batch_ids)]
        ):
            yield _self_join_buckets(batch["members"][start:end], max_distance)


def _hex_digit_masks(max_distance: int) -> Column:
    """Return all bit masks that clear ``max_distance`` of a fingerprint's 16 hex digits."""
    digit_masks = [
        sum(0xF << 4 * digit for digit in digits)
        for digits in combinations(range(16), max_distance)
    ]
    return F.expr(
        f"array({', '.join(f'{mask}L' for mask in ~np.array(digit_masks, np.uint64).view(np.int64))})"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges (``src``, ``dst``) between distinct fingerprints within Hamming distance ``max_distance``.

    Redundant edges may be omitted, but the connected components are the same as for all matching pairs.

    A large cluster of near-duplicates causes skew, with more than ``bucket_rows`` fingerprints on some Golay keys.
    Those fingerprints are rekeyed once per mask that clears ``max_distance`` hex digits. Every matching pair still
    shares a key, but each key has at most 4,096 fingerprints, so the cost stays linear in the cluster size and no
    match is lost.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys find every pair only up to a distance of {golay.MAX_DISTANCE}"
        )
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _add_bucket_keys, "key int, fingerprint bigint"
    )
    hot_keys = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > bucket_rows).select("key")
    )
    if not hot_keys.isEmpty():
        hot_fingerprints = (
            join_lookup(keyed, hot_keys, ["key"], "semi")
            .select("fingerprint")
            .distinct()
        )
        masked = hot_fingerprints.withColumn(
            "mask", F.explode(_hex_digit_masks(max_distance))
        )
        rekeyed = masked.selectExpr(
            "xxhash64(mask, fingerprint & mask) AS key", "fingerprint"
        )
        keyed = join_lookup(keyed, hot_keys, ["key"], "anti").unionByName(rekeyed)
    buckets = (
        keyed.groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    verify = partial(_verify_candidate_edges, max_distance=max_distance)
    return buckets.select("members").mapInArrow(verify, "src bigint, dst bigint")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    hash_text = partial(simhash, shingle_words=shingle_words)
    fingerprint = apply_row_udf(
        lambda: hash_text, "bigint", text_of("text").cast("binary")
    )
    return materialize(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum document key (``first``), minimum id (``first_id``) and component ``root`` per fingerprint."""
    min_aggs = F.min("document").alias("first"), F.min("document.doc_id").alias(
        "first_id"
    )
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(*min_aggs))
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum id in the
    row's connected component. Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    are preserved. The minimum ignores null ids, so ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance).drop("first")
    )
    component_ids = clusters.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_join(clusters, component_ids, "root", F.col("fingerprint")).select(
        "fingerprint", "component_id"
    )
    rows = fingerprints.select("document.doc_id", "fingerprint")
    return salted_join(rows, labels, "fingerprint", F.col("doc_id")).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per component of :func:`near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest id (nulls first), breaking ties by text hash. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    key_col = unused_column_name(docs, "document")
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical = (
        clusters.groupBy("root").agg(F.min("first").alias(key_col)).select(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical, key_col, "semi")
        .drop(key_col)
    )
