"""SpotSigs document fingerprints, implemented with native Spark expressions.

Stop words such as "the" are frequent in prose and rare in menus and banners, so they serve as anchors. A spot
signature is an anchor plus the chain of content words that follows it, and a document's fingerprint is its set of
signatures. Fingerprints are compared by Jaccard similarity, with length and prefix filtering to prune candidates
(Theobald, Siddharth and Paepcke, SIGIR 2008).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.llm.arrays import let
from dealdesk.llm.common_words import COMMON_WORDS
from dealdesk.llm.frames import salted_join, text_of
from dealdesk.session import materialize

CHAIN_WORDS = 3
SPOT_DISTANCE = 1
ANCHORLESS_WORDS = 12
SIMILARITY_THRESHOLD = 0.8
TILE_ROWS = 1024

# Tolerance that prevents floating-point rounding from missing an exact integer bound.
_EPSILON = 1e-9


def spot_signatures(
    text_col: str = "text",
    anchors: Collection[str] = COMMON_WORDS,
    chain_words: int = CHAIN_WORDS,
    distance: int = SPOT_DISTANCE,
) -> Column:
    """Return the fingerprint of a text column: its distinct signatures as a sorted array of 64-bit hashes.

    Words are lowercased runs of letters and digits. A chain starts at the content word after an anchor and contains
    up to ``chain_words`` content words, ``distance`` apart. To also distinguish lists and texts in other languages,
    a chain starts wherever the preceding ``ANCHORLESS_WORDS`` words contain no anchor. A text with no content words,
    including a null or empty text, has a single signature: the hash of the full text.
    """
    lower_text = F.lower(text_of(text_col))
    anchors = sorted(anchors)

    def extract_signatures(words: Column) -> Column:
        def hash_chains(content_positions: Column) -> Column:
            def hash_chain(position: Column, index: Column) -> Column:
                def has_anchor_within(lookback: int) -> Column:
                    return (
                        position
                        - F.coalesce(
                            F.get(content_positions, index - lookback), index - lookback
                        )
                        > lookback
                    )

                chain = [
                    F.get(words, F.get(content_positions, index + step * distance))
                    for step in range(chain_words)
                ]
                anchored_hash = F.when(
                    has_anchor_within(1), F.xxhash64(words[position - 1], *chain)
                )
                return anchored_hash.when(
                    ~has_anchor_within(ANCHORLESS_WORDS), F.xxhash64(*chain)
                )

            return F.array_compact(F.transform(content_positions, hash_chain))

        return let(
            F.array_compact(
                F.transform(words, lambda word, i: F.when(~word.isin(anchors), i))
            ),
            hash_chains,
        )

    def to_fingerprint(hashes: Column) -> Column:
        return F.when(
            F.size(hashes) > 0, F.sort_array(F.array_distinct(hashes))
        ).otherwise(F.array(F.xxhash64(lower_text)))

    return let(
        let(
            F.regexp_extract_all(lower_text, F.lit(r"[\p{L}\p{N}\p{M}]+"), 0),
            extract_signatures,
        ),
        to_fingerprint,
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes into geometric ranges so that similar sets fall in the same or adjacent partitions."""
    return F.floor(F.log(max(1 / threshold, 1.1) + _EPSILON, size))


def likeness(
    left: Column, right: Column, threshold: float = SIMILARITY_THRESHOLD
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    The intersection is skipped when the set sizes alone rule out a match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    is_adjacent = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )

    def jaccard(overlap: Column) -> Column:
        similarity = overlap / (min_size + max_size - overlap)
        return F.when(similarity >= threshold, similarity)

    score = F.when(
        is_adjacent & (min_size / max_size >= threshold),
        let(F.size(F.array_intersect(left, right)), jaccard),
    )
    return F.coalesce(score, F.lit(0.0))


def _with_prefix_signatures(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Add ``rarest``: a signature prefix, by ascending corpus frequency, long enough that similar sets must overlap."""
    postings = signature_sets.select(
        "class_id", F.explode("signatures").alias("signature")
    )
    with_counts = salted_join(
        postings, postings.groupBy("signature").count(), "signature", F.col("class_id")
    )
    ranked = with_counts.groupBy("class_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("all")
    )
    prefix_length = (
        F.size("all") - F.ceil(F.size("all") * threshold - _EPSILON) + 1
    ).cast("int")
    prefix = F.filter(
        F.slice("all", 1, prefix_length), lambda entry: entry["count"] > 1
    )
    return signature_sets.join(
        ranked.select("class_id", prefix.alias("rarest")).filter(F.size("rarest") > 0),
        "class_id",
    )


def find_similar_documents(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    signatures: Column | None = None,
    tile_rows: int = TILE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs of ``docs`` (``doc_id``, ``text``) whose :func:`likeness` is at least ``threshold``.

    Documents with identical fingerprints form an equivalence class, identified by its minimum id, and are compared
    only once. Returns two DataFrames: class membership (``doc_id``, ``class_id``) and similar class pairs
    (``left_id`` < ``right_id``, ``likeness``). Candidate pairs must share a prefix signature and fall in the same or
    adjacent length partitions. Postings of a frequent signature are split across tasks in tiles of about ``tile_rows``.

    Rows with a null id cannot be identified and are dropped. Duplicate rows count once, and different texts with the
    same id are treated as one document with the union of their signatures. Other columns are ignored, and empty
    input produces empty results.
    """
    signatures = spot_signatures() if signatures is None else signatures
    exploded = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.explode(signatures).alias("signature")
    )
    fingerprints = exploded.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("signature")).alias("signatures")
    )
    fingerprints = materialize(
        fingerprints.withColumn("digest", F.md5(F.col("signatures").cast("string")))
    )
    classes = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.first("signatures").alias("signatures")
    )
    classes = materialize(classes)
    members = salted_join(
        fingerprints.drop("signatures"),
        classes.drop("signatures"),
        "digest",
        F.col("doc_id"),
    )

    signature_sets = materialize(
        _with_prefix_signatures(classes.drop("digest"), threshold)
    )
    postings = signature_sets.select(
        "class_id", F.size("signatures").alias("size"), F.inline("rarest")
    ).withColumns(
        {
            "partition": length_partition(F.col("size"), threshold),
            "tiles": F.ceil(F.col("count") / tile_rows),
        }
    )
    inverted_index = postings.withColumn(
        "tile", F.pmod(F.xxhash64("class_id"), "tiles")
    ).alias("stored")
    probes = (
        postings.withColumn(
            "partition", F.explode(F.array("partition", F.col("partition") + 1))
        )
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .alias("probe")
    )
    candidates = materialize(
        probes.join(inverted_index, ["signature", "partition", "tile"])
        .filter("(probe.size, probe.class_id) < (stored.size, stored.class_id)")
        .filter(F.col("probe.size") / F.col("stored.size") >= threshold)
        .select(
            F.least("probe.class_id", "stored.class_id"),
            F.greatest("probe.class_id", "stored.class_id"),
        )
        .toDF("left_id", "right_id")
        .distinct()
    )
    for side, other_side in (("left", "right"), ("right", "left")):
        lookup = signature_sets.select("class_id", "signatures").toDF(
            f"{side}_id", side
        )
        candidates = salted_join(
            candidates, lookup, f"{side}_id", F.col(f"{other_side}_id"), "inner"
        )
    similarity = likeness(F.col("left"), F.col("right"), threshold).alias("likeness")
    similar_pairs = candidates.select("left_id", "right_id", similarity).filter(
        "likeness > 0"
    )
    return members.select("doc_id", "class_id"), similar_pairs
