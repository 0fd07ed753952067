"""Cross-document passage deduplication using content-defined chunking.

A gear rolling hash over the last 16 bytes selects chunk boundaries, which makes them shift-resistant: even after an
insertion, a copied passage has the same chunks as its source. Chunks are deduplicated by digest, and only digests
and positions are shuffled to find the duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.llm.frames import (
    apply_row_udf,
    text_of,
    unused_column_name,
    with_struct_fields,
)
from dealdesk.session import materialize

RADIUS = 20
MIN_PASSAGE_BYTES = 112

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_SALT_BUCKETS = 64
_DOCUMENTS_PER_BATCH = 1024
_WHITESPACE_PATTERN = re.compile(rb"\s")
_CHARACTER_START_PATTERN = re.compile(rb"[^\x80-\xbf]|\Z")


def gear_hashes(text: bytes) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + GEAR[byte]`` at every position, vectorized in four doubling steps."""
    hashes = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


def find_chunk_boundaries(text: bytes, radius: int = RADIUS) -> list[int]:
    """Return chunk end offsets, placed after each byte whose gear hash is the minimum within ``radius`` on both sides.

    Chunks average ``2 * radius + 1`` bytes. Unlike a bit mask with a minimum size, this rule does not depend on the
    previous boundary, so a copy aligns with its source from the first boundary on. A chunk that would exceed
    ``5 * radius`` bytes, as in a text that repeats one word, is split at its first minimum hash beyond the radius.
    """
    cut_points, max_chunk_bytes = [], 5 * radius
    hashes = window_min = gear_hashes(text)
    if len(text) > 2 * radius:
        width = 1
        while step := min(width, radius - width):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        center_hashes = hashes[radius:-radius]
        is_local_min = (center_hashes < window_min[: -radius - 1]) & (
            center_hashes <= window_min[radius + 1 :]
        )
        cut_points = (np.flatnonzero(is_local_min) + radius + 1).tolist()
    chunk_ends = []
    for start, end in pairwise([0, *cut_points, len(text)] if text else []):
        while end - start > max_chunk_bytes:
            start += (
                radius
                + int(hashes[start + radius : start + max_chunk_bytes].argmin())
                + 1
            )
            chunk_ends.append(start)
        chunk_ends.append(end)
    return chunk_ends


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
            docs, chunk_counts, digests = (
                batch.slice(offset, _DOCUMENTS_PER_BATCH),
                [],
                [],
            )
            for text in docs["text"].to_pylist():
                chunk_ends = find_chunk_boundaries(text, radius)
                chunk_counts.append(len(chunk_ends))
                digests += [
                    xxhash.xxh3_64_digest(text[start:end])
                    for start, end in pairwise([0, *chunk_ends])
                ]
            doc_keys = docs.drop_columns("text").take(
                np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            )
            chunk_indices = np.concatenate(
                [np.arange(count, dtype=np.int32) for count in chunk_counts]
            )
            digests = np.frombuffer(b"".join(digests), np.int64)
            yield doc_keys.append_column(
                "chunk", pa.array(chunk_indices)
            ).append_column("digest", pa.array(digests))


def _trim_to_word_boundaries(
    text: bytes, start: int, end: int, radius: int
) -> tuple[int, int]:
    """Trim a span to word boundaries, falling back to UTF-8 character boundaries for scripts without spaces."""
    if start > 0:
        space = _WHITESPACE_PATTERN.search(text, start - 1, start + radius)
        start = (
            space.end()
            if space
            else _CHARACTER_START_PATTERN.search(text, start).start()
        )
    if end < len(text):
        reversed_tail = text[max(start, end - radius) : end + 1][::-1]
        space = _WHITESPACE_PATTERN.search(reversed_tail, 1)
        end -= (
            space.start() - 1
            if space
            else _CHARACTER_START_PATTERN.search(
                text[max(end - 3, 0) : end + 1][::-1]
            ).start()
        )
    return start, end


def _strip_repeated_chunks(
    text: bytes | None, repeats: Sequence[int] | None, radius: int, min_bytes: int
) -> tuple:
    """Remove long runs of duplicate chunks and return the text, removed character count and removed spans."""
    if not repeats:
        return text, 0, []
    boundaries = [0, *find_chunk_boundaries(text, radius)]
    repeats = np.sort(repeats)
    segments = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for run in np.split(repeats, np.flatnonzero(np.diff(repeats) > 1) + 1):
        start, end = boundaries[run[0]], boundaries[run[-1] + 1]
        if end - start < min_bytes:
            continue
        start, end = _trim_to_word_boundaries(text, start, end, radius)
        if start < end:
            segments.append(text[byte_offset:start])
            span_start = char_offset + len(segments[-1].decode())
            byte_offset = end
            char_offset = span_start + len(text[start:end].decode())
            removed_spans.append((span_start, char_offset))
    return (
        b"".join([*segments, text[byte_offset:]]),
        sum(end - start for start, end in removed_spans),
        removed_spans,
    )


def _find_repeated_chunks(docs: DataFrame, radius: int) -> DataFrame:
    """Return, per (``doc_id``, ``version``), the indices of chunks that also occur in a document with a smaller id.

    A chunk may occur in a third of all documents, so the join key is salted by document to avoid skew. The
    aggregation records each digest's salts, and its ``owner`` (minimum id) is replicated to those salts only.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(_SALT_BUCKETS)).cast("int")
    chunks = docs.mapInArrow(
        partial(_chunk_documents, radius=radius),
        "doc_id bigint, version int, chunk int, digest bigint",
    )
    chunks = chunks.withColumn("salt", salt)
    shared_digests = (
        chunks.groupBy("digest")
        .agg(
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("last"),
            F.expr("bit_or(1L << salt) AS salts"),
        )
        .filter("owner < last")
        .drop("last")
    )
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)),
        lambda bit: F.bit_get("salts", bit) == 1,
    )
    salted_owners = materialize(
        shared_digests.select("digest", "owner", F.explode(salts).alias("salt"))
    )
    duplicates = chunks.join(salted_owners, ["digest", "salt"]).filter("doc_id > owner")
    return duplicates.groupBy("doc_id", "version").agg(
        F.collect_set("chunk").alias("repeats")
    )


def remove_repeated_passages(
    docs: DataFrame, radius: int = RADIUS, min_passage_bytes: int = MIN_PASSAGE_BYTES
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller ``doc_id``.

    A passage is a run of duplicate chunks spanning at least ``min_passage_bytes``, so common phrases are kept. Chunks
    at the edges of a copy include surrounding text and are also kept, about 50 bytes at each end. The defaults detect
    copies of 270 bytes (about 50 words). All rows and columns are returned, with the updated ``text``,
    ``removed_chars`` and ``removed_spans`` (code point offsets into the original text, end exclusive), which
    overwrite columns of the same names.

    Duplicates within one id are ignored, so duplicate rows get the same result. Rows with a null id or a null or
    empty text are left unchanged and never count as a passage's source. Empty input produces an empty result.
    """
    if radius < 1:
        raise ValueError("The radius must be at least one byte")
    text_bytes = F.make_valid_utf8("text").cast("binary")
    # The hash distinguishes different texts that share an id.
    key_fields = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(text_of("text")).alias("version"),
    ]
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        *key_fields, text_bytes.alias("text")
    )
    key_col = unused_column_name(docs, "identity")
    repeats_col = unused_column_name(docs, "repeats")
    duplicates = (
        _find_repeated_chunks(texts, radius)
        .select(F.struct("doc_id", "version"), "repeats")
        .toDF(key_col, repeats_col)
    )

    strip_chunks = partial(
        _strip_repeated_chunks, radius=radius, min_bytes=min_passage_bytes
    )
    schema = "text string, removed_chars bigint, removed_spans array<struct<start: bigint, end: bigint>>"
    joined = docs.withColumn(key_col, F.struct(*key_fields)).join(
        duplicates, key_col, "left"
    )
    return with_struct_fields(
        joined,
        apply_row_udf(lambda: strip_chunks, schema, text_bytes, F.col(repeats_col)),
    ).drop(key_col, repeats_col)
