"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Every word n-gram in the benchmark becomes a pattern in an automaton that scans each normalized text once, without a
shuffle. Words are runs of ASCII digits, letters and non-ASCII characters, with A-Z lowercased, so matching is
insensitive to ASCII case, punctuation and line breaks.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.llm.frames import (
    apply_row_udf,
    text_of,
    unused_column_name,
    with_struct_fields,
)
from dealdesk.operators.sizing import join_lookup
from dealdesk.session import materialize

WINDOW_WORDS = 10

# In each Python worker, an automaton uses about 500 bytes of memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 1 << 20

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_FINDINGS_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " hits: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"
)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match, decoding one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class ContaminationScanner:
    """Aho-Corasick matcher for the word n-grams of a batch of benchmark items."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window_words: int):
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            words = _split_words(text.encode())
            ngram_size = min(window_words, len(words))
            for start in range(len(words) - ngram_size + 1 if words else 0):
                item_ids_by_ngram[
                    _join_padded_words(words[start : start + ngram_size]), ngram_size
                ].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for (pattern, ngram_size), item_ids in item_ids_by_ngram.items():
            self._automaton.add_word(
                pattern, (ngram_size, frozenset(item_ids - {None}))
            )
        self._automaton.make_automaton()

    def _matches(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, frozenset[str]]]:
        if not len(self._automaton):
            return
        text = _join_padded_words(words)
        position = 0
        end_word = 0
        for match_end, (ngram_size, item_ids) in self._automaton.iter(text):
            end_word += text.count(" ", position, match_end)
            position = match_end
            yield end_word - ngram_size, end_word, item_ids

    def scan(self, text: bytes, earlier: dict | None = None) -> tuple:
        """Scan one text and merge its findings with any ``earlier`` findings for other benchmark items."""
        words = _split_words(text)
        ranges = (
            [(hit["first_word"], hit["end_word"]) for hit in earlier["hits"]]
            if earlier
            else []
        )
        item_id_sets = {frozenset(earlier["item_ids"])} if earlier else set()
        for start, end, item_ids in self._matches(words):
            ranges.append((start, end))
            item_id_sets.add(item_ids)
        ranges = _merge_ranges(ranges)
        word_spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
            if ranges
            else []
        )
        hits = [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in ranges
        ]
        return (
            len(words),
            sum(end - start for start, end in ranges),
            sorted(frozenset().union(*item_id_sets)),
            hits,
        )


def _batch_benchmark_items(
    benchmark: DataFrame, fields: Sequence[str], batch_bytes: int
) -> Iterator[list[tuple]]:
    """Yield distinct items in batches of about ``batch_bytes``. The total size is computed before collecting any."""
    texts = F.explode(F.array(*map(text_of, fields)))
    items = benchmark.select(
        F.col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    n_batches = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / batch_bytes
    )
    for batch_index in range(n_batches):
        batch = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_batches)) == batch_index
        )
        yield [tuple(item) for item in batch.collect()]


def _digest() -> Column:
    return F.unhex(F.sha2(text_of("text"), 256))


def _join_previous_findings(
    docs: DataFrame, findings_col: str, pass_results: Sequence[DataFrame]
) -> DataFrame:
    """Join ``pass_results`` (``digest``, ``found``) to ``docs`` by text digest. Each has at most one row per digest."""
    if not pass_results:
        return docs.withColumn(findings_col, F.lit(None).cast(_FINDINGS_SCHEMA))
    digest_col = unused_column_name(docs, "digest")
    aggs = [
        F.flatten(F.collect_list(F.col("found")[name])).alias(name)
        for name in ("item_ids", "hits")
    ]
    findings = (
        reduce(DataFrame.union, pass_results)
        .groupBy("digest")
        .agg(F.struct(*aggs))
        .toDF(digest_col, findings_col)
    )
    return join_lookup(
        docs.withColumn(digest_col, _digest()), materialize(findings), [digest_col]
    ).drop(digest_col)


def _scan_documents(
    docs: DataFrame,
    findings_col: str,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    batch_bytes: int,
) -> DataFrame:
    """Add the findings column. Intermediate passes materialize only their hits, so the corpus is never written."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    text = text_of("text").cast("binary")

    def build_scan_expr(items: list[tuple], *earlier: Column) -> Column:
        items_bc = docs.sparkSession.sparkContext.broadcast(items)
        return apply_row_udf(
            lambda: ContaminationScanner(items_bc.value, window_words).scan,
            _FINDINGS_SCHEMA,
            text,
            *earlier,
        )

    def materialize_hits(items: list[tuple]) -> DataFrame:
        # A row filter would be pushed down and evaluate the UDF a second time, building another automaton.
        matches = F.explode(
            F.filter(
                F.array(build_scan_expr(items)), lambda findings: findings["n_hit"] > 0
            )
        )
        return materialize(
            docs.select(_digest().alias("digest"), matches.alias("found")).distinct()
        )

    item_batches = _batch_benchmark_items(benchmark, fields, batch_bytes)
    pass_results = []
    items = next(item_batches)
    for next_items in item_batches:
        pass_results.append(materialize_hits(items))
        items = next_items
    return _join_previous_findings(docs, findings_col, pass_results).withColumn(
        findings_col, build_scan_expr(items, F.col(findings_col))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the overlap between each ``text`` and ``benchmark`` (``item_id`` and ``fields``).

    Each of ``fields``, such as question and answer, is split into n-grams of ``window_words`` words; a shorter field
    forms a single n-gram. The added columns are ``n_words``, ``n_hit`` (words covered by a matching n-gram),
    ``item_ids`` (distinct, sorted as strings) and ``hits`` (merged match spans as word indices and as code point
    offsets into the original text, end exclusive). They overwrite existing columns with the same names.

    Null text is treated as empty in both documents and items. Items with a null id still match but are omitted from
    ``item_ids``. Duplicate items count once, while duplicate documents are each annotated. An empty benchmark matches
    nothing. A benchmark larger than ``automaton_text_bytes`` is split across multiple automata and passes, with the
    same result; the texts are then shuffled once if the hits are too large to broadcast.
    """
    findings_col = unused_column_name(docs, "findings")
    scanned = _scan_documents(
        docs, findings_col, benchmark, fields, window_words, automaton_text_bytes
    )
    return with_struct_fields(scanned, F.col(findings_col)).drop(findings_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the remaining rows unchanged."""
    findings_col = unused_column_name(docs, "findings")
    scanned = _scan_documents(
        docs, findings_col, benchmark, fields, window_words, automaton_text_bytes
    )
    return scanned.filter(F.col(findings_col)["n_hit"] == 0).drop(findings_col)
