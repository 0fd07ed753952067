"""Test tokenization against the tokenizers library, subset sum against brute force, and lossless sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealdesk.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    minimum_slack_windows,
    pack_documents,
)
from dealdesk.llm.tokens import BatchTokenizer
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

SPACES = [" ", "  ", "\n", "\t", "\xa0", "\u2003", "\u3000", "\x85", "\x1c"]
WORDS = ["a", "'s", "'", "É", "漢", "😀", "12", "—", " the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(SPACES + WORDS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request, tokenizer_file):
    tokenizer_json = (
        Path(tokenizer_file).with_name(request.param).read_text(encoding="utf-8")
    )
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1))
def test_batch_encoding_matches_single_text_encoding(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    actual = batch_tokenizer.encode(pa.array(["skipped ", *texts]).slice(1))
    assert [ids.tolist() for ids in actual] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    selected = solve_subset_sum(Counter(length_counts), capacity)
    sums = (
        sum(map(int.__mul__, length_counts, counts))
        for counts in product(*(range(n + 1) for n in length_counts.values()))
    )
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(length_counts)


@given(st.lists(st.integers(1, 20)))
def test_assigns_each_chunk_to_exactly_one_window(lengths):
    windows = list(minimum_slack_windows(lengths, 20))
    assert sorted(index for window in windows for index in window) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[index] for index in window) <= 20 for window in windows)


def test_minimum_slack_packs_tighter_than_first_fit():
    assert len(list(minimum_slack_windows([5, 4, 4, 3, 2, 2], 10))) == 2
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 0.9)) % 2048 + 1 for _ in range(5000)]
    assert (
        sum(lengths) / (2048 * len(list(minimum_slack_windows(lengths, 2048)))) > 0.998
    )


def test_chunks_reconstruct_documents_and_sequences(spark, tokenizer_file):
    rows = (
        edge_case_documents()
        + [(10 + n, generate_prose(n, 3 * n)) for n in range(80)]
        + [(7, " a" * 127), (8, " a" * 128)]
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "shard", "start", "offset"
    )
    chunks = pack_documents(docs, tokenizer_file, capacity=128, pieces_per_shard=1000)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        )

    chunk_rows = chunks.orderBy("offset").collect()
    chunks_by_sequence = defaultdict(list)
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(chunk.ids))
            for chunk in chunk_rows
        )
        == expected
    )
    for chunk in chunk_rows:
        assert (4 * chunk.length, chunk.ids_crc32) == (
            len(chunk.ids),
            zlib.crc32(chunk.ids),
        )
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    sequences = assemble_sequences(chunks, capacity=128, pad_id=9).collect()
    assert len(sequences) == len(chunks_by_sequence)
    for sequence in sequences:
        sequence_chunks = chunks_by_sequence[sequence.sequence_id]
        *offsets, n_tokens = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        padding = 0 if n_tokens.bit_count() == 1 else 128 - n_tokens
        assert sequence.offsets == offsets and sequence.n_tokens == n_tokens <= 128
        assert (
            sequence.ids
            == b"".join(chunk.ids for chunk in sequence_chunks)
            + b"\x09\0\0\0" * padding
        )


def test_packing_is_independent_of_partitioning(spark, tokenizer_file):
    docs = documents(spark, [(n, generate_prose(n, n)) for n in range(100)])
    options = {"capacity": 64, "with_ids": False, "pieces_per_shard": 200}
    first, second = (
        pack_documents(df, tokenizer_file, **options)
        for df in (docs, docs.repartition(5))
    )
    assert (
        collect_sorted_rows(first) == collect_sorted_rows(second)
        and "ids" not in first.columns
    )


def test_duplicate_rows_are_distributed_across_shards(spark, tokenizer_file):
    chunks = pack_documents(
        documents(spark, [(1, "same")] * 2000), tokenizer_file, pieces_per_shard=200
    )
    assert max(Counter(row.sequence_id for row in chunks.collect()).values()) < 300


def test_packing_is_independent_of_row_order(spark, tokenizer_file):
    rows = [
        (doc_id, generate_prose(n % 7, 5 + n % 7))
        for doc_id in (None, 1)
        for n in range(100)
    ]
    options = {"capacity": 64, "with_ids": False, "pieces_per_shard": 50}
    first, second = (
        pack_documents(documents(spark, ordered_rows), tokenizer_file, **options)
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), tokenizer_file)
        ).collect()
        == []
    )
