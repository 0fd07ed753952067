"""Test automaton-based decontamination against a brute-force sliding window. All questions are synthetic."""

import random
import re

import pytest

from dealdesk.llm import decontamination
from dealdesk.llm.decontamination import drop_contaminated, find_contamination
from dealdesk.operators.sizing import create_local_dataframe
from dealdesk.session import materialize
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_contamination(text, items, window_words=10):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        width = min(window_words, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("automaton_text_bytes", [1 << 20, 120])
def test_overlapping_windows_match_reference(spark, automaton_text_bytes):
    rng = random.Random(0)

    def generate_text(n_words):
        words = rng.choices(["a", "A", "ab", "é", "É", "😀", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(n, generate_text(2 + n % 5)) for n in range(14)] + [
        (20, None),
        (21, "?!"),
        (None, generate_text(3)),
        (3, generate_text(3)),
    ]
    items += [items[0], (100, items[0][1])]
    docs = documents(spark, [(n, generate_text(n % 40)) for n in range(300)])
    result = find_contamination(
        docs,
        benchmark(spark, items),
        window_words=3,
        automaton_text_bytes=automaton_text_bytes,
    )
    for row in result.collect():
        assert (row.n_words, row.n_hit, row.item_ids) == reference_contamination(
            row.text, items, 3
        )
        for hit in row.hits:
            assert (
                tokenize_words(row.text[hit.start : hit.end])
                == tokenize_words(row.text)[hit.first_word : hit.end_word]
            )


def test_hit_offsets_refer_to_original_text(spark):
    benchmark_df = create_local_dataframe(
        spark,
        [("q1", "Who rang the bell?", "The old miller")],
        "item_id string, q string, a string",
    )
    text = "😀 …  WHO rang --\nthe bell!! Not the old millers, but 'the old MILLER'."
    (row,) = find_contamination(
        documents(spark, [(1, text)]), benchmark_df, fields=["q", "a"]
    ).collect()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "WHO rang --\nthe bell",
        "the old MILLER",
    ]
    assert (row.n_hit, row.item_ids) == (7, ["q1"])


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = generate_prose(77, 30).split()
    benchmark_df = benchmark(spark, [(1, " ".join(item_words))])
    clean_rows = [*edge_case_documents(), (20, " ".join(item_words[5:14]))]
    contaminated_rows = [
        (21, " ".join(item_words[5:15])),
        (4, f"{generate_prose(5, 60_000)} {' '.join(item_words)}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows), "findings", "n_hit", "fields"
    )
    result = drop_contaminated(docs, benchmark_df)
    assert result.columns == docs.columns and collect_sorted_rows(
        result.select("doc_id", "text")
    ) == sorted(clean_rows, key=repr)
    assert sorted(
        row.n_hit for row in find_contamination(docs, benchmark_df).collect()
    ) == [0] * len(clean_rows) + [10, 30]


def test_multiple_automata_materialize_hits_without_text(
    spark, monkeypatch, as_if_large
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(n, generate_prose(70 + n, 12)) for n in range(8)]
    contaminated_rows = [(None, " | ".join(text for _, text in items))] * 50
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents() + contaminated_rows), "digest", "found"
    )
    result = find_contamination(docs, benchmark(spark, items), automaton_text_bytes=250)
    assert result.columns == [*docs.columns, "n_words", "n_hit", "item_ids", "hits"]
    counts = sorted((row.n_hit, len(row.item_ids)) for row in result.collect())
    assert counts == [(0, 0)] * len(edge_case_documents()) + [(96, 8)] * 50
    assert len(materialized_dfs) > 2 and all(
        "text" not in df.columns and df.count() <= 1 for df in materialized_dfs
    )


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        documents(spark, edge_case_documents()), benchmark(spark, [])
    ).count() == len(edge_case_documents())
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
