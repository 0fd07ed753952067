"""Test spot signatures and pruned similarity search against a reference built on Python sets."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dealdesk.llm.common_words import COMMON_WORDS
from dealdesk.llm.spotsigs import likeness, find_similar_documents, spot_signatures
from dealdesk.operators.sizing import create_local_dataframe
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    edge_case_documents,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def reference_signatures(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_positions = [
        position for position, word in enumerate(words) if word not in COMMON_WORDS
    ]
    signatures = set()
    for index, position in enumerate(content_positions):
        chain = tuple(words[i] for i in content_positions[index : index + 3])
        if position and words[position - 1] in COMMON_WORDS:
            signatures.add((words[position - 1], *chain))
        elif COMMON_WORDS.isdisjoint(words[max(position - 12, 0) : position]):
            signatures.add(chain)
    return frozenset(signatures or [(text or "").lower()])


def jaccard(left, right):
    return len(left & right) / len(left | right)


def test_signatures_combine_stopword_with_following_content_words(spark):
    text = "At a rally, to kick off a WEEKLONG campaign for the primary"
    chains = [
        ("a", "rally", "kick", "off"),
        ("to", "kick", "off", "weeklong"),
        ("a", "weeklong", "campaign", "primary"),
        ("the", "primary"),
    ]
    expected = F.sort_array(
        F.array(*(F.xxhash64(*map(F.lit, chain)) for chain in chains))
    )
    assert (
        documents(spark, [(1, text)]).select(spot_signatures() == expected).first()[0]
    )
    assert reference_signatures(text) == set(chains)


@pytest.mark.parametrize("threshold", [0.01, 0.5, 1.0])
def test_similarity_is_jaccard_or_zero_below_threshold(spark, threshold):
    texts = [text for _, text in edge_case_documents()[:-1]] + [
        "the of",
        "of the",
        " ".join(f"w{n}" for n in range(40)),
    ]
    texts += [generate_prose(2, n) for n in (20, 60, 61, 100)] + [
        f"Home | Shop | {generate_prose(2)}"
    ]
    pairs = create_local_dataframe(
        spark, combinations(texts, 2), "a string, b string"
    ).repartition(2)
    scored_pairs = pairs.withColumn(
        "likeness", likeness(spot_signatures("a"), spot_signatures("b"), threshold)
    )
    assert_no_python_udfs(scored_pairs)
    for a, b, actual in scored_pairs.collect():
        similarity = jaccard(reference_signatures(a), reference_signatures(b))
        assert actual == pytest.approx(similarity if similarity >= threshold else 0)


def test_long_texts_are_not_truncated(spark):
    texts = [generate_prose(5, 100_000), "the " * 200_000 + "end"]
    sizes = (
        documents(spark, enumerate(texts)).select(F.size(spot_signatures())).collect()
    )
    assert [row[0] for row in sizes] == [
        len(reference_signatures(text)) for text in texts
    ]


@pytest.mark.parametrize(("threshold", "tile_rows"), [(0.8, 1024), (0.4, 3)])
def test_pruned_search_finds_all_similar_pairs(spark, threshold, tile_rows):
    rows = edge_case_documents()[:-1] + [
        (
            100 + n,
            f"{generate_prose(n % 4, 60 + 3 * n)} {generate_prose(50 + n, n % 9)}",
        )
        for n in range(60)
    ]
    rows += [(200 + n, generate_prose(7)) for n in range(20)]
    signatures_by_id = {}
    for doc_id, text in rows:
        if doc_id is not None:
            signatures_by_id[doc_id] = signatures_by_id.get(
                doc_id, frozenset()
            ) | reference_signatures(text)
    class_ids = {
        doc_id: min(
            other_id
            for other_id in signatures_by_id
            if signatures_by_id[other_id] == signatures
        )
        for doc_id, signatures in signatures_by_id.items()
    }
    pairs = [
        (a, b, jaccard(signatures_by_id[a], signatures_by_id[b]))
        for a, b in combinations(sorted(set(class_ids.values())), 2)
    ]
    expected = sorted((pair for pair in pairs if pair[2] >= threshold), key=repr)

    docs = with_conflicting_columns(documents(spark, rows), "signatures", "class_id")
    members, edges = find_similar_documents(docs, threshold, tile_rows=tile_rows)
    assert dict(members.collect()) == class_ids
    assert collect_sorted_rows(edges) == expected and len(expected) > 20


def test_handles_empty_input(spark):
    assert [df.collect() for df in find_similar_documents(documents(spark, []))] == [
        [],
        [],
    ]
