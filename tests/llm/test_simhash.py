"""Test SimHash, Golay keys and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from dealdesk.llm import golay
from dealdesk.llm.components import connected_components
from dealdesk.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
    simhash,
)
from dealdesk.operators.sizing import create_local_dataframe
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


@given(st.text("aAbÉé😀 \t\n\x0b\x1c\xa0", max_size=40))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("seed", range(5))
def test_values_within_hamming_distance_three_share_a_key(seed):
    value = random.Random(seed).getrandbits(64) if seed else 0
    error_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    keys, source_indices = golay.fuzzy_keys(
        np.array([to_signed_int64(value ^ mask) for mask in error_masks])
    )
    assert (
        len(set(source_indices[np.isin(keys, keys[source_indices == 0])]))
        == len(error_masks)
        == 43_745
    )


def test_key_collisions_are_rare_for_unrelated_values():
    keys, source_indices = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert np.bincount(source_indices).max() == 24
    assert len(keys) - len(np.unique(keys)) < 1e-6 * 20_000**2 / 2


@pytest.mark.parametrize("bucket_rows", [8192, 7, 1])
def test_edges_yield_same_components_as_brute_force(spark, bucket_rows):
    rng, fingerprints = random.Random(1), set()
    for cluster_size, max_flips in [(300, 6), (40, 3), *[(3, 4)] * 100]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, max_flips))
            for _ in range(cluster_size)
        )
        fingerprints |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    edges = find_near_duplicate_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        bucket_rows=bucket_rows,
    ).collect()
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_finds_components_of_path_and_star_graphs_across_shards(spark):
    nodes = random.Random(2).sample(range(-1000, 1000), 260)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], leaf) for leaf in nodes[62:200]),
    ]
    edges += [*zip(nodes[200::2], nodes[201::2]), (nodes[0], nodes[0]), edges[3]]
    result = connected_components(
        create_local_dataframe(spark, edges, "src bigint, dst bigint"),
        edges_per_shard=40,
    )
    assert collect_sorted_rows(result) == sorted(
        reference_component_roots(nodes, edges).items(), key=repr
    )


@pytest.fixture(scope="module")
def corpus():
    base_text = generate_prose(10, 3000)
    near_duplicates = [
        (100 + n, f"{base_text} {generate_prose(n, n)}") for n in range(0, 60, 4)
    ] + [(99, base_text.upper()), (None, base_text)]
    rows = (
        edge_case_documents()
        + near_duplicates
        + [(200 + n, "the same line") for n in range(30)]
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_component_roots(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    return [
        (doc_id, text, fingerprint, roots[fingerprint])
        for (doc_id, text), fingerprint in zip(rows, fingerprints)
    ]


def test_groups_edge_case_rows_and_near_duplicates(spark, corpus):
    def min_doc_id(root):
        return min(
            (row[0] for row in corpus if row[3] == root and row[0] is not None),
            default=None,
        )

    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in corpus]),
        "fingerprint",
        "component_id",
        "root",
    )
    expected = [
        (doc_id, fingerprint, min_doc_id(root))
        for doc_id, _, fingerprint, root in corpus
    ]
    assert collect_sorted_rows(near_duplicate_groups(docs)) == sorted(
        expected, key=repr
    )
    assert len({row[3] for row in corpus}) < len({row[2] for row in corpus})


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in corpus]), "document", "root"
    )
    deduplicated = drop_near_duplicates(docs)
    root_by_row = {row[:2]: row[3] for row in corpus}
    rows = [tuple(row[:2]) for row in deduplicated.collect()]
    assert deduplicated.columns == docs.columns and (200, "the same line") in rows
    assert sorted(root_by_row[row] for row in rows) == sorted(set(root_by_row.values()))


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_edges(
            create_local_dataframe(spark, [], "fingerprint bigint"), max_distance=4
        )
