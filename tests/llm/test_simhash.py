"""Tests for SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from plumehouse.llm.bit_planes import find_close_pairs, find_spanning_edges
from plumehouse.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    candidate_tile_pairs,
)
from tests.llm.corpora import (
    to_multiset,
    documents_in,
    make_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    split,
)

ARTICLE = generate_text(1500, "article")
DOCUMENTS = [
    *make_edge_case_documents(),
    *(
        (doc_id, f"{ARTICLE} {generate_text(3, doc_id)}", "web")
        for doc_id in range(20, 40)
    ),
    *((doc_id, generate_text(doc_id, doc_id), "web") for doc_id in range(1, 9)),
]


def reference_simhash(text):
    words = split(lower(text))
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - 2**64 * (bits >> 63)


def hamming_distances(left, right):
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64))


def reference_connected_components(values, radius):
    values = np.unique(np.array(values, np.int64))
    adjacency = hamming_distances(values, values) <= radius
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = next_labels
    return dict(zip(values.tolist(), values[labels].tolist()))


def generate_similar_fingerprints(count, seed, bits=64):
    """Generate fingerprints by flipping up to seven of the top `bits` bits of an earlier fingerprint."""
    rng = np.random.default_rng(seed)
    values = [int(rng.integers(2**63)), 0]
    while len(values) < count:
        flip_mask = sum(
            1 << 63 - int(bit)
            for bit in rng.choice(bits, rng.integers(8), replace=False)
        )
        values.append(values[rng.integers(len(values))] ^ flip_mask)
    return np.array(values[:count], np.uint64).view(np.int64)


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, DOCUMENTS)


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_simhash(text) for _, text, _ in DOCUMENTS]
    groups = reference_connected_components(fingerprints, 4)
    min_doc_ids = {}
    for value, doc_id in zip(fingerprints, (row[0] for row in DOCUMENTS)):
        if doc_id is not None:
            min_doc_ids[groups[value]] = min(
                doc_id, min_doc_ids.get(groups[value], doc_id)
            )
    return [
        (row[0], value, min_doc_ids.get(groups[value]))
        for row, value in zip(DOCUMENTS, fingerprints)
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(st.integers(1, 900), st.integers(1, 200), st.integers(0, 9), st.integers(0, 99))
def test_bit_sliced_search_finds_exactly_the_pairs_within_radius(
    left_count, right_count, radius, seed
):
    left, right = np.split(
        generate_similar_fingerprints(left_count + right_count, seed), [left_count]
    )
    cross_mask = hamming_distances(left, right) <= radius
    self_mask = np.tril(hamming_distances(left, left) <= radius, -1)

    for other, expected_mask in ((right, cross_mask), (None, self_mask)):
        actual = np.hstack(
            [np.stack(pairs) for pairs in find_close_pairs(left, other, radius)]
        )
        assert sorted(actual.T.tolist()) == np.argwhere(expected_mask).tolist()


def test_dense_cluster_is_reduced_to_spanning_tree():
    assert len(find_spanning_edges(np.arange(4000), None, 4)[0]) == 3999


@given(st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**8, 10**11]))
@settings(deadline=None, database=None)
def test_near_duplicates_match_on_some_block_mask_at_any_corpus_size(
    flipped_bits, count
):
    assert any(
        not mask & sum(1 << bit for bit in flipped_bits)
        for mask in block_masks(4, count)
    )


@pytest.mark.parametrize("bits", [64, 22])
def test_tiling_preserves_connected_components(spark, spread_out, bits):
    values = generate_similar_fingerprints(600, 1, bits).tolist()

    groups = group_fingerprints(
        spark.createDataFrame(zip(values), "fingerprint bigint"), tile_size=16
    )

    assert dict(groups.collect()) == reference_connected_components(values, 4)


def test_large_component_is_paired_with_all_other_nodes_but_not_itself(spark):
    component_nodes = range(640)
    other_nodes = range(1000, 1005)
    rows = [(node, 0, cell) for node in component_nodes for cell in (1, 2)] + [
        (node, node, 1) for node in other_nodes
    ]

    pairs_df = candidate_tile_pairs(
        spark.createDataFrame(rows, "node bigint, component bigint, cell bigint"),
        tile_size=16,
    )

    *cross_pairs, self_pair = sorted(
        sorted(map(sorted, row.meeting)) for row in pairs_df.collect()
    )
    assert self_pair == [list(other_nodes)]
    assert [other for _, other in cross_pairs] == [list(other_nodes)] * 40
    assert sorted(node for tile, _ in cross_pairs for node in tile) == list(
        component_nodes
    )


def test_assigns_fingerprint_and_group_min_doc_id_to_every_row(docs, expected):
    assert to_multiset(near_duplicate_groups(docs)) == to_multiset(expected)
    assert {group for doc_id, _, group in expected if doc_id in range(20, 40)} == {20}


def test_deduplication_keeps_one_row_per_group(spread_out, docs, expected):
    expected_docs = {
        row for row, (doc_id, _, group) in zip(DOCUMENTS, expected) if doc_id == group
    }

    assert documents_in(drop_near_duplicates(docs)) == dict.fromkeys(expected_docs, 1)


def test_empty_table(docs):
    assert near_duplicate_groups(docs.limit(0)).collect() == []
