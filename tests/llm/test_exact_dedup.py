"""Tests for exact deduplication, checked against a brute-force pairwise comparison."""

import hashlib

import pytest

from plumehouse.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from plumehouse.llm.text import ascii_lower
from tests.llm.corpora import (
    to_multiset,
    documents_in,
    make_documents_df,
    lower,
    make_edge_case_documents,
)

DOCUMENTS = [
    *make_edge_case_documents(),
    (1, "É", None),
    (2, "é", None),
    (3, "word ", None),
]
DOCUMENTS += [(doc_id, "hot", None) for doc_id in range(10, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, DOCUMENTS)


def expected_duplicates(normalize, select_id):
    for doc_id, text, _ in DOCUMENTS:
        ids = [
            other_id
            for other_id, other_text, _ in DOCUMENTS
            if normalize(other_text or "") == normalize(text or "")
        ]
        keep_id = select_id(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
            normalize(text or "").encode()
        ).hexdigest()


def test_groups_by_normalized_text_and_can_keep_largest_id(docs):
    assert to_multiset(
        group_exact_duplicates(docs, ascii_lower, largest_id=True).drop("text_hash")
    ) == to_multiset(expected_duplicates(lower, max))


def test_hash_collisions_do_not_merge_distinct_texts(spread_out, docs):
    assert to_multiset(
        group_exact_duplicates(docs, hash_bytes=0).drop("text_hash")
    ) == to_multiset(expected_duplicates(str, min))


def test_keeps_exactly_one_row_per_text(docs):
    expected_rows = {
        row
        for row, (*_, is_kept, _) in zip(DOCUMENTS, expected_duplicates(lower, min))
        if is_kept
    }

    assert documents_in(drop_exact_duplicates(docs, ascii_lower)) == dict.fromkeys(
        expected_rows, 1
    )


def test_handles_empty_input(docs):
    assert not documents_in(drop_exact_duplicates(docs.limit(0)))
