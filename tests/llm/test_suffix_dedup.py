"""Tests for repeated-passage detection against a brute-force index of every word n-gram in every document."""

import random
from collections import Counter, defaultdict

import pytest

from plumehouse.llm.documents import keyed_texts
from plumehouse.llm.sparse_suffixes import Minimisers
from plumehouse.llm.suffix_dedup import cut_repeats, repeat_report
from tests.llm.corpora import (
    to_multiset,
    documents_in,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    positions_to_spans,
    split,
)


def expected_repeat_report(docs, length):
    rows = keyed_texts(docs).collect()
    ngram_index = defaultdict(list)
    for row in sorted(
        set(rows), key=lambda row: (row.doc_id is not None, row.doc_id, row.text_hash)
    ):
        words = split(row.text)
        for start in range(len(words) - length + 1):
            ngram_index[tuple(words[start : start + length])].append((row, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for matches in (matches for matches in ngram_index.values() if len(matches) > 1):
        for positions_by_row, occurrences in (
            (repeated, matches),
            (removed, matches[1:]),
        ):
            for row, start in occurrences:
                positions_by_row[row].update(range(start, start + length))
    for row in rows:
        remaining = [
            word
            for position, word in enumerate(split(row.text))
            if position not in removed[row]
        ]
        yield row.doc_id, len(repeated[row]), len(removed[row]), positions_to_spans(
            repeated[row]
        ), positions_to_spans(removed[row]), remaining


def collect_repeat_report(docs, length):
    return (
        (*row[:-1], split(row.text)) for row in repeat_report(docs, length).collect()
    )


def generate_overlapping_texts(seed, words, max_slice_length):
    """Yield documents built from overlapping slices of one text, so matches of all lengths are adjacent when sorted."""
    rng = random.Random(seed)
    for doc_id in range(60):
        starts = [rng.randrange(len(words)) for _ in range(4)]
        slices = (
            " ".join(words[start : start + rng.randrange(max_slice_length)])
            for start in starts
        )
        yield doc_id, "\n".join(slices), "web"


def test_finds_fifty_word_repeats_in_edge_case_rows_and_within_documents(spark):
    repetitive = [
        (100, "again " * 400, "web"),
        (101, f"{generate_text(7, 'loop')} " * 30, "web"),
        (102, "again " * 50, "web"),
    ]
    docs = make_documents_df(
        spark,
        [
            *generate_overlapping_texts(1, generate_text(3000, "whole").split(), 120),
            *repetitive,
            *make_edge_case_documents(),
        ],
    )

    assert to_multiset(collect_repeat_report(docs, 50)) == to_multiset(
        expected_repeat_report(docs, 50)
    )


@pytest.mark.parametrize("length", [1, 9])
def test_finds_matches_across_partition_and_batch_boundaries(spark, spread_out, length):
    words = random.Random(2).choices(["a", "ab", "b", "a\x01"], k=400)
    hot_key_rows = (
        (
            doc_id,
            f"{generate_text(5, doc_id)} {generate_text(12, 'hot')} {generate_text(5, -doc_id)}",
            "web",
        )
        for doc_id in range(100, 140)
    )
    docs = make_documents_df(
        spark,
        [
            *generate_overlapping_texts(2, words, 25),
            *hot_key_rows,
            *[(None, generate_text(20, "twice"), None)] * 9,
        ],
    )

    assert to_multiset(collect_repeat_report(docs, length)) == to_multiset(
        expected_repeat_report(docs, length)
    )


def test_removes_only_later_occurrences_that_meet_min_length(spark):
    passage = generate_text(50, "passage")
    short = generate_text(49, "short")
    unchanged = [
        (1, f"First  {passage}", "web"),
        (3, f"A {short} b", None),
        (4, f"C {short} d", ""),
        (5, None, None),
    ]

    deduped_df = cut_repeats(
        make_documents_df(
            spark, [(2, f" Before\n{passage} after. ", "web"), *unchanged]
        )
    )

    assert documents_in(deduped_df) == Counter(
        [(2, " Before\nafter. ", "web"), *unchanged]
    )


def test_invalid_utf8_is_compared_bytewise(spark):
    # Deliberately corrupted synthetic text.
    rows = [
        (doc_id, generate_text(49, "same").encode() + suffix)
        for doc_id, suffix in enumerate([b" \xff", b" \xff", b" \xfe"])
    ]
    docs = spark.createDataFrame(rows, "doc_id int, raw binary").selectExpr(
        "doc_id", "string(raw) AS text"
    )

    assert to_multiset(
        repeat_report(docs).select("doc_id", "n_repeated")
    ) == to_multiset([(0, 50), (1, 50), (2, 0)])


def test_minimisers_sample_about_one_in_eighteen_suffixes():
    positions, _, _ = Minimisers(50, 16).of(
        generate_text(36_000, "long").encode().split()
    )

    assert len(positions) == pytest.approx(2000, rel=0.1)


def test_empty_table(spark):
    assert repeat_report(make_documents_df(spark, [])).collect() == []
