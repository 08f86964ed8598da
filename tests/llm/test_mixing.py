"""Tests for source mixing: per-source targets, sampling accuracy and output order."""

from collections import Counter

import pytest

from plumehouse.llm.mixing import plan_mix, round_robin_weights
from tests.llm.corpora import (
    to_multiset,
    documents_in,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split,
)
from tests.support import collect_sorted_rows

# Ten words per document: 2,000 words of web text, 500 of books, 100 of code and 400 of mail.
SOURCES = ["web"] * 200 + ["books"] * 50 + ["code"] * 10 + ["mail"] * 40
DOCUMENTS = [
    (doc_id, generate_text(10, doc_id), source) for doc_id, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, DOCUMENTS)


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        ("web", 1.0),
        ("books", 1.0),
        ("code", 2.0),
        ("mail", None),
        ("absent", 5.0),
    ]
    return spark.createDataFrame(rows, "source string, weight double").checkpoint()


@pytest.fixture(scope="module")
def mix(docs, weights):
    return plan_mix(docs, weights)


def test_redistributes_small_source_shortfall_to_other_sources(mix):
    source_totals_df = (
        mix.report().groupBy("source", "source_size", "target").sum("taken")
    )

    expected = [
        ("books", 500, 1350, 1350),
        ("code", 100, 300, 300),
        ("mail", 400, 0, 0),
        ("web", 2000, 1350, 1350),
    ]
    assert collect_sorted_rows(source_totals_df) == expected


def test_documents_repeat_only_after_full_source_epoch(mix):
    copies = collect_sorted_rows(mix.report().select("source", "copies").distinct())

    assert copies == [
        ("books", 2),
        ("books", 3),
        ("code", 3),
        ("mail", 0),
        ("web", 0),
        ("web", 1),
    ]


def test_every_prefix_matches_target_proportions(mix, docs):
    mixed_rows = mix.documents(docs).collect()

    for prefix_length in range(1, len(mixed_rows)):
        counts = Counter(row.source for row in mixed_rows[:prefix_length])
        expected_counts = [
            prefix_length * proportion for proportion in (0.45, 0.45, 0.1)
        ]
        assert (counts["web"], counts["books"], counts["code"]) == pytest.approx(
            expected_counts, abs=1.5
        )
    web_ids = [row.doc_id for row in mixed_rows if row.source == "web"]
    assert web_ids != sorted(web_ids)


def test_mix_is_independent_of_row_order_and_partitioning(
    spark, mix, spread_out, weights
):
    assert to_multiset(
        plan_mix(make_documents_df(spark, reversed(DOCUMENTS)), weights).queue
    ) == to_multiset(mix.queue)


def test_oversized_budget_is_capped_at_max_epochs(docs, weights):
    report_df = plan_mix(docs, weights, budget=10**6, max_epochs=2).report()

    assert collect_sorted_rows(report_df.select("source", "copies").distinct()) == [
        ("books", 2),
        ("code", 2),
        ("mail", 0),
        ("web", 2),
    ]


def test_edge_case_rows_are_reported_once_and_output_matches_reported_copies(spark):
    rows = make_edge_case_documents()
    docs = make_documents_df(spark, rows)
    weights = round_robin_weights(docs)
    assert collect_sorted_rows(weights) == [
        ("", 1),
        ("Web", 2),
        ("books", 3),
        ("web", 1),
        (None, 2),
    ]

    mix = plan_mix(docs, weights)

    report_rows = mix.report().collect()
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in report_rows
    ) == to_multiset(
        (doc_id, len(split(text)), source) for doc_id, text, source in rows
    )
    copies = {(row.doc_id, row.size): row.copies for row in report_rows}
    expected = Counter(
        row for row in rows for _ in range(copies[row[0], len(split(row[1]))])
    )
    assert documents_in(mix.documents(docs)) == expected
    assert (copies[901, 0], copies[906, 70], copies[None, 70]) == (0, 3, 3)


def test_handles_empty_input(docs, weights):
    assert plan_mix(docs.limit(0), weights).report().collect() == []
