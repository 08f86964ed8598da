"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import get, length, lit

from plumehouse.llm import decontamination
from plumehouse.llm.decontamination import (
    contamination_report,
    cut_benchmark_passages,
    drop_contaminated,
)
from plumehouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    to_multiset,
    documents_in,
    make_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    positions_to_spans,
)

QUESTION = generate_text(20, "question")
WINDOW = " ".join(QUESTION.split()[:13])

# Synthetic benchmark items.
ITEMS = [(10, QUESTION), (9, WINDOW), (9, WINDOW), (3, "Who? Me_too!"), (6, "École")]
ITEMS += [(None, "word"), (4, None), (5, "?!")]
DOCUMENTS = [
    (1, f"Before it: {QUESTION.upper().replace(' ', ' -- ')}\nAnd after.", "web"),
    (2, " ".join(QUESTION.split()[:12]), "web"),
    (3, f"{WINDOW} {generate_text(247, 3)}", "web"),
    (4, f"{WINDOW} {generate_text(248, 4)}", "web"),
    (5, "who me, who me too who me too; who", "web"),
    (5, "who me, who me too who me too; who", "web"),
    (None, QUESTION, None),
    *(
        (offset, f"{generate_text(offset, offset)} {WINDOW} who me too", "web")
        for offset in range(238, 259)
    ),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, DOCUMENTS)


@pytest.fixture(scope="module")
def items(spark):
    return (
        spark.createDataFrame(ITEMS, "item_id bigint, text string")
        .withColumn("words", lit(1))
        .checkpoint()
    )


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def expected_contamination(doc_id, text):
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in ITEMS if words(item_text)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        sorted_ids,
        positions_to_spans(matched_positions),
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "600"])
def test_report_matches_brute_force_with_single_or_multiple_broadcasts(
    settings, docs, items, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})

    assert to_multiset(contamination_report(docs, items)) == to_multiset(
        expected_contamination(*row[:2]) for row in DOCUMENTS
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch, docs, items):
    monkeypatch.setattr(
        decontamination,
        "_hash_of",
        lambda words, start, count: length(get(words, start)) % 2,
    )

    assert to_multiset(contamination_report(docs, items)) == to_multiset(
        expected_contamination(*row[:2]) for row in DOCUMENTS
    )


def test_drops_documents_with_at_least_five_percent_overlap(docs, items):
    retained_docs = documents_in(drop_contaminated(docs, items))

    assert retained_docs == Counter(
        row for row in DOCUMENTS if not expected_contamination(*row[:2])[-1]
    )
    assert DOCUMENTS[2] not in retained_docs and DOCUMENTS[3] in retained_docs


def test_cut_benchmark_passages_removes_only_matched_words(docs, items):
    cleaned_docs = documents_in(cut_benchmark_passages(docs, items))

    assert cleaned_docs.total() == len(DOCUMENTS)
    assert cleaned_docs >= Counter(
        row for row in DOCUMENTS if not expected_contamination(*row[:2])[2]
    )
    assert (
        cleaned_docs[1, "Before it: And after.", "web"],
        cleaned_docs[5, "who me, who", "web"],
        cleaned_docs[None, "", None],
    ) == (1, 2, 1)


def test_handles_empty_inputs(docs, items):
    assert contamination_report(docs.limit(0), items).collect() == []
    assert documents_in(drop_contaminated(docs, items.limit(0))) == Counter(DOCUMENTS)


def test_separators_list_all_non_alphanumeric_ascii_without_ranges():
    characters = "".join(map(chr, range(0x300)))

    assert "-" not in decontamination.SEPARATORS
    assert re.findall(f"[{decontamination.SEPARATORS}]", characters) == re.findall(
        r"[\0-/:-@\[-`{-\x7F]", characters
    )
