"""Tests for the rule ensemble on held-out documents. Low-quality texts are deliberately corrupted synthetic prose."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit

from plumehouse.llm import rule_fit
from plumehouse.llm.quality import (
    STATISTICS,
    drop_low_quality,
    score_quality,
    train_quality_model,
    with_statistics,
)
from plumehouse.llm.text import WHITE_SPACE
from tests.llm.corpora import (
    documents_in,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows

CORRUPTIONS = (
    lambda text: text.upper(),
    lambda text: text.replace(" ", " ## "),
    lambda text: " ".join(text.split()[:3] * 40),
)


def is_high_quality(doc_id):
    return doc_id % 10 >= len(CORRUPTIONS)


def make_document(doc_id):
    text = generate_text(40 + doc_id % 97, doc_id)
    return (
        doc_id,
        text if is_high_quality(doc_id) else CORRUPTIONS[doc_id % 10](text),
        "web",
    )


def make_labels_df(spark, rows):
    return (
        spark.createDataFrame(rows, "doc_id bigint, quality int")
        .withColumn("label", lit("mine"))
        .checkpoint()
    )


DOCUMENTS = [make_document(doc_id) for doc_id in range(300)]
LABELS = [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(200)]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, DOCUMENTS + make_edge_case_documents())


@pytest.fixture(scope="module")
def model(spark, docs):
    return train_quality_model(docs, make_labels_df(spark, LABELS))


def test_filters_held_out_documents_with_few_rules(spark, model):
    retained_docs = documents_in(
        drop_low_quality(make_documents_df(spark, DOCUMENTS[200:]), model)
    )

    assert retained_docs == Counter(
        row for row in DOCUMENTS[200:] if is_high_quality(row[0])
    )
    assert 0 < len(model.describe()) <= 20


def test_very_long_text_is_not_misclassified_as_repetitive(spark):
    repetitive = [
        (doc_id, " ".join([generate_text(30, doc_id)] * 3), None)
        for doc_id in range(40)
    ]
    varied = [(doc_id, generate_text(90, doc_id), None) for doc_id in range(40, 120)]
    docs = make_documents_df(
        spark, [*repetitive, *varied, (999, generate_text(200_000, "book"), None)]
    )
    model = train_quality_model(
        docs,
        make_labels_df(spark, [(doc_id, int(doc_id >= 40)) for doc_id in range(120)]),
    )

    assert collect_sorted_rows(drop_low_quality(docs, model), "doc_id") == list(
        zip([*range(40, 120), 999])
    )


def test_compiled_rule_scores_match_fitted_model(docs, model):
    stats_pdf = with_statistics(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    ).toPandas()
    features = stats_pdf[list(STATISTICS)].to_numpy()
    logits = model.intercept + sum(
        weight * rule_fit.evaluate_rule(rule, features)
        for rule, weight in model.rules.items()
    )

    scores = [row.score for row in score_quality(docs, model).collect()]

    assert scores == pytest.approx(1 / (1 + np.exp(-logits)))
    assert not features[stats_pdf.doc_id.isin([901, 902])].any()
    expected_docs = (
        row
        for row, score in zip(DOCUMENTS + make_edge_case_documents(), scores)
        if score >= 0.3
    )
    assert documents_in(drop_low_quality(docs, model)) == Counter(expected_docs)


def test_filter_splits_text_once_without_python_udf_or_shuffle(docs, model):
    plan = get_physical_plan(drop_low_quality(docs.select("doc_id", "text"), model))

    assert plan.count(WHITE_SPACE) == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_training_ignores_invalid_labels_and_row_order(spark, docs, model):
    invalid_labels = [
        (None, 1),
        (250, None),
        (251, 0),
        (251, 1),
        (252, 7),
        (5000, 1),
        LABELS[0],
    ]

    assert (
        train_quality_model(
            docs.repartition(5), make_labels_df(spark, invalid_labels + LABELS[::-1])
        )
        == model
    )


def test_training_respects_max_examples(spark, docs):
    model = train_quality_model(
        docs,
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(200)]),
        max_examples=8,
    )

    assert collect_sorted_rows(
        score_quality(docs, model).select("score").distinct()
    ) == [(pytest.approx(9 / 10),)]


def test_empty_tables(spark, docs):
    model = train_quality_model(docs.limit(0), make_labels_df(spark, []))

    assert collect_sorted_rows(
        score_quality(docs, model).select("score").distinct()
    ) == [(0.5,)]
    assert not documents_in(drop_low_quality(docs.limit(0), model))


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(3)
    matches = rng.random((2000, 12)) < 0.4
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3 * matches[:, 0] + 2 * matches[:, 1]))
    ).astype(float)

    intercept, weights = rule_fit.fit_lasso(matches, labels, penalty=30)

    residuals = labels - 1 / (1 + np.exp(-intercept - matches @ weights))
    assert list(np.flatnonzero(weights)) == [0, 1]
    assert [residuals.sum(), *(residuals @ matches)[:2]] == pytest.approx(
        [0, 30, -30], abs=0.2
    )
    assert np.abs(residuals @ matches[:, 2:]).max() < 30
