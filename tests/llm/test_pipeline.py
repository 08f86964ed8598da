"""End-to-end pipeline tests on a synthetic corpus with low-quality, duplicate and contaminated documents."""

from collections import Counter

import pytest

import corpus_pipeline
from plumehouse.sources.scratch import materialize
from tests.llm.corpora import (
    documents_in,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

QUESTION = generate_text(30, "question")
CLEAN_DOCUMENTS = [
    (doc_id, generate_text(60 + doc_id, doc_id), f"source {doc_id % 3}")
    for doc_id in range(60)
]
LOW_QUALITY_DOCUMENTS = [
    (doc_id, generate_text(doc_id, doc_id).replace(" ", " $$ "), "web")
    for doc_id in range(100, 120)
]
DUPLICATE_DOCUMENT = (200, CLEAN_DOCUMENTS[5][1].replace(" ", "  ", 1), "web")
CONTAMINATED_DOCUMENT = (201, f"{generate_text(50, 'before')} {QUESTION}", "web")


def write_corpus(spark, corpus_dir, rows):
    labels = [
        (row[0], int(row in CLEAN_DOCUMENTS))
        for row in rows
        if row in CLEAN_DOCUMENTS[::2] + LOW_QUALITY_DOCUMENTS[::2]
    ]
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [
        *CLEAN_DOCUMENTS,
        *LOW_QUALITY_DOCUMENTS,
        DUPLICATE_DOCUMENT,
        CONTAMINATED_DOCUMENT,
        *make_edge_case_documents(),
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    return [*map(documents_in, stage_dfs[:-1]), stage_dfs[-1].collect()]


def test_each_filter_removes_targeted_documents_and_keeps_clean_ones(outputs):
    raw, quality_filtered, deduplicated, decontaminated, *_ = outputs

    assert (
        raw
        >= quality_filtered
        >= deduplicated
        >= decontaminated
        >= Counter(CLEAN_DOCUMENTS)
    )
    assert not quality_filtered.keys() & LOW_QUALITY_DOCUMENTS
    assert DUPLICATE_DOCUMENT in quality_filtered - deduplicated
    assert set(deduplicated.values()) == {1}
    assert deduplicated - decontaminated == Counter([CONTAMINATED_DOCUMENT])


def test_upsamples_high_weight_sources_and_tokenizes_every_mixed_row(outputs):
    *_, decontaminated, mixed, tokenized = outputs

    assert mixed.keys() <= decontaminated.keys()
    assert max(mixed.values()) == 3
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row[0] for row in mixed.elements()
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
