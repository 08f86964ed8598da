"""Tests for the named queries on the sample tables."""

import html
import os
import re
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from plumehouse.definitions import sql_definition
from plumehouse.llm import queries
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_ids, num_folds):
    return [zlib.crc32(str(doc_id).encode()) % num_folds == 0 for doc_id in doc_ids]


@pytest.mark.parametrize("name", ["benchmark_contamination", "exact_copies"])
def test_query_matches_sql_definition(spark, sample_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir),
        run_sql(sample_dir, sql_definition(name)),
    )


def test_quality_is_predicted_for_held_out_documents(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas()

    held_out = scores[scores.held_out].merge(table(sample_dir, "labels"))
    assert list(scores.held_out) == is_held_out(scores.doc_id, 5)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_source_mix_is_within_one_document_of_each_target(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()

    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "source_size": "first"}
    )
    target_per_weight = (sources.target / (np.arange(len(sources)) % 3 + 1))[
        sources.target < 3 * sources.source_size
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= mix["size"].max()
    assert (mix.taken <= 3 * mix["size"]).all()


def test_page_main_text_extracts_article(spark, sample_dir):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            page_html.split("<article>")[1].split("</article>")[0].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    actual = collect_sorted_rows(
        queries.page_main_text(spark, sample_dir), "page_id", "url", "text", "n_chars"
    )

    pages = table(sample_dir, "pages").itertuples()
    assert actual == sorted(
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    )


def test_fingerprints_are_sixteen_hex_digits(spark, sample_dir):
    actual = dict(
        collect_sorted_rows(
            queries.near_duplicates(spark, sample_dir), "doc_id", "fingerprint"
        )
    )

    docs = table(sample_dir, "documents").itertuples()
    assert actual == {
        doc.doc_id: f"{reference_simhash(doc.text) % 2**64:016x}" for doc in docs
    }


def test_token_files_match_full_text_encoding(spark, sample_dir):
    docs = table(sample_dir, "documents").sort_values("doc_id")
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in docs.text
    ]

    actual = collect_sorted_rows(queries.token_files(spark, sample_dir))

    assert actual == list(
        zip(
            docs.doc_id,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(zlib.crc32, ids),
        )
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()

    held_out = scores[scores.held_out]
    assert list(scores.held_out) == is_held_out(scores.doc_id, 10)
    assert (held_out.score > held_out.base_score).mean() >= 0.9
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() >= 0.1
