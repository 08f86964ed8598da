"""Tests for token shards, using the tokenizer's full-text encoding as the reference."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumehouse.llm import encoding
from plumehouse.llm.encoding import TextEncoder
from plumehouse.llm.token_shards import write_token_shards
from plumehouse.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import list_data_files, collect_sorted_rows

DOCUMENTS = [
    *make_edge_case_documents(),
    *((doc_id, generate_text(doc_id, doc_id), "web") for doc_id in range(80, 0, -1)),
]

TEXT_FRAGMENTS = [
    *"aZ.,;:!?*%$#&)'s0 \t\n\x0b\x0c\x1c\x85\xa0\u0301\u030cJΣİßé字\u1100\u1161\u0958"
]
TEXT_FRAGMENTS += ["<|endoftext|>", "n't", "'re"]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json, 2)
    assert encoder.goes_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    return write_token_shards(
        make_documents_df(spark, DOCUMENTS),
        path,
        tokenizer_file(),
        end_id=2,
        shard_tokens=1000,
    )


@pytest.fixture(scope="module")
def sequence(shards):
    return [
        (doc_id, offset, token)
        for doc_id, _, ids in read_shard_tokens(shards)
        for offset, token in enumerate(ids)
    ]


def read_shard_tokens(shards):
    rows = shards.documents().orderBy("start").collect()
    assert all(4 * row.n_tokens == len(row.ids) for row in rows)
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def assert_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()))
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=30
        ).map("".join),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_matches_full_text_encoding(encoders, texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch, encoders):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 10)

    for seed in range(3):
        assert_matches_full_text_encoding(
            encoders, [generate_text(900, seed), "long" * 500, "long" * 500]
        )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.sampled_from([1, 2, 64, 511, 512, 513, 1024, 5000]),
    st.sampled_from([1, 2, 3, 70_000]),
    st.integers(0, 9),
)
def test_wavelet_matrix_queries_match_uncompressed_sequence(
    length, alphabet_size, seed
):
    ids = np.random.default_rng(seed).zipf(1.4, length) % alphabet_size

    matrix = WaveletMatrix.build(ids)

    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for symbol in (ids[0], ids.max(), alphabet_size):
        assert matrix.rank(symbol, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(ids == symbol),
        ]
    for symbol in (ids[0], ids.max()):
        positions = np.flatnonzero(ids == symbol)
        assert (
            matrix.select(symbol, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_wavelet_matrix_bits_per_token_is_close_to_entropy():
    ids = np.random.default_rng(1).zipf(1.4, 200_000) % 50_000
    probs = np.unique(ids, return_counts=True)[1] / len(ids)

    assert 8 * WaveletMatrix.build(ids).planes.nbytes / len(ids) == pytest.approx(
        -probs @ np.log2(probs), abs=0.2
    )


def test_documents_round_trip_in_id_order_with_one_file_per_shard(shards):
    tokenizer = Tokenizer.from_file(tokenizer_file())

    doc_ids, starts, ids = zip(*read_shard_tokens(shards))

    expected = (
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2])
        for row in DOCUMENTS
    )
    assert to_multiset(zip(doc_ids, ids)) == to_multiset(expected)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == [0, *accumulate(map(len, ids[:-1]))]
    assert (
        len(list_data_files(f"{shards.path}/shards"))
        == shards.spark.read.parquet(f"{shards.path}/index").count()
        > 5
    )


def test_token_sequence_is_independent_of_partitioning(
    spark, tmp_path, shards, spread_out
):
    rebuilt_shards = write_token_shards(
        make_documents_df(spark, reversed(DOCUMENTS)),
        str(tmp_path),
        tokenizer_file(),
        2,
    )

    assert read_shard_tokens(rebuilt_shards) == read_shard_tokens(shards)


def test_reads_counts_and_searches_tokens_across_shards(shards, sequence):
    start = 700
    end = 4321
    target_token = sequence[1000][2]
    tokens = [token for _, _, token in sequence[start:end]]

    assert collect_sorted_rows(shards.tokens(start, end)) == list(
        enumerate(tokens, start)
    )
    counts = {token: tokens.count(token) for token in (target_token, 2, 60_000)}
    assert dict(shards.counts(list(counts), start, end).collect()) == counts
    expected = [
        (position, *location)
        for position, (*location, token) in enumerate(sequence)
        if token == target_token
    ]
    assert collect_sorted_rows(shards.occurrences(target_token)) == expected


def test_existing_shards_are_not_overwritten(spark, shards):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_shards(
            make_documents_df(spark, []), shards.path, tokenizer_file(), 2
        )


def test_empty_table(spark, tmp_path):
    assert (
        write_token_shards(
            make_documents_df(spark, []), str(tmp_path), tokenizer_file(), 2
        )
        .documents()
        .collect()
        == []
    )
