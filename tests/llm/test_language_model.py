"""Tests for the language model: exact counts, normalized probabilities and improved scores on held-out text."""

import math
import mmap
import pickle
import random
import tempfile
import time
from collections import Counter
from copy import deepcopy
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, udf

from plumehouse.llm import language_model, maxent, vocabulary
from plumehouse.llm.language_model import (
    hash_bits_for,
    score_corpus,
    train_language_model,
)
from plumehouse.llm.shared_arrays import SharedArrays
from plumehouse.llm.vocabulary import count_words, unpack_codes
from tests.llm.corpora import (
    make_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    split,
)
from tests.support import list_shuffle_files

ANIMALS = ["cat", "dog", "hen", "owl"]
ANIMAL_SOUNDS = ["purrs", "barks", "clucks", "hoots"]


def generate_skip_gram_text(seed, offset=0):
    """Generate text with a random word between each animal and its sound, so only a skip-gram predicts the sound."""
    rng = random.Random(seed)
    animal_indices = rng.choices(range(4), k=30)
    return " ".join(
        f"the {ANIMALS[i]} w{rng.randrange(200)} {ANIMAL_SOUNDS[(i + offset) % 4]}"
        for i in animal_indices
    )


def order(row):
    return row[0] is None, row[0], row[2]


SKIP_GRAM_DOCUMENTS = [
    (doc_id, generate_skip_gram_text(doc_id), "web") for doc_id in range(120)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, SKIP_GRAM_DOCUMENTS), hash_bits=14
    )


@pytest.mark.parametrize("common_words", [30, 100_000])
def test_counts_and_base_scores_are_exact_with_broadcast_or_join(spark, common_words):
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(40, doc_id), "web") for doc_id in range(30)
    ]
    tokenized_docs = [
        (doc_id, doc_id is not None and doc_id % 3 == 0, [*split(lower(text)), None])
        for doc_id, text, _ in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            *doc_fields,
            len(tokens),
            sum(map(counts.__contains__, tokens)),
            counts.total(),
        )
        + (
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                rel=1e-10,
            ),
        )
        for *doc_fields, tokens in tokenized_docs
    ]

    scored_rows = score_corpus(
        make_documents_df(spark, rows), col("doc_id") % 3 == 0, 10, 1, common_words
    ).collect()

    assert sorted((row[:-1] for row in scored_rows), key=order) == sorted(
        expected, key=order
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_learns_word_order_and_skip_grams_beyond_unigram_baseline(spark, model):
    text = generate_skip_gram_text("unseen")
    shuffled_text = " ".join(random.Random(1).sample(text.split(), 120))
    docs = make_documents_df(
        spark,
        [
            (1, text, None),
            (2, generate_skip_gram_text("unseen", offset=1), None),
            (3, shuffled_text, None),
        ],
    )

    unseen, mismatched, shuffled = model.score(docs).orderBy("doc_id").collect()

    assert shuffled.base_score == pytest.approx(unseen.base_score)
    assert unseen.score > unseen.base_score + 30
    assert unseen.score > mismatched.score + 15
    assert shuffled.score < shuffled.base_score


@pytest.mark.parametrize("context", [[], [1], [1, 2, 900]])
def test_next_symbol_probabilities_sum_to_one(model, context):
    symbols = np.array([[*context, symbol] for symbol in range(maxent.SYMBOLS)])
    tokens = maxent.TokenBatch(
        symbols.ravel(), np.full(maxent.SYMBOLS, len(context) + 1)
    )
    tree = maxent.build_tree(np.arange(maxent.SYMBOLS), model.masses)

    scores = maxent.log10_probabilities(tokens, np.exp(model.weights), tree)

    assert (10 ** scores.reshape(symbols.shape)[:, -1]).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_next_word_probabilities_sum_to_one_and_start_at_unigram_distribution():
    code_to_symbol = np.concatenate(
        [np.arange(768), np.full(3000, 800), np.full(32, 801), np.full(2, 1023)]
    )
    masses = 1 / np.arange(1, len(code_to_symbol) + 1)
    tree = maxent.build_tree(code_to_symbol, masses)
    codes = np.array([[5, 2000, 3801, code] for code in range(len(masses))])
    tokens = maxent.TokenBatch(codes.ravel(), np.full(len(codes), 4))
    factors = (
        np.random.default_rng(1)
        .uniform(0.3, 3, (maxent.SYMBOL_ROWS + 256, maxent.WIDTH))
        .astype(np.float32)
    )

    assert (
        10 ** maxent.log10_probabilities(tokens, factors, tree)[3::4]
    ).sum() == pytest.approx(1, abs=1e-5)
    assert 10 ** maxent.log10_probabilities(tokens, factors**0, tree)[
        3::4
    ] == pytest.approx(masses / masses.sum())


@pytest.mark.parametrize("common_words", [30, 100_000])
def test_model_learns_bigrams_of_rare_words_with_similar_spelling(spark, common_words):
    frequent_text = " ".join(f"w{i}" for i in range(800))
    seen_bigrams, swapped_bigrams = (
        [f"a{i}z b{(i + offset) % 40}y" for i in range(40)] for offset in (0, 1)
    )
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(
            [*seen_bigrams, *swapped_bigrams, *[frequent_text] * 50, *seen_bigrams * 40]
        )
    ]

    scored_df = score_corpus(
        make_documents_df(spark, rows), col("doc_id") < 80, common_words=common_words
    ).filter("held_out")

    scored_rows = scored_df.orderBy("doc_id").collect()
    assert all(
        seen.score > swapped.score + 0.5
        for seen, swapped in zip(scored_rows[:40], scored_rows[40:], strict=True)
    )


def test_vocabulary_codes_are_unique_with_broadcast_or_join(spark, spread_out):
    texts = [generate_text(60, seed) for seed in range(40)] + ["", "x" * 100, "x" * 101]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")

    encoded = (
        count_words(docs, common_words=30).encode(docs).orderBy("doc_id").toArrow()
    )

    codes, _ = unpack_codes(encoded["codes"])
    tokens = [token for text in texts for token in [*split(lower(text)), None]]
    assert (
        len(set(zip(tokens, codes, strict=True)))
        == len(set(tokens))
        == len(set(codes))
        == codes.max() + 1
    )


def test_hash_bits_scale_with_corpus_size():
    assert [
        hash_bits_for(num_tokens) for num_tokens in (0, 10**6, 10**8, 10**10)
    ] == [16, 16, 19, 23]


def test_gradient_sums_are_split_to_avoid_overflow(monkeypatch):
    tree = maxent.build_tree(np.arange(maxent.SYMBOLS), np.ones(maxent.SYMBOLS))
    weights = np.zeros((maxent.SYMBOL_ROWS + 256, maxent.WIDTH), np.float32)
    batches = [
        (maxent.TokenBatch(np.full(200_000, 7), np.array([200_000])), np.array([1]))
    ]
    (total,) = maxent.gradient_sums(batches, weights, tree)
    monkeypatch.setattr(maxent, "_LARGEST_SUM", 2**24)

    partial_sums = [
        part.copy() for part in maxent.gradient_sums(batches, weights, tree)
    ]

    assert max(
        part.max() for part in partial_sums
    ) <= 2**24 < total.max() and np.array_equal(sum(partial_sums), total)


def test_shared_symbol_mass_covers_its_words_plus_one_unknown_word(spark):
    model = train_language_model(
        make_documents_df(spark, [(1, generate_text(9000, "many words"), None)]),
        steps=1,
        hash_bits=8,
    )
    smoothed_counts = np.array([1, *model.vocabulary.common["count"].to_pylist()]) + 0.1

    known_word_masses = np.bincount(
        model.symbol_of[: len(smoothed_counts)], smoothed_counts, maxent.SYMBOLS
    )

    assert model.masses - known_word_masses == pytest.approx(
        [0] * 768 + [0.1] * 256, abs=1e-6
    )


def test_weights_are_independent_of_partitioning(spark, model, spread_out):
    retrained_model = train_language_model(
        make_documents_df(spark, reversed(SKIP_GRAM_DOCUMENTS)).repartition(5),
        hash_bits=14,
    )

    assert np.array_equal(retrained_model.weights, model.weights)


def test_all_tokens_are_unknown_without_training_documents(spark):
    (row,) = score_corpus(
        make_documents_df(spark, [(1, "Two words", None)]),
        lit(True),
        hash_bits=8,
        steps=1,
    ).collect()

    assert row[:-1] == (1, True, 3, 0, 0, pytest.approx(0)) and row.score < 0


def test_handles_empty_input(spark):
    assert (
        score_corpus(
            make_documents_df(spark, []), lit(False), hash_bits=8, steps=1
        ).collect()
        == []
    )


def test_tasks_use_memory_mapped_weights_and_tree(monkeypatch, spark):
    def require_mapped_arrays(func):
        def wrapper(tokens, weights, tree):
            if not all(
                isinstance(array.base, mmap.mmap)
                for array in (weights, *vars(tree).values())
            ):
                raise AssertionError("the task has a copy of its own")
            return func(tokens, weights, tree)

        return wrapper

    for name in ("gradient_sums", "log10_probabilities"):
        wrapped_func = require_mapped_arrays(getattr(maxent, name))
        monkeypatch.setattr(language_model, name, wrapped_func)

    scored_rows = score_corpus(
        make_documents_df(spark, SKIP_GRAM_DOCUMENTS), lit(False), hash_bits=8, steps=2
    ).collect()

    assert len(scored_rows) == len(SKIP_GRAM_DOCUMENTS) and all(
        row.score > row.base_score for row in scored_rows
    )


def test_workers_share_one_memory_mapped_file_and_clean_it_up(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    arrays = {
        "odd": np.arange(5, dtype=np.uint16),
        "blank": np.zeros((3000, 2)),
        "last": np.ones((2, 512), np.float32),
    }
    shared = SharedArrays(
        SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value)), **arrays
    )

    with deepcopy(shared).mapped() as first, deepcopy(shared).mapped() as second:
        assert len(list(tmp_path.iterdir())) == 1
        assert all(
            np.array_equal(mapped[name], arrays[name])
            for mapped in (first, second)
            for name in arrays
        )

    assert not list(tmp_path.iterdir())


def test_encoding_cleans_up_shuffle_files_before_training(monkeypatch, spark):
    docs = make_documents_df(spark, SKIP_GRAM_DOCUMENTS).select("doc_id", "text")
    retained_dfs = []
    materialize = vocabulary.materialize
    vocab = count_words(docs, common_words=5)
    existing_files = list_shuffle_files(spark)

    def materialize_and_prevent_gc(df):
        retained_dfs.append(df)
        df.collect()
        return materialize(df)

    monkeypatch.setattr(vocabulary, "materialize", materialize_and_prevent_gc)
    vocab.encode(docs)

    deadline = time.monotonic() + 10
    while (
        remaining_files := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert retained_dfs and not remaining_files
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_tree_broadcast_is_compressed_losslessly():
    codes, payloads = np.arange(300_000), []
    arrays = vars(
        maxent.build_tree((codes // 300).astype(np.uint16), 50_000 // (codes + 1) + 1.1)
    )

    def fake_broadcast(value):
        payloads.append(pickle.dumps(value))
        return SimpleNamespace(value=value)

    with SharedArrays(
        SimpleNamespace(broadcast=fake_broadcast), **arrays
    ).mapped() as mapped:
        assert all(
            np.array_equal(mapped[name], array) for name, array in arrays.items()
        )
    assert len(payloads[0]) < sum(array.nbytes for array in arrays.values()) / 4


def test_sum_compression_round_trips_any_magnitude_and_sign():
    for values, dtype in (
        ([0], "<i4"),
        ([1, 127, 128, 129, 2**15, 2**31 - 1], "<i4"),
        ([3, 2**40 + 128], "<i8"),
    ):
        sums = np.array([values, [-value for value in values]], dtype)

        assert np.array_equal(
            language_model._decompress_sums(
                language_model._compress_sums(sums), len(values)
            ),
            sums,
        )


def test_words_are_ranked_by_count_when_buckets_and_slices_span_arrow_batches(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    docs = make_documents_df(spark, SKIP_GRAM_DOCUMENTS[:20]).select("doc_id", "text")
    counts = Counter(
        word for _, text, _ in SKIP_GRAM_DOCUMENTS[:15] for word in text.split()
    )
    word_to_shape = {
        word: (ord(word[0]) * 29 + ord(word[-1])) % 256
        for _, text, _ in SKIP_GRAM_DOCUMENTS[:20]
        for word in text.split()
    }
    ranked_words = sorted(
        counts, key=lambda word: (-counts[word], word_to_shape[word], word)
    )
    word_to_code = {
        word: 1
        + (
            ranked_words.index(word)
            if word in counts
            else len(counts) + word_to_shape[word]
        )
        for word in word_to_shape
    }

    encoded = (
        count_words(docs.filter("doc_id < 15"), common_words=1)
        .encode(docs)
        .orderBy("doc_id")
        .toArrow()
    )

    expected = [
        word_to_code.get(word, 0)
        for _, text, _ in SKIP_GRAM_DOCUMENTS[:20]
        for word in [*text.split(), None]
    ]
    assert unpack_codes(encoded["codes"])[0].tolist() == expected


def test_counting_and_encoding_read_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def record_read(text):
        read_count.add(1)
        return text

    docs = make_documents_df(spark, SKIP_GRAM_DOCUMENTS).withColumn(
        "text", udf(record_read, "string", useArrow=False)("text")
    )

    scored_rows = score_corpus(docs, col("doc_id") < 10, hash_bits=8, steps=1).collect()

    assert read_count.value == len(scored_rows) == len(SKIP_GRAM_DOCUMENTS)


def test_count_and_encode_ranks_only_counted_words_across_ranges(spark, spread_out):
    words = [
        "a",
        "aa",
        "a\0a",
        "aéa",
        "é",
        *(f"{stem}{i}z" for stem in ("a", "abcdefgh") for i in range(12)),
    ]
    counts = {
        f"{word}{count}{word}": count
        for word in words
        for count in (1, 2, 126, 127, 128, 129)
    } | {"a": 1}
    texts = [f"{word} " * count for word, count in counts.items()]
    rows = [
        (doc_id, text, text in texts)
        for doc_id, text in enumerate(["", "unseen a", *texts, " "])
    ]
    word_to_shape = {
        word: (word.encode()[0] * 29 + word.encode()[-1]) % 256
        for word in [*counts, "unseen"]
    }
    ranked_words = sorted(
        counts, key=lambda word: (-counts[word], word_to_shape[word], word.encode())
    )
    word_to_code = {
        word: 1
        + (
            ranked_words.index(word)
            if word in counts
            else len(counts) + word_to_shape[word]
        )
        for word in word_to_shape
    }
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, counted boolean")

    vocab, encoded_df = vocabulary.count_and_encode(
        docs, col("counted"), common_words=120
    )

    assert sorted(vocab.counts.collect()) == sorted(
        (word, word_to_shape[word], counts[word], word_to_code[word]) for word in counts
    )
    assert vocab.documents == len(texts) and 0 < len(vocab.common) < len(counts)
    expected = [
        word_to_code.get(word, 0)
        for _, text, _ in rows
        for word in [*text.split(), None]
    ]
    assert (
        unpack_codes(encoded_df.orderBy("doc_id").toArrow()["codes"])[0].tolist()
        == expected
    )


def test_encoding_preserves_word_order_when_slice_contains_blank_chunks(spark):
    texts = [" " * 2**20, "b a " * 2**18, "\n" * 2**20, "a c", ""]
    docs = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(1)

    _, encoded_df = vocabulary.count_and_encode(docs, lit(True))

    codes, _ = unpack_codes(encoded_df.orderBy("doc_id").toArrow()["codes"])
    assert codes.tolist() == [0, *[2, 1] * 2**18, 0, 0, 1, 3, 0, 0]


def test_only_worker_writing_shared_file_deserializes_arrays(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    weights = np.random.default_rng(1).random(2**21 + 5, np.float32)
    loaded_sizes = []

    class LazyBroadcast:
        def __init__(self, value):
            self.pickled = pickle.dumps(value)

        @cached_property
        def value(self):
            loaded_sizes.append(len(self.pickled))
            return pickle.loads(self.pickled)

    shared = SharedArrays(SimpleNamespace(broadcast=LazyBroadcast), weights=weights)

    with deepcopy(shared).mapped() as first, deepcopy(shared).mapped() as second:
        assert all(
            np.array_equal(mapped["weights"], weights) for mapped in (first, second)
        )
    assert sum(loaded_sizes) < weights.nbytes
