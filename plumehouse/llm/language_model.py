"""Document scoring with a hashed maximum-entropy language model trained on the cluster.

Every word in the training documents is a distinct prediction target, predicted from n-gram and skip-gram features of
the preceding words. The most frequent tokens have their own symbols. The rest are reached through a symbol for their
word shape, which also includes one unknown word, and then through classes of similar frequency. With all weights at 0
this reduces to the unigram model, whose score is also returned as a baseline.

Training runs for one epoch, split into a few steps. In each step, tasks sum the gradient over their partition of the
tokens, Spark aggregates the partial sums by block, and the weights are updated with a damped diagonal Newton step.
The weights do not depend on how the rows are partitioned. The weights and the softmax tree grow with the corpus, so
an executor's tasks share one copy of them, and the gradient is collected a few blocks at a time.

A null or empty text is a single end token. Every row is counted, trained on and scored, including duplicates. Without
training documents every token is unknown.
"""

import math
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import iadd

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from plumehouse.llm import maxent
from plumehouse.llm.batches import Columns, map_batches, slice_batches
from plumehouse.llm.documents import KEY, keyed_texts
from plumehouse.llm.maxent import (
    TokenBatch,
    SoftmaxTree,
    gradient_sums,
    log10_probabilities,
)
from plumehouse.llm.shared_arrays import SharedArrays
from plumehouse.llm.vocabulary import (
    COMMON_WORDS,
    SHAPES,
    Vocabulary,
    count_and_encode,
    unpack_codes,
)

SMOOTHING = 0.1
STEPS = 4

_DAMPING = 0.45
_L2_PENALTY = 2.0
_WEIGHT_LIMIT = 8.0
_GRADIENT_BLOCKS = 256
_GRADIENT_FETCH_BATCHES = 8
_CODE_BYTES_PER_BATCH = 2**19
_COUNT_BYTES = 4
# Each task emits a full gradient, so once all cores are busy it should process several tokens per weight.
_TOKENS_PER_WEIGHT_IN_TASK = 3
_ROWS_PER_SQRT_TOKENS = 64
_MIN_HASH_BITS = 16


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    tree: SoftmaxTree
    weights: np.ndarray

    @property
    def symbol_of(self) -> np.ndarray:
        """The symbol of each code."""
        return self.tree.symbol_of

    @property
    def masses(self) -> np.ndarray:
        """The smoothed token count of each symbol. Word-shape symbols also include the count of one unknown word."""
        return np.bincount(
            self.symbol_of, self.vocabulary.code_counts() + SMOOTHING, maxent.SYMBOLS
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row of `docs`.

        Scores are log10 probabilities of the whole text.
        """
        encoded = self.vocabulary.encode(keyed_texts(docs))
        shared_params = _broadcast_factors(
            docs.sparkSession.sparkContext, self.vocabulary, self.weights
        )
        return _score_encoded(
            self.vocabulary, shared_params, self.tree, encoded, ["doc_id"]
        )


def train_language_model(
    docs: DataFrame,
    hash_bits: int | None = None,
    steps: int = STEPS,
    common_words: int = COMMON_WORDS,
) -> LanguageModel:
    """Train on all of `docs`. Word features get `2**hash_bits` weight rows, sized by `hash_bits_for` by default."""
    vocabulary, encoded = count_and_encode(keyed_texts(docs), lit(True), common_words)
    weights = _train_weights(vocabulary, encoded, hash_bits, steps)
    return LanguageModel(vocabulary, _build_vocabulary_tree(vocabulary), weights)


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    hash_bits: int | None = None,
    steps: int = STEPS,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score all rows, encoding the texts only once."""
    texts = keyed_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    vocabulary, encoded = count_and_encode(texts, ~col("held_out"), common_words)
    sc = docs.sparkSession.sparkContext
    training = encoded.filter("NOT held_out")
    shared_params = _broadcast_factors(
        sc, vocabulary, _train_weights(vocabulary, training, hash_bits, steps)
    )
    return _score_encoded(
        vocabulary,
        shared_params,
        _build_vocabulary_tree(vocabulary),
        encoded,
        ["doc_id", "held_out"],
    )


def hash_bits_for(n_tokens: int) -> int:
    """Return log2 of the hash table size. Like a vocabulary, the table grows with the square root of `n_tokens`."""
    return max(
        _MIN_HASH_BITS,
        round(math.log2(_ROWS_PER_SQRT_TOKENS * math.sqrt(n_tokens + 1))),
    )


def _train_weights(
    vocabulary: Vocabulary, encoded: DataFrame, hash_bits: int | None, steps: int
) -> np.ndarray:
    """Fit the model weights on the encoded documents.

    Only the weights stay in driver memory: the tree is broadcast and the curvatures are in a memory-mapped file.
    """
    sc = encoded.sparkSession.sparkContext
    shared_tree = _broadcast_tree(
        sc, _build_vocabulary_tree(vocabulary), without="priors"
    )
    hash_bits = (
        hash_bits_for(vocabulary.total_tokens) if hash_bits is None else hash_bits
    )
    weights = np.zeros((maxent.SYMBOL_ROWS + 2**hash_bits, maxent.WIDTH), np.float32)
    n_tasks = math.ceil(
        vocabulary.total_tokens / steps / (_TOKENS_PER_WEIGHT_IN_TASK * weights.size)
    )
    seeded = encoded.select("codes", xxhash64(*KEY).alias("seed"))
    blocks = np.array_split(weights.ravel(), _GRADIENT_BLOCKS)
    with tempfile.TemporaryFile() as file:
        curvatures = np.array_split(
            np.memmap(file, np.float32, "w+", shape=weights.size), _GRADIENT_BLOCKS
        )
    for step in range(steps):
        minibatch = seeded.filter(pmod("seed", lit(steps)) == step).coalesce(
            max(n_tasks, sc.defaultParallelism)
        )
        for curvature in curvatures:
            curvature /= 2
        for block_id, step_curvature, gradient in _compute_gradient(
            weights, shared_tree, minibatch
        ):
            curvatures[block_id] += step_curvature
            updated = blocks[block_id] + _DAMPING * gradient / (
                curvatures[block_id] + _L2_PENALTY
            )
            np.clip(updated, -_WEIGHT_LIMIT, _WEIGHT_LIMIT, out=blocks[block_id])
    shared_tree.destroy()
    return weights


def _build_vocabulary_tree(vocabulary: Vocabulary) -> SoftmaxTree:
    n_token_symbols = maxent.SYMBOLS - SHAPES
    symbol_of = n_token_symbols + vocabulary.code_shapes().astype(np.uint16)
    n_frequent = min(n_token_symbols, 1 + vocabulary.words)
    symbol_of[:n_frequent] = np.arange(n_frequent)
    return maxent.build_tree(symbol_of, vocabulary.code_counts() + SMOOTHING)


def _broadcast_tree(sc: SparkContext, tree: SoftmaxTree, without: str) -> SharedArrays:
    """Broadcast `tree` with the field `without` emptied. Training does not need `priors`, nor scoring `ladders`."""
    return SharedArrays(sc, **{**vars(tree), without: getattr(tree, without)[:0]})


def _broadcast_factors(
    sc: SparkContext, vocabulary: Vocabulary, weights: np.ndarray
) -> SharedArrays:
    return SharedArrays(
        sc, factors=np.exp(weights), code_counts=vocabulary.code_counts()
    )


def _compute_gradient(
    weights: np.ndarray, shared_tree: SharedArrays, minibatch: DataFrame
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the id, curvature and gradient of each weight block affected by `minibatch`."""
    shared_weights = SharedArrays(minibatch.sparkSession.sparkContext, weights=weights)
    block_sizes = [
        len(block) for block in np.array_split(weights.ravel(), _GRADIENT_BLOCKS)
    ]

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = slice_batches(batches, "codes", _CODE_BYTES_PER_BATCH)
        seeded = (
            (TokenBatch(*unpack_codes(chunk["codes"])), chunk["seed"].to_numpy())
            for chunk in chunks
        )
        with shared_weights.mapped() as params, shared_tree.mapped() as tree_arrays:
            for sums in gradient_sums(
                seeded, params["weights"], SoftmaxTree(**tree_arrays)
            ):
                for block_id, block in enumerate(
                    np.array_split(sums, _GRADIENT_BLOCKS)
                ):
                    if block.any():
                        yield [[block_id], [_compress_sums(block.T)]]

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["sums"])
        )
        for block_id, group in groupby(rows, lambda row: row[0]):
            total = reduce(
                iadd,
                (
                    _decompress_sums(sums.as_py(), block_sizes[block_id])
                    for _, sums in group
                ),
            )
            yield [[block_id], [_compress_sums(total)]]

    schema = "block int, sums binary"
    partials = (
        map_batches(minibatch, compute_partial_sums, schema)
        .repartition("block")
        .coalesce(_GRADIENT_FETCH_BATCHES)
    )
    totals = map_batches(
        partials.sortWithinPartitions("block"), merge_partial_sums, schema
    ).rdd
    for block_id, total in totals.toLocalIterator(prefetchPartitions=True):
        yield block_id, *(
            _decompress_sums(total, block_sizes[block_id]).astype(np.float32)
            * maxent.GRADIENT_UNIT
        )
    # Clean up now: left to the garbage collector, every step's gradient shuffle files would accumulate on disk.
    totals.cleanShuffleDependencies(blocking=True)
    shared_weights.destroy()


def _compress_sums(sums: np.ndarray) -> bytes:
    """Compress two rows of integers as low and high byte planes. Bytes are signed, so most sums need only the low one.

    The few values that overflow 16 bits are stored first, with their indices.
    """
    sums = np.ascontiguousarray(sums).ravel()
    sums_i16 = sums.astype(np.int16)
    overflow_idx = np.flatnonzero(sums_i16 != sums)
    low = sums_i16.astype(np.int8)
    sums_i16 += 128
    sums_i16 >>= 8
    parts = [
        np.array([overflow_idx, sums[overflow_idx]], "<i8"),
        low,
        sums_i16.astype(np.int8),
    ]
    return len(overflow_idx).to_bytes(_COUNT_BYTES, "little") + pa.compress(
        b"".join(parts), "zstd", asbytes=True
    )


def _decompress_sums(compressed: bytes, columns: int) -> np.ndarray:
    overflow_bytes = 16 * int.from_bytes(compressed[:_COUNT_BYTES], "little")
    raw = pa.decompress(
        compressed[_COUNT_BYTES:], overflow_bytes + 4 * columns, "zstd", asbytes=True
    )
    overflow_idx, overflow_values = np.frombuffer(raw[:overflow_bytes], "<i8").reshape(
        2, -1
    )
    low, high = np.frombuffer(raw, np.int8, offset=overflow_bytes).reshape(2, -1)
    sums = ((high.astype(np.int16) << 8) + low).astype(np.int64)
    sums[overflow_idx] = overflow_values
    return sums.reshape(2, columns)


def _score_encoded(
    vocabulary: Vocabulary,
    shared_params: SharedArrays,
    tree: SoftmaxTree,
    encoded: DataFrame,
    carried: list[str],
) -> DataFrame:
    shared_tree = _broadcast_tree(
        encoded.sparkSession.sparkContext, tree, without="ladders"
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        with shared_params.mapped() as params, shared_tree.mapped() as tree_arrays:
            for batch in slice_batches(batches, "codes", _CODE_BYTES_PER_BATCH):
                codes, lengths = unpack_codes(batch["codes"])
                scores = log10_probabilities(
                    TokenBatch(codes, lengths),
                    params["factors"],
                    SoftmaxTree(**tree_arrays),
                )
                counts, doc_offsets = (
                    params["code_counts"].take(codes),
                    np.cumsum(lengths) - lengths,
                )
                per_token = (
                    (counts > 0).astype(np.int64),
                    np.log10(counts + SMOOTHING),
                    scores,
                )
                totals = (np.add.reduceat(values, doc_offsets) for values in per_token)
                yield [*batch.select(carried).columns, lengths, *totals]

    score_fields = StructType.fromDDL(
        "n_tokens bigint, n_known bigint, log_counts double, score double"
    )
    schema = StructType([*encoded.select(*carried).schema, *score_fields])
    log_total = math.log10(
        vocabulary.total_tokens + SMOOTHING * (vocabulary.distinct_tokens + 1)
    )
    return map_batches(encoded.select(*carried, "codes"), score_batches, schema).select(
        *carried,
        "n_tokens",
        "n_known",
        lit(vocabulary.total_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        "score",
    )
