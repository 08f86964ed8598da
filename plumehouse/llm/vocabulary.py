"""Exact token counts for a corpus, and integer encoding of documents for the language model.

Tokens are the words between ASCII whitespace, with A to Z lower-cased, plus one end token per document. Every word
has a unique code. Only a bounded number of common words is broadcast; the rest get their codes through a join.

Words are shuffled in bundles: one row holds the distinct words of a slice of texts that hash to the same bucket. One
row per word would cost several times as much as counting or looking up that word.

Texts are tokenized only once. Each slice is stored with its bundles and with every token's slice-local id, which are
used both to count the words and, once codes are assigned, to encode the texts.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)
from pyspark.sql.types import StructType

from plumehouse.llm.batches import (
    Columns,
    groups,
    map_batches,
    pack_arrays,
    slice_batches,
    split_words,
    unpack_arrays,
    to_utf8,
)
from plumehouse.operators.joins import union_all
from plumehouse.operators.numbering import materialize_with_row_numbers
from plumehouse.sources.scratch import materialize, short_lived_shuffles, staged

COMMON_WORDS = 2**18
SHAPES = 256
CODE_DTYPE = np.dtype("<u4")

_MAX_COMMON_WORD_LENGTH = 64
_BYTES_PER_BATCH = 8 * 2**20
# A word is shuffled and looked up once per slice that contains it.
_TEXT_BYTES_IN_SLICE = 32 * 2**20
_TEXT_BYTES_IN_CACHE = 2**19
_MIN_BUCKETS = 2**10
_LOW_COUNT = 2**7 - 1
_PREFIX_BYTES = 6
_BUNDLE_SCHEMA = "_bucket int, words string, numbers binary"


@dataclass(frozen=True)
class Vocabulary:
    """Token codes: 0 is the end token, then come words by descending count, then one code per unknown-word shape."""

    counts: DataFrame
    """A materialized table of every `word` with its `shape`, `count` and `code`."""
    common: pa.Table
    """The same columns for the common words, sorted by code."""
    documents: int
    runs: pa.Table
    """The number of `words` per `count` and `shape`, in code order."""

    @property
    def words(self) -> int:
        return int(self.runs["words"].to_numpy().sum())

    @property
    def total_tokens(self) -> int:
        return (
            int(self.runs["words"].to_numpy() @ self.runs["count"].to_numpy())
            + self.documents
        )

    @property
    def distinct_tokens(self) -> int:
        return self.words + (self.documents > 0)

    def code_counts(self) -> np.ndarray:
        return self._by_code(self.documents, "count", np.zeros(SHAPES, np.int64))

    def code_shapes(self) -> np.ndarray:
        return self._by_code(0, "shape", np.arange(SHAPES))

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace the `text` column with `codes` and materialize the result."""
        with staged(_tokenize_slices(texts, lit(False))) as tokenized:
            return self._encode_split(tokenized)

    def _encode_split(self, tokenized: DataFrame) -> DataFrame:
        spark = tokenized.sparkSession
        common = spark.sparkContext.broadcast(
            (self.common["word"].combine_chunks(), self.common["code"].to_numpy())
        )
        slice_codes = _with_rare_codes(
            _assign_common_codes(tokenized, common), self.counts, 1 + self.words
        )
        with short_lived_shuffles(spark):
            encoded = materialize(_with_codes(tokenized.drop("_bundles"), slice_codes))
        common.destroy()
        return encoded

    def _by_code(
        self, end_value: int, column: str, unknown_values: np.ndarray
    ) -> np.ndarray:
        values = np.concatenate(
            [[end_value], self.runs[column].to_numpy(), unknown_values]
        )
        repeats = np.concatenate(
            [[1], self.runs["words"].to_numpy(), np.ones(SHAPES, np.int64)]
        )
        return np.repeat(values.astype(np.min_scalar_type(values.max())), repeats)


def count_words(texts: DataFrame, common_words: int = COMMON_WORDS) -> Vocabulary:
    """Count all words in the `text` column. At most `common_words` of the most frequent short words are common."""
    return _counted(
        _tokenize_slices(texts.select("text"), lit(True)), texts.count(), common_words
    )


def count_and_encode(
    texts: DataFrame, count_filter: Column, common_words: int = COMMON_WORDS
) -> tuple[Vocabulary, DataFrame]:
    """Count the words of the rows matching `count_filter` and encode all rows, tokenizing the texts only once."""
    with staged(_tokenize_slices(texts, count_filter)) as tokenized:
        vocabulary = _counted(
            tokenized, texts.filter(count_filter).count(), common_words
        )
        return vocabulary, vocabulary._encode_split(tokenized)


def pack_codes(codes: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Serialize each document's codes as byte planes, least significant first, so that zero bytes compress well."""
    planes = np.stack(
        [
            (codes >> 8 * byte_index).astype(np.uint8)
            for byte_index in range(CODE_DTYPE.itemsize)
        ]
    )
    return [
        planes[:, start:end].copy().tobytes()
        for start, end in pairwise([0, *np.cumsum(lengths).tolist()])
    ]


def unpack_codes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `pack_codes` back into codes and document lengths."""
    planes = np.hstack(
        [
            np.frombuffer(blob, np.uint8).reshape(CODE_DTYPE.itemsize, -1)
            for blob in packed.to_pylist()
        ]
    )
    return (
        np.stack(planes, axis=1).view(CODE_DTYPE).ravel(),
        pc.binary_length(packed).to_numpy() // CODE_DTYPE.itemsize,
    )


def _tokenize_slices(texts: DataFrame, count_filter: Column) -> DataFrame:
    """Tokenize and drop `text`, storing the `_bundles` of each `_slice` on its first row.

    Only rows matching `count_filter` are counted. At this stage, `codes` holds 1-based local ids into the bundles.
    """
    num_buckets = _bucket_count(texts)
    passthrough_schema = texts.drop("text").schema

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _TEXT_BYTES_IN_SLICE):
            words, chunks = _dictionary_encode(batch)
            order, sizes, joined = _group_by_bucket(words, num_buckets)
            local_ids = np.empty(len(words), CODE_DTYPE)
            counts = np.zeros(len(words), np.int64)
            codes = []
            local_ids[order] = np.arange(1, len(words) + 1)
            for indices, lengths, is_counted in chunks:
                np.add.at(counts, indices[np.repeat(is_counted, lengths)], 1)
                codes += pack_codes(
                    np.insert(local_ids.take(indices), np.cumsum(lengths), 0),
                    lengths + 1,
                )
            packed_counts = pa.array(
                pack_arrays(counts.astype(CODE_DTYPE).take(order), sizes)
            )
            bundles = pa.StructArray.from_arrays(
                [joined, packed_counts], ["words", "numbers"]
            )
            bundles_column = pa.ListArray.from_arrays(
                [0] + [num_buckets] * len(batch), bundles
            )
            yield [
                *batch.select(passthrough_schema.names).columns,
                codes,
                np.arange(len(batch)),
                bundles_column,
            ]

    new_fields = StructType.fromDDL(
        "codes binary, _place bigint, _bundles array<struct<words string, numbers binary>>"
    )
    flagged = texts.withColumn("_counted", coalesce(count_filter, lit(False)))
    tokenized = map_batches(
        flagged, tokenize, StructType([*passthrough_schema, *new_fields])
    )
    return tokenized.withColumn(
        "_slice", monotonically_increasing_id() - col("_place")
    ).drop("_place")


def _dictionary_encode(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Dictionary-encode a slice, returning its distinct words and chunks sized to fit the CPU cache.

    Each chunk holds the dictionary index of each word, the word count of each text, and whether each text is counted.
    """
    chunks = list(slice_batches([batch], "text", _TEXT_BYTES_IN_CACHE))
    words, lengths = zip(
        *(split_words(pc.ascii_lower(chunk["text"])) for chunk in chunks)
    )
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    indices = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(chunk_words) for chunk_words in words])[:-1],
    )
    is_counted = (chunk["_counted"].to_numpy(zero_copy_only=False) for chunk in chunks)
    return encoded.dictionary, list(zip(indices, lengths, is_counted))


def _counted(tokenized: DataFrame, num_documents: int, common_words: int) -> Vocabulary:
    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bucket_batches in groups(batches, "_bucket"):
            words = pa.array([], pa.string())
            totals = np.empty(0, np.int64)
            for batch_words, counts in map(_unpack_bundles, bucket_batches):
                encoded = pa.concat_arrays([words, batch_words]).dictionary_encode()
                words = encoded.dictionary
                counts = np.append(totals, counts)
                totals = np.zeros(len(words), np.int64)
                np.add.at(totals, encoded.indices.to_numpy(), counts)
            shapes = _word_shapes(words)
            yield [words, shapes, totals, _sort_keys(words, shapes, totals)]

    bundles = tokenized.select(
        posexplode("_bundles").alias("_bucket", "bundle")
    ).select("_bucket", "bundle.*")
    bucketed = (
        bundles.filter("words != ''")
        .repartition("_bucket")
        .sortWithinPartitions("_bucket")
    )
    summed = map_batches(
        bucketed, sum_counts, "word string, shape int, count bigint, _key bigint"
    ).filter("count > 0")
    with short_lived_shuffles(tokenized.sparkSession), staged(summed) as totals:
        counts = materialize_with_row_numbers(
            totals.orderBy("_key", "word").drop("_key"), "code"
        )
    runs = counts.groupBy("count", "shape").agg(count("*").alias("words")).toArrow()
    runs = runs.sort_by([("count", "descending"), ("shape", "ascending")])
    return Vocabulary(counts, _most_frequent(counts, common_words), num_documents, runs)


def _sort_keys(words: pa.Array, shapes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build integer sort keys for (count descending, shape, word), so that sorting rarely has to compare strings.

    Keys for low counts, which very many words share, have room to include the word's first bytes.
    """
    prefixes = pc.binary_slice(words.cast(pa.binary()), 0, _PREFIX_BYTES)
    prefixes = np.array(to_utf8(prefixes), "S8").view(">u8") >> 8 * (8 - _PREFIX_BYTES)
    keys = (_LOW_COUNT - counts) * SHAPES + shapes
    return np.where(
        keys < 0, keys, (keys << 8 * _PREFIX_BYTES) + prefixes.astype(np.int64)
    )


def _assign_common_codes(tokenized: DataFrame, common: Broadcast) -> DataFrame:
    """Return each `_slice`'s bundles with codes in `numbers`. Rare words get code 0, and only they stay in `words`."""

    def lookup_common(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "words", _BYTES_PER_BATCH):
            words, lengths = split_words(batch["words"])
            codes = _lookup_codes(words, *common.value)
            rare_indices = np.flatnonzero(codes == 0)
            rare_words = _join_words(
                words.take(rare_indices),
                np.searchsorted(rare_indices, np.cumsum(lengths)),
            )
            yield [
                batch["_slice"],
                batch["_bucket"],
                rare_words,
                pack_arrays(codes, lengths),
            ]

    bundles = tokenized.select(
        "_slice", posexplode("_bundles.words").alias("_bucket", "words")
    ).filter("words != ''")
    return map_batches(bundles, lookup_common, f"_slice bigint, {_BUNDLE_SCHEMA}")


def _with_rare_codes(
    bundles: DataFrame, counts: DataFrame, oov_offset: int
) -> DataFrame:
    """Return the complete `codes` per `_slice` and `_bucket`. Out-of-vocabulary (OOV) words get their shape's code."""
    num_buckets = _bucket_count(bundles)

    def bundle_vocab(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _coalesce_batches(batches):
            yield _pack_bundles(*batch.columns, num_buckets)

    def lookup_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bucket_batches in groups(batches, "_bucket"):
            vocab_words = pa.array([], pa.string())
            vocab_codes = np.empty(0, CODE_DTYPE)
            for batch in bucket_batches:
                num_vocab_rows = batch["_slice"].null_count
                (new_words, codes), queries = (
                    _unpack_bundles(batch[:num_vocab_rows]),
                    batch[num_vocab_rows:],
                )
                vocab_words = pa.concat_arrays([vocab_words, new_words])
                vocab_codes = np.append(vocab_codes, codes)
                if queries.num_rows:
                    words = split_words(queries["words"])[0]
                    rare_codes = _lookup_codes(words, vocab_words, vocab_codes)
                    oov_codes = oov_offset + _word_shapes(words).astype(CODE_DTYPE)
                    codes, lengths = unpack_arrays(queries["numbers"], CODE_DTYPE)
                    codes = codes.copy()
                    codes[np.flatnonzero(codes == 0)] = np.where(
                        rare_codes, rare_codes, oov_codes
                    )
                    yield [
                        queries["_slice"],
                        queries["_bucket"],
                        pack_arrays(codes, lengths),
                    ]

    combined = union_all(
        [
            bundles,
            map_batches(counts.select("word", "code"), bundle_vocab, _BUNDLE_SCHEMA),
        ]
    ).repartition("_bucket")
    vocab_first = combined.sortWithinPartitions("_bucket", asc_nulls_first("_slice"))
    return map_batches(
        vocab_first, lookup_rare, "_slice bigint, _bucket int, codes binary"
    )


def _with_codes(tokenized: DataFrame, slice_codes: DataFrame) -> DataFrame:
    """Replace each slice's local word ids with the vocabulary codes in `slice_codes`."""
    schema = tokenized.drop("_slice").schema

    def remap_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for slice_group in groups(batches, "_slice"):
            code_by_id = np.zeros(1, CODE_DTYPE)
            for batch in slice_group:
                num_bundles = batch.num_rows - batch["_bucket"].null_count
                code_by_id = np.append(
                    code_by_id,
                    unpack_arrays(batch["codes"][:num_bundles], CODE_DTYPE)[0],
                )
                for rows in slice_batches(
                    [batch[num_bundles:].select(schema.names)], "codes"
                ):
                    local_ids, lengths = unpack_codes(rows["codes"])
                    yield [
                        *rows.drop_columns(["codes"]).columns,
                        pack_codes(code_by_id.take(local_ids), lengths),
                    ]

    combined = union_all([tokenized, slice_codes]).repartition("_slice")
    return map_batches(
        combined.sortWithinPartitions("_slice", asc_nulls_last("_bucket")),
        remap_ids,
        schema,
    )


def _bucket_count(df: DataFrame) -> int:
    """Return the number of buckets: at least one per task, since a task holds one bucket's distinct words at a time."""
    return max(
        _MIN_BUCKETS, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _group_by_bucket(
    words: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Hash words into buckets. Return their sort order by bucket, the bucket sizes, and each bucket's joined words."""
    bucket_ids = (
        np.fromiter(map(zlib.crc32, to_utf8(words)), np.uint32, len(words))
        % num_buckets
    )
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    sizes = np.bincount(bucket_ids, minlength=num_buckets)
    return order, sizes, _join_words(words.take(order), np.cumsum(sizes))


def _join_words(words: pa.Array, end_offsets: np.ndarray) -> pa.Array:
    """Join each run of words into one space-separated string."""
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), words), " "
    )


def _pack_bundles(words: pa.Array, values: pa.Array, num_buckets: int) -> Columns:
    """Pack words and their integer values into one `_BUNDLE_SCHEMA` row per non-empty bucket."""
    order, sizes, joined = _group_by_bucket(words, num_buckets)
    non_empty = np.flatnonzero(sizes)
    packed = pack_arrays(values.to_numpy().astype(CODE_DTYPE).take(order), sizes)
    return [non_empty, joined.take(non_empty), [packed[bucket] for bucket in non_empty]]


def _unpack_bundles(bundles: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return (
        split_words(bundles["words"])[0],
        unpack_arrays(bundles["numbers"], CODE_DTYPE)[0],
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that they produce fewer, larger bundles."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _lookup_codes(words: pa.Array, vocab: pa.Array, codes: np.ndarray) -> np.ndarray:
    """Return each word's code, or 0 if the word is not in `vocab`."""
    return (
        np.append(0, codes)
        .astype(CODE_DTYPE)
        .take(pc.index_in(words, value_set=vocab).fill_null(-1).to_numpy() + 1)
    )


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Return the short words of the top frequency bands that together fit `limit`. There are at most 512 bands."""
    short_words = counts.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    band = floor(8 * log2("count"))
    sizes = sorted(short_words.groupBy(band).count().collect(), reverse=True)
    top_bands = [
        index
        for (index, _), total in zip(sizes, np.cumsum([size for _, size in sizes]))
        if total <= limit
    ]
    return short_words.filter(band.isin(top_bands)).toArrow().sort_by("code")


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Return each word's shape: a coarse spelling class hashed from its first and last byte."""
    words = words.cast(pa.large_binary())
    if not len(words):
        return np.empty(0, np.int32)
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    word_bytes = np.frombuffer(data_buffer, np.uint8)
    return (
        word_bytes[offsets[:-1]].astype(np.int32) * 29 + word_bytes[offsets[1:] - 1]
    ) % SHAPES
