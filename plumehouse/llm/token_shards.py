"""Sharded storage for a tokenised corpus that supports reads, counts and searches without decoding whole shards.

`shards/` holds one compressed, single-row Parquet file per shard, containing the wavelet matrix of its token ids and
the id and length of each document. `index/` holds each shard's `start` offset in the corpus and is written last. Both
are written by Spark, so any storage backend works and task retries leave no partial output.

Documents are ordered by ascending id (nulls first), then by text hash. Every row is stored, including duplicates. A
null or empty text is encoded as just the end-of-document token. Documents are never split, regardless of length.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from plumehouse.llm.batches import Columns, map_batches, pack_arrays, slice_batches
from plumehouse.llm.documents import KEY, keyed_texts
from plumehouse.llm.encoding import TextEncoder
from plumehouse.llm.wavelet import WaveletMatrix
from plumehouse.operators.joins import broadcast_if_small
from plumehouse.operators.numbering import with_running_totals

SHARD_TOKENS = 2**22

_MATRIX_DTYPES = {
    "symbols": "<u4",
    "counts": "<i8",
    "depths": "<i8",
    "planes": "<u8",
    "ones_before": "<i8",
}
_SHARD_SCHEMA = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    + ", ".join(f"{name} binary" for name in _MATRIX_DTYPES)
)
_INDEX_SCHEMA = "shard bigint, start bigint, end bigint"
_FILE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_ENCODE_BATCH_BYTES = 6 * 2**20
_POSITIONS_PER_BATCH = 2**16
_UNBOUNDED_END = 2**63 - 1


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    matrix: WaveletMatrix

    @property
    def offsets(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def clipped(self, start: int, end: int) -> np.ndarray:
        """Convert a corpus-wide range to shard-local offsets, clipped to this shard's bounds."""
        return np.clip(np.array([start, end]) - self.start, 0, self.lengths.sum())


@dataclass(frozen=True)
class TokenShards:
    """Reader for a directory of shards. Positions are corpus-wide token offsets, and ranges are end-exclusive."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian uint32)."""

        def decode_documents(shard: _Shard) -> Iterator[Columns]:
            token_ids = pack_arrays(shard.matrix.decode().astype("<u4"), shard.lengths)
            yield [shard.doc_ids, shard.start + shard.offsets, shard.lengths, token_ids]

        return self._each_shard(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the `token_id` at each `position` in a range."""

        def read_tokens(shard: _Shard) -> Iterator[Columns]:
            for positions in _batch_positions(*shard.clipped(start, end)):
                yield [shard.start + positions, shard.matrix.access(positions)]

        return self._each_shard(
            read_tokens, "position bigint, token_id bigint", start, end
        )

    def counts(
        self, token_ids: Sequence[int], start: int = 0, end: int = _UNBOUNDED_END
    ) -> DataFrame:
        """Count the `occurrences` of each `token_id` in a range. Returns no rows if the range is outside the corpus."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[Columns]:
            ranks = (
                shard.matrix.rank(token_id, shard.clipped(start, end))
                for token_id in unique_ids
            )
            yield [
                unique_ids,
                [int(end_rank - start_rank) for start_rank, end_rank in ranks],
            ]

        shard_counts = self._each_shard(
            count_tokens, "token_id bigint, occurrences bigint", start, end
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(
        self, token_id: int, start: int = 0, end: int = _UNBOUNDED_END
    ) -> DataFrame:
        """Return the `position`, `doc_id` and in-document `offset` of every occurrence of `token_id` in a range."""

        def find_occurrences(shard: _Shard) -> Iterator[Columns]:
            offsets = shard.offsets
            for ranks in _batch_positions(
                *shard.matrix.rank(token_id, shard.clipped(start, end))
            ):
                positions = shard.matrix.select(token_id, ranks)
                doc_indices = np.searchsorted(offsets, positions, side="right") - 1
                yield [
                    shard.start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - offsets[doc_indices],
                ]

        return self._each_shard(
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
            start,
            end,
        )

    def _each_shard(
        self,
        read_fn: Callable[[_Shard], Iterable[Columns]],
        schema: str,
        start: int = 0,
        end: int = _UNBOUNDED_END,
    ) -> DataFrame:
        """Apply `read_fn` to the shards that overlap a range. Other shards are pruned using Parquet statistics."""
        index = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")
        index = index.filter((col("start") < end) & (col("end") > start))
        min_shard, max_shard = index.agg(F.min("shard"), F.max("shard")).first()
        shards = _read_shards(self.spark, self.path).filter(
            col("shard").between(lit(min_shard), lit(max_shard))
        )

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for row in range(batch.num_rows):
                    arrays = {
                        name: np.frombuffer(batch[name][row].as_py(), dtype)
                        for name, dtype in _MATRIX_DTYPES.items()
                    }
                    doc_ids = batch["doc_ids"][row].values
                    lengths = batch["lengths"][row].values.to_numpy()
                    yield from read_fn(
                        _Shard(
                            batch["start"][row].as_py(),
                            doc_ids,
                            lengths,
                            WaveletMatrix(**arrays),
                        )
                    )

        return map_batches(
            shards.join(broadcast_if_small(index), "shard"), read_partition, schema
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Encode every text without special tokens, append `end_id`, and write shards of about `shard_tokens` tokens.

    `path` must not already contain shards. `tokenizer_file` is a `tokenizers` JSON file local to the driver; its
    contents are broadcast to the executors.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast({"definition": file.read()})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Python workers keep broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = TextEncoder(
                tokenizer.value["definition"], end_id
            )
        encoder = tokenizer.value["encoder"]
        chunks = _chunk_documents(
            _encode_documents(batches, encoder), shard_tokens * encoder.dtype.itemsize
        )
        for shard_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            yield _shard_row(shard_id, *zip(*chunk), encoder.dtype)

    texts = keyed_texts(docs, spark_partition_id().alias("origin"))
    sorted_texts = texts.orderBy(*KEY, "origin").select("doc_id", "text")
    map_batches(sorted_texts, encode_partition, _SHARD_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(f"{path}/shards")
    tokenizer.unpersist()

    shard_sizes = _read_shards(spark, path).select("shard", "n_tokens")
    end_offsets = with_running_totals(shard_sizes, {"end": col("n_tokens")}, ["shard"])
    end_offsets.selectExpr("shard", "end - n_tokens AS start", "end").write.parquet(
        f"{path}/index"
    )
    return TokenShards(spark, path)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[int | None, bytes]]:
    for batch in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
        yield from zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))


def _chunk_documents(
    documents: Iterator[tuple[int | None, bytes]], target_bytes: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Group consecutive documents into chunks, emitting each once its encoded size reaches `target_bytes`."""
    chunk, chunk_bytes = [], 0
    for document in documents:
        chunk.append(document)
        chunk_bytes += len(document[1])
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _shard_row(
    shard_id: int,
    doc_ids: Sequence[int | None],
    encoded_docs: Sequence[bytes],
    dtype: np.dtype,
) -> Columns:
    lengths = [len(token_bytes) // dtype.itemsize for token_bytes in encoded_docs]
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(encoded_docs), dtype))
    buffers = (
        getattr(matrix, name).astype(field_dtype).tobytes()
        for name, field_dtype in _MATRIX_DTYPES.items()
    )
    return [[value] for value in (shard_id, sum(lengths), doc_ids, lengths, *buffers)]


def _batch_positions(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, _POSITIONS_PER_BATCH):
        yield np.arange(batch_start, min(batch_start + _POSITIONS_PER_BATCH, end))
