"""Helpers for running NumPy and Arrow code in Spark tasks, in batches of a few megabytes of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Wrap `mapInArrow` for a function that yields columns in schema order as Arrow arrays, NumPy arrays or lists."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in map_fn(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # The Python worker is reused across tasks and would otherwise retain Arrow's peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def derive_columns(
    df: DataFrame,
    input_col: str,
    derive_fn: Callable[[pa.Array], Columns],
    derived_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the string or binary `input_col` with the `derived_schema` columns that `derive_fn` computes from it."""
    passthrough_fields = [field for field in df.schema if field.name != input_col]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, input_col, slice_bytes):
            yield [
                *batch.drop_columns([input_col]).columns,
                *derive_fn(batch[input_col]),
            ]

    return map_batches(
        df,
        map_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(derived_schema)]),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with at most `slice_bytes` of `column`, excluding each slice's last row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches by an integer `column` without buffering whole groups. Rows must be sorted by that column."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(batch[column].to_numpy(), return_index=True)
            for start, end in pairwise([*starts, batch.num_rows]):
                yield batch.slice(start, end - start)

    return (
        group
        for _, group in groupby(split_by_key(), lambda batch: batch[column][0].as_py())
    )


def to_utf8(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 bytes, whose `lower` and `split` only recognize A to Z and ASCII whitespace."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def texts_of(values: Sequence[bytes]) -> pa.Array:
    """Convert bytes to a string array, the inverse of `to_utf8`. As in Spark, invalid UTF-8 is passed through."""
    return pa.array(values, pa.binary()).view(pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    empty_idx = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = token_lists.offsets.to_numpy()
    return words.filter(is_word) if empty_idx.size else words, np.diff(
        offsets - np.searchsorted(empty_idx, offsets)
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, for consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def pack_arrays(values: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Split `values` into arrays of the given lengths and serialize each to bytes for a binary column."""
    return [chunk.tobytes() for chunk in np.split(values, np.cumsum(lengths)[:-1])]


def unpack_arrays(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `pack_arrays` into the original values and lengths."""
    return (
        np.frombuffer(b"".join(packed.to_pylist()), dtype),
        pc.binary_length(packed).to_numpy() // dtype.itemsize,
    )
