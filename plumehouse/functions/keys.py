"""Deterministic surrogate keys derived from row values, stable across runs and executors."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2

# Hash input format: values joined by the separator, with the marker replacing nulls where they are preserved.
SEPARATOR = "_"
NULL_MARKER = "NULL"

_HASH_BYTES = 32


def concat_key(*columns: str, marking: Collection[str] = ()) -> Column:
    """Concatenate key columns. Nulls become `NULL_MARKER` for columns in `marking` and are skipped otherwise."""
    parts = (
        (
            f"coalesce(string({name}), '{NULL_MARKER}')"
            if name in marking
            else f"string({name})"
        )
        for name in columns
    )
    return expr(f"concat_ws('{SEPARATOR}', {', '.join(parts)})")


def hash_key(*columns: str, marking: Collection[str] = ()) -> Column:
    """Return the lowercase hex SHA-256 of `concat_key`.

    Rows that differ only in which column outside `marking` is null collide.
    """
    return sha2(concat_key(*columns, marking=marking), 256)


def strict_key(*columns: str) -> Column:
    """Return the lowercase hex SHA-256 of all the columns, preserving null positions."""
    return hash_key(*columns, marking=columns)


def pack_key(column: str) -> Column:
    """Encode a key as binary for a shuffle. Hash keys halve in size; other strings are kept intact and padded."""
    is_hash = f"octet_length({column}) = {2 * _HASH_BYTES} AND lower(hex(unhex({column}))) = {column}"
    return expr(
        f"IF({is_hash}, unhex({column}), binary(concat(space({_HASH_BYTES + 1}), {column})))"
    )


def unpack_key(column: str) -> Column:
    """Decode the output of `pack_key` back to the original string."""
    return expr(
        f"IF(length({column}) = {_HASH_BYTES}, lower(hex({column})), string(substr({column}, {_HASH_BYTES + 2})))"
    )
