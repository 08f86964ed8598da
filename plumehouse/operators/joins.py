"""Scalable join helpers: size-based broadcast, skew-aware, null-safe and as-of joins."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    floor,
    lead,
    least,
    lit,
    xxhash64,
)

BROADCAST_LIMIT_SETTING = "spark.plumehouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
BYTES_PER_CELL = 16

# While a broadcast is built, its rows, their hash table and its blocks are all in memory at once.
_HEAP_PER_BROADCAST = 16
_BYTES_PER_BROADCAST_HASH = 64


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum in-memory size, in bytes, of a broadcast table in the session of `df`.

    Unless configured in the session, this is the smaller of the default limit and a fraction of the driver heap.
    """
    conf = df.sparkSession.conf
    amount, unit = re.match(
        r"(\d+)([kmgt]?)", conf.get("spark.driver.memory", "1g").strip().lower()
    ).groups()
    heap_bytes = int(amount) * 1024 ** ("kmgt".index(unit or "m") + 1)
    return int(
        conf.get(
            BROADCAST_LIMIT_SETTING,
            str(min(DEFAULT_BROADCAST_LIMIT, heap_bytes // _HEAP_PER_BROADCAST)),
        )
    )


def total_bytes(df: DataFrame, copies: Column | int = 1) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df`, counting each row `copies` times.

    Nested values count as twice their JSON length. File sizes are a poor estimate: repetitive labels take a hundred
    times more space in memory than in Parquet.
    """
    terms = [f"{BYTES_PER_CELL * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.endswith(">"):
            terms.append(f"coalesce(2L * octet_length(to_json({name})), 0)")
    return coalesce(F.sum(expr(" + ".join(terms)) * copies), lit(0))


def apply_join_hint(lookup: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to a lookup table if `size_bytes` is within the broadcast limit.

    Larger tables get a sort-merge join hint, which lets adaptive query execution split skewed keys.
    """
    return lookup.hint(
        "broadcast" if size_bytes <= broadcast_limit(lookup) else "merge"
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Measure `lookup` and call `apply_join_hint`. Runs a job, so it should be materialized or cheap to compute."""
    return apply_join_hint(lookup, lookup.agg(total_bytes(lookup)).first()[0])


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[Column | str]
) -> DataFrame:
    """Prefilter `df` to the keys in `keys_df` with a broadcast semi join on key hashes. False positives may remain.

    `df` is never shuffled: if there are too many keys to broadcast, it is returned unfiltered.
    """
    key_hash = xxhash64(*on)
    hashes = keys_df.select(key_hash.alias("_key_hash")).distinct()
    if hashes.count() * _BYTES_PER_BROADCAST_HASH > broadcast_limit(df):
        return df
    return df.join(broadcast(hashes), key_hash == col("_key_hash"), "left_semi")


def repeat_rows(df: DataFrame, repeats: Column) -> DataFrame:
    """Emit each row `repeats` times, or once where `repeats` is null."""
    copies = array_repeat(lit(True), repeats.cast("int"))
    return df.withColumn("_copy", explode_outer(copies)).drop("_copy")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    return _join_on_condition(
        left, right, on, how, " AND ".join(f"{key} <=> _right_{key}" for key in on)
    )


def join_skew_aware(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join (inner, left, semi or anti) on columns of the same name and type, splitting skewed keys of `left`.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle. A side just grouped
    by the join key would keep its partitioning, so all rows for that key would land in one task. Prepending the key's
    hash to the join keys forces that side to be reshuffled and also gives the sorts a selective prefix.
    """
    right_keys = [f"_right_{key}" for key in on]
    hash_condition = f"xxhash64({', '.join(on)}) = xxhash64({', '.join(right_keys)})"
    key_conditions = (f"{key} = {right_key}" for key, right_key in zip(on, right_keys))
    return _join_on_condition(
        left,
        right,
        on,
        how,
        " AND ".join([hash_condition, *key_conditions, f"({condition})"]),
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Join each left row to the latest right row with the same key, at or up to `tolerance` before its own time.

    Times are integers, and `right` must be unique by key and time. Unmatched left rows get nulls.

    Time is bucketed into slots of length `tolerance`, so a right row can match only in its own slot and the next.
    Within those it is valid until the next right row. Left rows are matched to these validity intervals with a plain
    equi-join on key and slot, which spreads a skewed key across its slots and needs no sort by time.
    """
    time = col(right_time)
    right_slot = floor(time / tolerance)
    next_time = lead(time).over(Window.partitionBy(*on, "_slot").orderBy(time))
    intervals = (
        right.withColumn("_slot", explode(array(right_slot, right_slot + 1)))
        .withColumn("_valid_until", least(next_time - 1, time + tolerance))
        .filter(col("_valid_until") >= col("_slot") * tolerance)
    )
    bucketed_left = left.withColumn("_slot", floor(col(left_time) / tolerance))
    is_valid = f"{left_time} >= {right_time} AND {left_time} <= _valid_until"
    return join_skew_aware(
        bucketed_left, intervals, [*on, "_slot"], "left", is_valid
    ).drop("_slot", "_valid_until")


def _join_on_condition(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, condition: str
) -> DataFrame:
    """Join on a SQL condition that refers to the right join keys as `_right_NAME`, keeping only the left keys."""
    renames = {key: f"_right_{key}" for key in on}
    return left.join(right.withColumnsRenamed(renames), expr(condition), how).drop(
        *renames.values()
    )
