"""Globally ordered row numbers and running totals, without a single-partition window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
)

from plumehouse.operators.joins import join_null_safe
from plumehouse.sources.scratch import checkpoint, materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number. Each output partition holds a contiguous, ascending range of numbers.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding ones.
    Ties are broken by input partition ID, which spreads heavily duplicated rows over many partitions. Range
    boundaries are sampled, so the checkpoint stops a recomputation from changing them between counting and numbering.
    """
    sorted_df = checkpoint(
        df.withColumn("_task", spark_partition_id())
        .orderBy(*order_by, "_task")
        .drop("_task")
    )
    partition_start = _partition_start_position(sorted_df, spark_partition_id())
    return sorted_df.select(
        (partition_start + monotonically_increasing_id() % _ROWS_PER_PARTITION).alias(
            output_col
        ),
        "*",
    )


def materialize_with_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Materialize a sorted DataFrame and add a 1-based global row number using per-partition offsets."""
    materialized_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_start = _partition_start_position(
        materialized_df, shiftright(output_col, _ROWS_PER_PARTITION.bit_length() - 1)
    )
    return materialized_df.withColumn(
        output_col, partition_start + col(output_col) % _ROWS_PER_PARTITION
    )


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each expression in `totals`, grouped by `per` and including the current row.

    Range partitioning spreads a large group over many tasks. Each partition is offset by the group's total in the
    preceding partitions. Only a partition's first group can start in an earlier one, so the broadcast offsets have
    at most one row per partition. `df` is read twice; values must not be null.
    """
    partitioned_df = df.repartitionByRange(*per, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df.withColumns(dict(totals)))
    partition_keys = [*per, "_range"]
    offset_window = (
        Window.partitionBy(*per)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
        .dropna(subset=[f"_before_{name}" for name in totals])
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(running_window) + coalesce(f"_before_{name}", lit(0))
        for name in totals
    }
    with_offsets = join_null_safe(
        partitioned_df, broadcast(offsets), partition_keys, "left"
    )
    return with_offsets.withColumns(running_totals).select(*df.columns, *totals)


def _partition_start_position(df: DataFrame, partition_id: Column) -> Column:
    """Return the first global row number of each row's partition."""
    row_counts = dict(df.groupBy(partition_id).count().collect())
    start_positions = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    # A single string literal keeps the query plan small regardless of the partition count.
    return split(lit(" ".join(map(str, start_positions))), " ").cast("array<bigint>")[
        partition_id
    ]
