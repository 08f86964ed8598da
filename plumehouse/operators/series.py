"""Consecutive runs, gaps and sliding windows over series with integer positions, such as epoch hours.

To avoid processing a whole series in one task, it is split into blocks that are processed independently. Only
the first and last row of each block are then colocated to resolve results that span block boundaries. `block_col`
names a column that is non-decreasing within a series, such as the year. Positions must be unique within a series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lag,
    lead,
    sequence,
    struct,
    when,
)


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    block_col: str,
    *,
    constant: Sequence[str] = (),
    peaks: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Find the maximal runs of consecutive positions over which the `constant` columns do not change.

    Returns the keys, the constant columns, `first`, `last`, `length` and the maximum of each column in `peaks`.
    """
    meets_min_length = col("last") - col("first") + 1 >= min_length

    def merge_adjacent(intervals: DataFrame) -> DataFrame:
        """Merge adjacent intervals within each block and flag those at the block boundaries."""
        block_window = Window.partitionBy(*keys, "_block").orderBy("first")

        def adjacency_key(endpoint: Column) -> Column:
            return struct(endpoint.alias("place"), *constant)

        adjacent_to_previous = lag(adjacency_key(col("last") + 1)).over(
            block_window
        ) == adjacency_key(col("first"))
        adjacent_to_next = lead(adjacency_key(col("first") - 1)).over(
            block_window
        ) == adjacency_key(col("last"))
        return (
            intervals.withColumns(
                {"_continues": adjacent_to_previous, "_is_continued": adjacent_to_next}
            )
            .withColumn(
                "_at_border", col("_continues").isNull() | col("_is_continued").isNull()
            )
            .filter(
                col("_at_border")
                | col("_continues")
                | col("_is_continued")
                | meets_min_length
            )
            .withColumn(
                "_run",
                count_if(~col("_continues")).over(
                    block_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*keys, "_block", "_run", *constant)
            .agg(
                F.min("first").alias("first"),
                *(F.max(name).alias(name) for name in ("last", "_at_border", *peaks)),
            )
        )

    unit_intervals = df.withColumns(
        {"_block": col(block_col), "first": col(position), "last": col(position)}
    )
    candidates = _colocate_boundary_rows(
        merge_adjacent(unit_intervals).filter(col("_at_border") | meets_min_length)
    )
    length = (col("last") - col("first") + 1).alias("length")
    return (
        merge_adjacent(candidates)
        .filter(meets_min_length)
        .select(*keys, *constant, "first", "last", length, *peaks)
    )


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    block_col: str,
    *,
    carry: Sequence[str] = (),
    min_length: int = 1,
    max_length: int | None = None,
    unbroken: str | None = None,
) -> DataFrame:
    """Find the ranges of missing positions between successive rows of a series.

    Returns the keys, the gap's `length`, and the structs `before` and `after` with the position and the `carry`
    columns of the rows on either side. To reduce sorting, the input may omit the interior rows of a consecutive
    run, provided the column named by `unbroken` is true for the run's last row and false for its first.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    current_row = struct(position, *carry)
    length = col(position) - col("before")[position] - 1
    is_matching_gap = (
        length >= min_length
        if max_length is None
        else length.between(min_length, max_length)
    )
    if unbroken:
        is_matching_gap &= ~col(unbroken)
    candidates = (
        df.withColumn("_block", col(block_col))
        .withColumns(
            {
                "before": lag(current_row).over(block_window),
                "_is_last": lead(position).over(block_window).isNull(),
            }
        )
        .withColumn("_at_border", col("before").isNull() | col("_is_last"))
        .filter(col("_at_border") | is_matching_gap)
    )
    return (
        _colocate_boundary_rows(candidates)
        .withColumn("before", coalesce("before", lag(current_row).over(block_window)))
        .filter(is_matching_gap)
        .select(*keys, length.alias("length"), "before", current_row.alias("after"))
    )


def aggregate_forward_window(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    window_size: int,
    block_size: int,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over each row's position and the next `window_size - 1` positions, plus the row's `block`.

    Blocks span `block_size` positions, which must be at least `window_size`. The leading rows of each block are
    replicated to the previous block so that windows can cross the boundary.
    The result is partitioned by keys and block, so a grouping that includes both needs no further shuffle.
    """
    row_block = floor(col(position) / block_size)
    first_block = floor((col(position) - (window_size - 1)) / block_size)
    forward_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(position)
        .rangeBetween(0, window_size - 1)
    )
    return (
        df.withColumn("block", explode(sequence(first_block, row_block)))
        .withColumns(
            {
                name: aggregate.over(forward_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(col("block") == row_block)
    )


def _colocate_boundary_rows(df: DataFrame) -> DataFrame:
    """Reassign boundary rows (at most two per block) to a single null block per series."""
    return df.withColumn("_block", when(~col("_at_border"), col("_block")))
