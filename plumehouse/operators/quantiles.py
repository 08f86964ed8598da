"""Exact medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, shiftright, when

from plumehouse.operators.joins import join_null_safe

# 32-bit floats span 277 powers of two, starting at 2**-149. With 128 bins per power of two, a group has at most
# 71,000 bins and a bin at most 92,000 distinct values, regardless of the row count.
_BINS_PER_DOUBLING = 128
_DOUBLINGS_BELOW_ONE = 150


def exact_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact `median` of each group, including groups with null keys.

    `value_counts` must have one row per group and value, with its count. Values must be finite 32-bit floats.
    A histogram locates the bins containing the two middle rows, and only the values in those bins are sorted.
    `value_counts` is read twice.
    """
    binned_df = value_counts.withColumn("_bin", _ordered_bin(col(value_col)))
    group_window = Window.partitionBy(*keys)
    total_count = F.sum("_bin_rows").over(group_window)
    median_bins = (
        binned_df.groupBy(*keys, "_bin")
        .agg(F.sum(count_col).alias("_bin_rows"))
        .withColumns(
            {
                "_rows_below": F.sum("_bin_rows").over(group_window.orderBy("_bin"))
                - col("_bin_rows"),
                "_lower_middle": shiftright(total_count + 1, 1),
                "_upper_middle": shiftright(total_count, 1) + 1,
            }
        )
        .filter(col("_rows_below") < col("_upper_middle"))
        .filter(col("_rows_below") + col("_bin_rows") >= col("_lower_middle"))
    )
    cumulative_count = col("_rows_below") + F.sum(count_col).over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )

    def value_at_rank(rank_col: str) -> Column:
        return F.min(
            when(col("_rows_up_to") >= col(rank_col), col(value_col).cast("double"))
        )

    return (
        join_null_safe(binned_df, median_bins, [*keys, "_bin"])
        .withColumn("_rows_up_to", cumulative_count)
        .groupBy(*keys)
        .agg(
            (
                (value_at_rank("_lower_middle") + value_at_rank("_upper_middle")) / 2
            ).alias("median")
        )
    )


def _ordered_bin(value: Column) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in `value`."""
    magnitude = floor((log2(F.abs(value)) + _DOUBLINGS_BELOW_ONE) * _BINS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
