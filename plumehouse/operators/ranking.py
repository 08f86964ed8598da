"""Ranking within groups: top-N rows and most frequent values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of each group. `place` optionally names a column for the 1-based row number.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only a few rows per task.
    """
    ranked_df = df.withColumn(
        "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_n_df = ranked_df.filter(col("_place") <= limit)
    return (
        top_n_df.withColumnRenamed("_place", place)
        if place
        else top_n_df.drop("_place")
    )


def select_most_frequent(
    value_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the rows with the highest count in each group, including ties. Expects one row per group and value."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(count_col)))
    return (
        value_counts.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
    )
