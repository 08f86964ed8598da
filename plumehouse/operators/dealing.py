"""Partition sizing by row count.

Spark sizes tasks by compressed bytes. A reading takes a few bytes compressed but hundreds during a sort, so a
default-sized task would sort tens of millions of rows and spill most of them.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.plumehouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_500_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or group in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[Column | str], max_rows: int, by_range: bool = False
) -> DataFrame:
    """Repartition by `keys` into partitions that fit in memory, given a rough upper bound `max_rows` on the row count.

    Spark chooses the partition count for small inputs. Windows and aggregations that include the keys need no further
    shuffle, and nothing is sorted before this one.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(max_rows / rows_per_task(spark))
    shuffle = df.repartitionByRange if by_range else df.repartition
    return (
        shuffle(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)
        if num_tasks > 1
        else shuffle(*keys)
    )


def plan_write_batches(
    spark: SparkSession, rows_by_partition: Mapping[int, int]
) -> list[list[int]]:
    """Group partition values into write batches, so that no write sorts more rows than fit in one task.

    A multi-partition write sorts its rows, so only small partitions are batched together. The largest come first.
    """
    batches = []
    remaining_capacity = 0
    limit = rows_per_task(spark)
    for partition_value, row_count in sorted(
        rows_by_partition.items(), key=lambda item: (-item[1], item[0])
    ):
        if not batches or row_count > remaining_capacity:
            batches.append([])
            remaining_capacity = limit
        batches[-1].append(partition_value)
        remaining_capacity -= row_count
    return batches
