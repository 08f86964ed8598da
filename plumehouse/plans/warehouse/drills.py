"""Restart and reset recovery drills, to be run on a non-production warehouse with the real feeds."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, posexplode

from plumehouse.plans.warehouse.audits import distinct_keys, table_sizes
from plumehouse.plans.warehouse.model import Marts, Warehouse, set_up
from plumehouse.plans.warehouse.yearly_load import backfill, load_year


class _SimulatedFailure(Exception):
    """Raised to abort the first run of the restart drill."""


def run_restart_drill(
    warehouse: Warehouse, readings: DataFrame, failure_year: int
) -> DataFrame:
    """Abort a backfill between one year's dimension and fact loads, restart it, and then rerun it.

    Returns each table's row counts after the restart and the rerun, which must be equal, and its distinct key count.
    """

    def inject_failure(years: Sequence[int]) -> None:
        if failure_year in years:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        backfill(warehouse, readings, before_facts=inject_failure)
    row_counts = []
    for name in ("rows_after_restart", "rows_after_rerun"):
        backfill(warehouse, readings)
        row_counts.append(
            _as_map(table_sizes(warehouse))[col("table_name")].alias(name)
        )
    return distinct_keys(warehouse).select("table_name", *row_counts, "distinct_keys")


def run_reset_drill(
    warehouse: Warehouse, marts: Marts, readings: DataFrame, year: int
) -> DataFrame:
    """Set up, load a year, set up again and reload it. Returns each table's row count after each of the four stages."""
    setup = partial(set_up, warehouse, marts)
    load = partial(load_year, warehouse, readings, year)
    row_counts = []
    for stage in (setup, load, setup, load):
        stage()
        row_counts.append(_as_map(table_sizes(warehouse)))
    stages = warehouse.spark.range(1, numPartitions=1).select(
        posexplode(array(*row_counts)).alias("index", "sizes")
    )
    return stages.select(
        (col("index") + 1).alias("stage"),
        explode("sizes").alias("table_name", "row_count"),
    )


def _as_map(row_counts: Mapping[str, int]) -> Column:
    return map_from_arrays(
        lit(list(row_counts)), lit(list(row_counts.values())).cast("array<bigint>")
    )
