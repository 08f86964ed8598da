"""Insert-only merges into the dimension tables, and joins from facts to dimensions."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from plumehouse.functions.values import all_present
from plumehouse.operators.joins import broadcast_if_small, join_null_safe
from plumehouse.plans.warehouse.members import describe, extract_members
from plumehouse.plans.warehouse.model import Dimension, Warehouse, member_key
from plumehouse.plans.warehouse.observations import get_dated_observations
from plumehouse.session import run_concurrently
from plumehouse.sources.scratch import staged
from plumehouse.sources.tables import Table


def merge_members(
    warehouse: Warehouse,
    dimension: Dimension,
    members: DataFrame,
    years: Sequence[int],
    repeatable: bool = False,
) -> None:
    """Insert the members of `years` that match neither an existing row nor a member from an earlier year in `years`.

    Merging several years at once is therefore equivalent to merging them sequentially.

    A member with a null match column never matches, so every load inserts it again. A `repeatable` merge skips it
    if a load of the same year has already stored it, which makes retrying or restating a year idempotent.
    """
    table = warehouse.dimension(dimension)
    is_matchable = all_present(*dimension.match_on)
    candidates = members.filter(col("load_year").isin(*years))
    if len(years) > 1:
        is_first = col("load_year") == F.min("load_year").over(
            Window.partitionBy(*dimension.match_on)
        )
        candidates = candidates.withColumn("is_first", is_first).filter(
            col("is_first") | ~is_matchable
        )
    if repeatable:
        # Null for matchable members. The rest can only be identified by their load year and all their attributes.
        fallback_key = when(~is_matchable, struct("load_year", *dimension.attributes))
        join_sides = (
            df.withColumn("occasion", fallback_key) for df in (candidates, table.read())
        )
        new_members = join_null_safe(
            *join_sides, [*dimension.match_on, "occasion"], "left_anti"
        )
    else:
        new_members = candidates.join(
            table.read(), list(dimension.match_on), "left_anti"
        )
    table.append(new_members.withColumn(dimension.key, member_key(dimension)))


def maintain_dimension(
    warehouse: Warehouse, dimension: Dimension, readings: DataFrame
) -> Table:
    """Merge every year of the readings into one dimension, in order, without loading facts."""
    with staged(
        extract_members(
            describe(get_dated_observations(readings), dimension), dimension
        )
    ) as members:
        for (year,) in sorted(members.select("load_year").distinct().collect()):
            merge_members(warehouse, dimension, members, [year])
    return warehouse.dimension(dimension)


def join_dimension_attributes(
    warehouse: Warehouse,
    facts: DataFrame,
    attributes: Mapping[Dimension, Sequence[str]],
    how: str,
) -> DataFrame:
    """Join the given dimension attributes to facts by foreign key, broadcasting each dimension that is small enough."""
    broadcast_tasks = (
        partial(
            broadcast_if_small,
            warehouse.dimension(dimension).read().select(dimension.key, *names),
        )
        for dimension, names in attributes.items()
    )
    facts = facts.drop(*warehouse.fact_partitions)
    for dimension, members in zip(
        attributes, run_concurrently(warehouse.spark, broadcast_tasks)
    ):
        facts = facts.join(members, dimension.key, how)
    return facts
