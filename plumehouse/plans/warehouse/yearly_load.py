"""Yearly star schema load: merge a year's members into the dimensions, then write its facts, then log the year.

This order makes a load safe to interrupt at any point: facts are never written before their dimension members,
fact writes are atomic, and a year is only marked finished after everything else has been written.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumehouse.operators.dealing import plan_write_batches
from plumehouse.plans.readings import of_years
from plumehouse.plans.warehouse.dimensions import merge_members
from plumehouse.plans.warehouse.facts import (
    LOOKUP_DIMENSIONS,
    KeyLookup,
    build_facts,
    build_key_lookups,
)
from plumehouse.plans.warehouse.members import ObservationProfile, take_census
from plumehouse.plans.warehouse.model import DIMENSIONS, Dimension, Warehouse
from plumehouse.plans.warehouse.observations import get_dated_observations
from plumehouse.session import in_background, run_concurrently

# Dimension members must be merged in year order, but fact writes are independent across years. Running them
# concurrently keeps the cluster busy during the small merges and while a year's straggler tasks finish.
MAX_CONCURRENT_FACT_WRITES = 4


def load_year(warehouse: Warehouse, readings: DataFrame, year: int) -> None:
    """Merge one year's members and append its facts. Loading a year twice duplicates its facts; see `restate_year`."""
    with _prepare_load(warehouse, of_years(readings, [year])) as load:
        load.merge([year], repeatable=False)
        warehouse.fact.append(load.facts([year]))
    warehouse.mark_finished([year])


def restate_year(warehouse: Warehouse, readings: DataFrame, year: int) -> None:
    """Reload a year: merge its new members and overwrite its facts. The files of other years are not touched."""
    with _prepare_load(warehouse, of_years(readings, [year])) as load:
        load.merge([year], repeatable=True)
        warehouse.fact.replace_slices(load.facts([year]), [year])
    warehouse.mark_finished([year])


def backfill(
    warehouse: Warehouse,
    readings: DataFrame,
    years: Iterable[int] | None = None,
    years_per_step: int | None = 1,
    before_facts: Callable[[Sequence[int]], None] | None = None,
) -> list[int]:
    """Load the given years (by default, all years in `readings`) in ascending order, and return the years loaded.

    Finished years are skipped, and a partially loaded year is completed without creating duplicates.
    `years_per_step` controls how much work a failure can lose and does not affect the result; None loads all years
    in one step, which makes the best use of a large cluster. `before_facts` is called with each step's years after
    their dimension members are merged.
    """
    pending = of_years(readings, years).filter(
        ~col("extracted_year").isin(warehouse.finished_years())
    )
    with _prepare_load(warehouse, pending) as load, in_background(
        warehouse.spark, MAX_CONCURRENT_FACT_WRITES
    ) as submit:
        step_size = years_per_step or max(len(load.years), 1)
        for offset in range(0, len(load.years), step_size):
            step_years = load.years[offset : offset + step_size]
            load.merge(step_years, repeatable=True)
            if before_facts:
                before_facts(step_years)
            submit(partial(load.finish, step_years))
    return load.years


@dataclass(frozen=True)
class _PreparedLoad:
    """Readings ready to be loaded, with the dimension members and key lookups for all their years."""

    warehouse: Warehouse
    readings: DataFrame
    census: ObservationProfile
    members: dict[Dimension, DataFrame]
    lookups: list[KeyLookup]
    log_lock: Lock = field(default_factory=Lock)

    @property
    def years(self) -> list[int]:
        return self.census.years

    def merge(self, years: Sequence[int], repeatable: bool) -> None:
        merge_tasks = (
            partial(
                merge_members, self.warehouse, dimension, members, years, repeatable
            )
            for dimension, members in self.members.items()
        )
        run_concurrently(self.warehouse.spark, merge_tasks)

    def facts(self, years: Sequence[int]) -> DataFrame:
        observations = get_dated_observations(of_years(self.readings, years))
        return build_facts(observations, years, self.lookups, census=self.census)

    def finish(self, years: Sequence[int]) -> None:
        spark = self.warehouse.spark
        table = self.warehouse.fact
        batches = plan_write_batches(
            spark, {year: self.census.rows_by_year[year] for year in years}
        )
        run_concurrently(
            spark,
            (partial(table.replace_partitions, self.facts(batch)) for batch in batches),
        )
        with self.log_lock:
            self.warehouse.mark_finished(years)


@contextmanager
def _prepare_load(warehouse: Warehouse, readings: DataFrame) -> Iterator[_PreparedLoad]:
    warehouse.require_own_layout()
    with take_census(get_dated_observations(readings)) as census:
        if not census.years:
            # The first merges and fact writes normally create the tables, but there is nothing to load.
            warehouse.create_if_absent()
        lookups = build_key_lookups(census)
        members = {
            dimension: census.members(dimension)
            for dimension in DIMENSIONS
            if dimension not in LOOKUP_DIMENSIONS
        }
        members |= {lookup.dimension: lookup.members for lookup in lookups}
        yield _PreparedLoad(warehouse, readings, census, members, lookups)
