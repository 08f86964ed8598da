"""The persisted monthly summary of current readings and its incremental refresh after revisions.

The summary is backed by partial aggregates per site, parameter and day. A refresh recomputes only the affected days
from their readings and reuses the stored daily aggregates for the rest of the month. It never subtracts a superseded
value from a sum, since a single outlier could then permanently corrupt the mean through loss of precision.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    first,
    isnull,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from plumehouse.functions.values import finite
from plumehouse.operators.joins import prefilter_by_keys, union_all
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.plans.revisions.current import PRECEDENCE, versions_of, winners
from plumehouse.plans.revisions.gathering import GATHERED_KEY, gather_versions
from plumehouse.schemas import SITE_KEY, get_feed_column_types
from plumehouse.session import run_concurrently
from plumehouse.sources.keyed import KeyedTable, build_in_filter
from plumehouse.sources.scratch import materialize, materialize_with_metrics, staged
from plumehouse.sources.tables import Table

# A revision can move a reading to another group by changing its unit, but never to another site or day.
GROUP_KEYS = ("month_start", "state_code", "parameter_code", "units_of_measure")
SITE_DAY_KEYS = (*SITE_KEY, "parameter_code", "date_gmt")

_CELL_KEYS = ("extracted_year", "month_start", *SITE_DAY_KEYS, "units_of_measure")
_SUM_COLUMNS = {"keys": "bigint", "readings": "bigint", "total": "double"}
_KEY_TYPES = {
    "extracted_year": "int",
    "month_start": "date",
    **get_feed_column_types(*SITE_DAY_KEYS, "units_of_measure"),
}


@dataclass(frozen=True)
class MonthlySummary:
    """The count and mean of finite current measurements per month, state, parameter and unit, stored in `folder`."""

    spark: SparkSession
    folder: str

    @property
    def months(self) -> KeyedTable:
        return self._sums("monthly_summary", ("extracted_year", *GROUP_KEYS))

    @property
    def days(self) -> KeyedTable:
        return self._sums("site_day_sums", _CELL_KEYS)

    def read(self) -> DataFrame:
        return (
            self.months.read()
            .filter("keys > 0")
            .select(*GROUP_KEYS, "readings", _mean("").alias("mean_value"))
        )

    def build(self, readings: DataFrame) -> None:
        """Rebuild and overwrite the whole summary from the given feed rows or revisions."""
        daily_sums = (
            winners(_get_dated_versions(readings))
            .groupBy(*_CELL_KEYS)
            .agg(*_conditional_sums(lit(True)))
        )
        with staged(daily_sums.withColumn("refreshed_at", lit(0))) as days:
            months = days.groupBy(*self.months.key, "refreshed_at").agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
            )
            run_concurrently(
                self.spark,
                [
                    partial(self.days.overwrite, days),
                    partial(self.months.overwrite, months),
                ],
            )

    def refresh(self, existing_readings: DataFrame, revisions: DataFrame) -> DataFrame:
        """Upsert the groups that a winning revision enters or leaves, and return their metrics before and after.

        `existing_readings` are the feed rows and earlier revisions already in the summary. The refresh is idempotent.
        """
        incoming = _get_dated_versions(revisions).withColumn("is_new", lit(True))
        period_metrics = [
            collect_set("date_gmt"),
            collect_set("month_start"),
            collect_set("extracted_year"),
        ]
        incoming, (dates, months, years) = materialize_with_metrics(
            incoming, *period_metrics
        )
        year_filter = build_in_filter("extracted_year", "int", years)
        existing = _get_dated_versions(
            existing_readings.filter(
                year_filter & build_in_filter("date_gmt", "date", dates)
            )
        )
        existing = prefilter_by_keys(existing, incoming, SITE_DAY_KEYS)
        now = lit(time.time_ns())
        daily_sums = materialize(
            _compute_revised_cells(union_all([existing, incoming])).withColumn(
                "refreshed_at", now
            )
        )

        stored_days = self.days.versions().filter(
            year_filter & build_in_filter("month_start", "date", months)
        )
        stored_days = prefilter_by_keys(stored_days, incoming, GROUP_KEYS[:-1])
        monthly_sums = materialize(
            self._regrouped(union_all([stored_days, daily_sums])).withColumn(
                "refreshed_at", now
            )
        )
        run_concurrently(
            self.spark,
            [
                partial(self.days.upsert, daily_sums),
                partial(self.months.upsert, monthly_sums),
            ],
        )
        return monthly_sums.select(
            *GROUP_KEYS,
            "readings_before",
            col("readings").alias("readings_after"),
            _mean("_before").alias("mean_before"),
            _mean("").alias("mean_after"),
        )

    def _regrouped(self, daily_sums: DataFrame) -> DataFrame:
        """Roll up before and after sums for groups with a revised day. Unrevised days contribute equally to both."""
        before = (
            F.sum(coalesce(f"{name}_before", name)).alias(f"{name}_before")
            for name in _SUM_COLUMNS
        )
        after = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        groups = self.days.combine(daily_sums).groupBy(*self.months.key)
        return groups.agg(
            *before, *after, count("keys_before").alias("revised")
        ).filter("revised > 0")

    def _sums(self, name: str, key: Sequence[str]) -> KeyedTable:
        columns = {
            **{column: _KEY_TYPES[column] for column in key},
            **_SUM_COLUMNS,
            "refreshed_at": "bigint",
        }
        table = Table(
            self.spark,
            f"{self.folder}/{name}",
            columns,
            ["extracted_year"],
            sort_by=["month_start"],
        )
        return KeyedTable(
            table, key, lambda df: top_n_per_group(df, key, [desc("refreshed_at")])
        )


def _get_dated_versions(readings: DataFrame) -> DataFrame:
    return versions_of(readings).withColumn("date_gmt", to_date("combined_datetime"))


def _compute_revised_cells(versions: DataFrame) -> DataFrame:
    """Compute before and after sums for each site, day and unit where a new version adds or supersedes a reading."""
    reading_window = Window.partitionBy(*GATHERED_KEY)
    precedence_window = reading_window.orderBy(
        *map(desc, PRECEDENCE), asc_nulls_first("is_new")
    )
    running_window = precedence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = top_n_per_group(
        gather_versions(versions), [*GATHERED_KEY, "is_new"], [*map(desc, PRECEDENCE)]
    )
    flagged = candidates.withColumns(
        {
            "wins": row_number().over(precedence_window) == 1,
            "is_revised": first("is_new").over(running_window),
        }
    )
    sums = [
        *_conditional_sums(isnull("is_new"), "_before"),
        *_conditional_sums(col("wins")),
    ]
    return (
        flagged.groupBy(*_CELL_KEYS)
        .agg(*sums, F.max("is_revised").alias("is_revised"))
        .filter("is_revised")
    )


def _conditional_sums(counts: Column, suffix: str = "") -> list[Column]:
    value = when(counts, finite("sample_measurement"))
    aggregates = (count_if(counts), count(value), zeroifnull(F.sum(value)))
    return [expr.alias(name + suffix) for name, expr in zip(_SUM_COLUMNS, aggregates)]


def _mean(suffix: str) -> Column:
    return try_divide(f"total{suffix}", f"readings{suffix}")
