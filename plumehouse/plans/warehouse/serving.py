"""Serving queries that read only the stored marts, never the feeds or the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from plumehouse.errors import InputError
from plumehouse.functions.keys import pack_key
from plumehouse.functions.values import all_present, finite
from plumehouse.operators.joins import union_all
from plumehouse.plans.warehouse.model import FACT_KEY, Marts
from plumehouse.schemas import PLACE_NAME_COLUMNS
from plumehouse.sources.tables import Table

# The grouping columns of each dashboard, in addition to the parameter and its unit.
DASHBOARDS = {
    "trend": ("extracted_year", "extracted_month"),
    "state": ("state_name",),
    "parameter": (),
}

_SERIES_KEYS = ("parameter_name", "units_of_measure")
_AXIS_COLUMNS = (*DASHBOARDS["trend"], *DASHBOARDS["state"])


def serve_dashboard(marts: Marts, dashboard: str) -> DataFrame:
    """Return the aggregates for one of `DASHBOARDS`. Units are not converted, and unused axis columns are null."""
    group_columns = DASHBOARDS[dashboard]
    column_types = marts.summary.columns
    axes = (
        (
            col(name) if name in group_columns else lit(None).cast(column_types[name])
        ).alias(name)
        for name in _AXIS_COLUMNS
    )
    grouped = _stored(marts.summary).groupBy(
        lit(dashboard).alias("dashboard"), *axes, *_SERIES_KEYS
    )
    return grouped.agg(
        F.sum("mart_rows").alias("mart_rows"),
        F.sum("measured").alias("measured"),
        try_divide(F.sum("total"), F.sum("measured")).alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def get_state_extract(marts: Marts, state_name: str | None) -> DataFrame:
    """Return the mart rows that match `state_name` exactly, or no rows for None. Reads only that state's partitions."""
    return _stored(marts.metrics_by_state).filter(col("state_name") == lit(state_name))


def find_largest_state(marts: Marts) -> str | None:
    """Return the state name with the most mart rows, breaking ties by name in ascending order."""
    state_counts = (
        _stored(marts.metrics_by_state)
        .filter(all_present("state_name"))
        .groupBy("state_name")
        .count()
    )
    return state_counts.agg(
        F.min(struct(-col("count"), "state_name"))["state_name"]
    ).first()[0]


def get_month_drilldown(
    marts: Marts, year: int, month: int, parameter_name: str
) -> DataFrame:
    """Return daily statistics per county for one parameter and month. Reads a single partition of the wide mart."""
    month_metrics = marts.metrics.read().filter(
        (col("extracted_year") == year)
        & (col("extracted_month") == month)
        & (col("parameter_name") == parameter_name)
    )
    return month_metrics.groupBy("extracted_date", *PLACE_NAME_COLUMNS).agg(
        count("*").alias("mart_rows"),
        count_distinct(pack_key(FACT_KEY)).alias("distinct_facts"),
        avg(finite("sample_measurement")).alias("mean_value"),
        F.max(finite("sample_measurement")).alias("max_value"),
    )


def get_county_overview(marts: Marts) -> DataFrame:
    """Summarise both marts for each state and county that appears in either."""
    combined = union_all(
        [
            marts.location_counts.read(),
            marts.metrics.read().withColumn("is_metric", lit(True)),
        ]
    )
    return combined.groupBy(*PLACE_NAME_COLUMNS).agg(
        count("total_readings").alias("map_points"),
        zeroifnull(F.sum("total_readings")).alias("total_readings"),
        count("is_metric").alias("metric_rows"),
        F.min("extracted_date").alias("first_date"),
        F.max("extracted_date").alias("last_date"),
        F.max(finite("sample_measurement")).alias("max_measurement"),
    )


def _stored(table: Table) -> DataFrame:
    """Read a table, raising `InputError` if it is missing so that it is not mistaken for an empty one."""
    if not table.exists():
        raise InputError(f"there is no table {table.path}")
    return table.read()
