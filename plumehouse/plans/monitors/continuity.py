"""Detect long gaps in a monitor's time series and interpolate short ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from plumehouse.functions.clock import hours_to_timestamp
from plumehouse.operators.series import find_gaps
from plumehouse.plans.readings import find_run_boundaries
from plumehouse.schemas import MONITOR_KEY


def find_outages(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find gaps of at least `min_hours` between two reported hours of a monitor."""
    return _find_monitor_gaps(readings, min_length=min_hours).select(
        *MONITOR_KEY,
        hours_to_timestamp(col("before.hour") + 1).alias("first_missing"),
        hours_to_timestamp(col("after.hour") - 1).alias("last_missing"),
        col("length").alias("missing_hours"),
    )


def interpolate_short_gaps(gases: DataFrame, max_hours: int = 3) -> DataFrame:
    """Return a linearly interpolated value for each missing hour in gaps of up to `max_hours`."""
    short_gaps = _find_monitor_gaps(gases, carry=["hourly_value"], max_length=max_hours)
    start_value, end_value = (
        col(f"{side}.hourly_value").cast("double") for side in ("before", "after")
    )
    return short_gaps.withColumn("step", explode(sequence(lit(1), "length"))).select(
        *MONITOR_KEY,
        hours_to_timestamp(col("before.hour") + col("step")).alias("hour_start"),
        col("length").cast("int").alias("gap_hours"),
        (
            start_value + (end_value - start_value) * col("step") / (col("length") + 1)
        ).alias("filled_value"),
    )


def _find_monitor_gaps(readings: DataFrame, **options: object) -> DataFrame:
    return find_gaps(
        find_run_boundaries(readings),
        MONITOR_KEY,
        "hour",
        "extracted_year",
        unbroken="unbroken",
        **options,
    )
