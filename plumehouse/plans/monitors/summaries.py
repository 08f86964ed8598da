"""Daily and yearly statistics of each monitor's hourly values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    size,
    sort_array,
)

from plumehouse.functions.clock import hours_in_year
from plumehouse.plans.readings import aggregate_monitor_days
from plumehouse.schemas import MONITOR_KEY
from plumehouse.sources.tables import publish

MIN_HOURS_PER_COMPLETE_DAY = 18


def compute_daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the hour count, mean, min, max, first peak hour and completeness flag per monitor and GMT day."""
    max_value = array_max("hourly_values")
    return (
        aggregate_monitor_days(readings)
        .withColumn("hours", size(array_compact("hourly_values")))
        .select(
            *MONITOR_KEY,
            "date_gmt",
            "hours",
            (_daily_total() / col("hours")).alias("mean_value"),
            array_min("hourly_values").alias("min_value"),
            max_value.alias("max_value"),
            (array_position("hourly_values", max_value) - 1)
            .cast("int")
            .alias("max_hour"),
            (col("hours") >= MIN_HOURS_PER_COMPLETE_DAY).alias("complete"),
            "extracted_year",
        )
    )


def write_daily_summary(readings: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the daily summary table in `out_dir`, partitioned by year, and return the written table."""
    return publish(
        compute_daily_summary(readings),
        f"{out_dir}/daily_monitor_summary",
        ["extracted_year"],
    )


def compute_annual_summary(gases: DataFrame) -> DataFrame:
    """Compute the data capture rate, mean, nearest-rank percentiles and top two hourly values per monitor and year.

    A year has at most 8,784 hourly values, so they are sorted in an array and the percentiles are exact.
    """
    yearly = (
        aggregate_monitor_days(gases)
        .groupBy(*MONITOR_KEY, "extracted_year")
        .agg(
            sort_array(flatten(collect_list(array_compact("hourly_values")))).alias(
                "ascending"
            ),
            F.sum(_daily_total()).alias("total"),
        )
    )
    hour_count = size("ascending")

    def value_at_rank(rank: Column) -> Column:
        return get("ascending", (rank - 1).cast("int"))

    return yearly.select(
        *MONITOR_KEY,
        "extracted_year",
        hour_count.alias("hours"),
        (hour_count / hours_in_year(col("extracted_year"))).alias("capture"),
        (col("total") / hour_count).alias("mean_value"),
        *(
            value_at_rank(ceil(percentile * hour_count / 100)).alias(f"p{percentile}")
            for percentile in (50, 98)
        ),
        value_at_rank(hour_count - 1).alias("second_max"),
        value_at_rank(hour_count).alias("max_value"),
    )


def _daily_total() -> Column:
    return aggregate("hourly_values", lit(0.0), lambda acc, x: coalesce(acc + x, acc))
