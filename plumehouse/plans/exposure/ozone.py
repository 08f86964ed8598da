"""Ozone exposure metrics based on eight-hour rolling means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    sort_array,
    when,
    year,
)

from plumehouse.functions.clock import HOURS_PER_DAY, hours_to_date
from plumehouse.operators.series import aggregate_forward_window
from plumehouse.plans.readings import compute_hourly_ozone
from plumehouse.schemas import SITE_KEY

WINDOW_HOURS = 8
MIN_HOURS_PER_WINDOW = 6
DESIGN_VALUE_RANK = 4
DESIGN_VALUE_YEARS = 3

_BLOCK_HOURS = 128 * HOURS_PER_DAY


def compute_daily_maxima(gases: DataFrame) -> DataFrame:
    """Compute the maximum valid eight-hour mean and the valid window count, per site and GMT window start date."""
    rolling_means = aggregate_forward_window(
        compute_hourly_ozone(gases),
        SITE_KEY,
        "hour",
        WINDOW_HOURS,
        _BLOCK_HOURS,
        level=avg("ozone_ppb"),
        hours=count("*"),
    )
    return (
        rolling_means.filter(col("hours") >= MIN_HOURS_PER_WINDOW)
        .groupBy(*SITE_KEY, "block", hours_to_date(col("hour")).alias("date_gmt"))
        .agg(
            count("*").cast("int").alias("valid_windows"),
            F.max("level").alias("max_8h_ppb"),
        )
        .drop("block")
    )


def compute_design_values(gases: DataFrame) -> DataFrame:
    """Compute each site's annual fourth-highest daily maximum and its mean over three consecutive calendar years.

    Excluding the three highest days and averaging across years keeps one hot summer from dominating a site's rating.
    """
    annual_stats = (
        compute_daily_maxima(gases)
        .groupBy(*SITE_KEY, year("date_gmt").alias("extracted_year"))
        .agg(
            count("*").cast("int").alias("days"),
            get(
                sort_array(collect_list("max_8h_ppb"), asc=False), DESIGN_VALUE_RANK - 1
            ).alias("fourth_highest_ppb"),
        )
        .filter(col("days") >= DESIGN_VALUE_RANK)
    )
    rolling_window = (
        Window.partitionBy(*SITE_KEY)
        .orderBy("extracted_year")
        .rangeBetween(1 - DESIGN_VALUE_YEARS, 0)
    )
    is_complete = count("*").over(rolling_window) == DESIGN_VALUE_YEARS
    return annual_stats.withColumn(
        "three_year_ppb",
        when(is_complete, avg("fourth_highest_ppb").over(rolling_window)),
    )
