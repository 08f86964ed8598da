"""Dashboard aggregates. Readings are grouped first, so window functions only run on aggregated rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    month,
    stddev_samp,
    struct,
    weekday,
    when,
)

from plumehouse.functions.clock import local_hour, parse_date
from plumehouse.functions.values import all_present, finite
from plumehouse.operators.joins import join_null_safe
from plumehouse.operators.quantiles import exact_median
from plumehouse.plans.readings import filter_measured
from plumehouse.schemas import SITE_KEY
from plumehouse.sources.scratch import materialize

SERIES_KEYS = ("parameter_name", "units_of_measure")
FILTER_COLUMNS = ("extracted_year", "state_code", "parameter_code")

_SATURDAY = 5


def compute_monthly_trend(readings: DataFrame) -> DataFrame:
    """Compute each parameter's monthly count, mean, min and max, and the rolling 12-month mean of its readings."""
    monthly_stats = (
        _filter_dashboard_readings(readings)
        .groupBy(
            "extracted_year", month("date_gmt").alias("extracted_month"), *SERIES_KEYS
        )
        .agg(
            count("*").alias("readings"),
            avg("sample_measurement").alias("mean_value"),
            F.min("sample_measurement").alias("min_value"),
            F.max("sample_measurement").alias("max_value"),
            F.sum("sample_measurement").alias("total"),
        )
    )
    month_index = col("extracted_year") * 12 + col("extracted_month")
    rolling_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy(month_index).rangeBetween(-11, 0)
    )
    rolling_mean = F.sum("total").over(rolling_window) / F.sum("readings").over(
        rolling_window
    )
    return monthly_stats.withColumn("mean_12_months", rolling_mean).drop("total")


def compute_state_distribution(gases: DataFrame) -> DataFrame:
    """Compute each pollutant's share of a state's readings, its mean in that state and its mean across all states."""
    grouped = _filter_dashboard_readings(gases).groupBy("state_name", *SERIES_KEYS)
    totals = grouped.agg(
        count("*").alias("readings"), F.sum("sample_measurement").alias("total")
    )
    state_window = Window.partitionBy("state_name")
    series_window = Window.partitionBy(*SERIES_KEYS)
    return totals.withColumns(
        {
            "mean_value": col("total") / col("readings"),
            "share_of_state": col("readings") / F.sum("readings").over(state_window),
            "overall_mean": F.sum("total").over(series_window)
            / F.sum("readings").over(series_window),
        }
    ).drop("total")


def compare_parameters(readings: DataFrame) -> DataFrame:
    """Compute each parameter's coverage, mean, spread and exact median over the full history."""
    filtered_readings = _filter_dashboard_readings(readings)
    summary_stats = filtered_readings.groupBy(*SERIES_KEYS).agg(
        count("*").alias("readings"),
        count_distinct(*SITE_KEY).alias("sites"),
        avg("sample_measurement").alias("mean_value"),
        stddev_samp("sample_measurement").alias("stddev_value"),
        F.min("sample_measurement").alias("min_value"),
        F.max("sample_measurement").alias("max_value"),
    )
    value_counts = materialize(
        filtered_readings.groupBy(*SERIES_KEYS, "sample_measurement").count()
    )
    medians = exact_median(value_counts, SERIES_KEYS, "sample_measurement", "count")
    return join_null_safe(summary_stats, medians, SERIES_KEYS).select(
        *summary_stats.columns[:-1], col("median").alias("median_value"), "max_value"
    )


def build_summary_cube(readings: DataFrame) -> DataFrame:
    """Compute totals for every combination of year, state and parameter. A null dimension means "all".

    A cube with two distinct counts expands each input row 24 times, so readings are first pre-aggregated to one row
    per site and one per day for each year, state and parameter.
    """
    count_cols = ("readings", "measured", "flagged")
    site = when(all_present(*SITE_KEY), struct(*SITE_KEY))
    site_days = (
        readings.filter(all_present("state_code", "date_gmt", "parameter_code"))
        .groupBy(*FILTER_COLUMNS, "county_code", "site_num", "date_gmt")
        .agg(
            count("*").alias("readings"),
            count(finite("sample_measurement")).alias("measured"),
            count("qualifier").alias("flagged"),
        )
        .withColumn("site", site)
    )
    grouping_sets = site_days.groupingSets(
        [[*FILTER_COLUMNS, "site"], [*FILTER_COLUMNS, "date_gmt"]],
        *FILTER_COLUMNS,
        "site",
        "date_gmt",
    )
    partial_counts = grouping_sets.agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return partial_counts.cube(*FILTER_COLUMNS).agg(
        *(
            F.sum(when(all_present("date_gmt"), col(name))).alias(name)
            for name in count_cols
        ),
        count_distinct("site").alias("sites"),
        count_distinct("date_gmt").alias("days"),
    )


def compute_diurnal_profile(gases: DataFrame) -> DataFrame:
    """Compute each gas's mean by state and local hour, separately for weekdays and weekends."""
    series_keys = ("state_code", "parameter_code", "units_of_measure")
    hourly_totals = (
        filter_measured(gases, *series_keys)
        .groupBy(
            *series_keys,
            parse_date(col("date_local")).alias("local_day"),
            local_hour().alias("local_hour"),
        )
        .agg(count("*").alias("readings"), F.sum("sample_measurement").alias("total"))
        .filter(all_present("local_day", "local_hour"))
    )
    return hourly_totals.groupBy(
        *series_keys,
        (weekday("local_day") >= _SATURDAY).alias("is_weekend"),
        "local_hour",
    ).agg(
        F.sum("readings").alias("readings"),
        count("*").alias("days"),
        (F.sum("total") / F.sum("readings")).alias("mean_value"),
    )


def _filter_dashboard_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a measurement, a date and a state code."""
    return filter_measured(readings, "state_code", "date_gmt")
