"""Measurement distributions from Spark's quantile sketch, whose rank error is at most rows / accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lag,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from plumehouse.plans.readings import filter_measured

BOX_PLOT_PERCENTS = (5, 25, 50, 75, 95, 99)
SKETCH_ACCURACY = 2000

# Each year is approximated by this many equally weighted quantiles, giving a CDF error of at most
# 0.5 / QUANTILE_STEPS + 1 / SKETCH_ACCURACY. The combined error when comparing two years is below 0.007.
QUANTILE_STEPS = 200

_SERIES_KEYS = ("parameter_code", "units_of_measure")


def compute_box_plot_stats(readings: DataFrame) -> DataFrame:
    """Compute the exact reading count and approximate box-plot percentiles per year, parameter and unit."""
    probabilities = [percent / 100 for percent in BOX_PLOT_PERCENTS]
    quantiles = percentile_approx("sample_measurement", probabilities, SKETCH_ACCURACY)
    annual_stats = (
        filter_measured(readings, "state_code", "date_gmt", *_SERIES_KEYS)
        .groupBy("extracted_year", *_SERIES_KEYS)
        .agg(count("*").alias("readings"), quantiles.alias("at"))
    )
    percentiles = {
        f"p{percent:02}": col("at")[index]
        for index, percent in enumerate(BOX_PLOT_PERCENTS)
    }
    return annual_stats.withColumns(percentiles).drop("at")


def compute_distribution_shifts(
    readings: DataFrame, min_readings: int = 100
) -> DataFrame:
    """Estimate the year-over-year Kolmogorov-Smirnov distance of the measurements per state, parameter and unit.

    The distance is 0 for identical distributions and near 1 when they barely overlap, e.g. after a unit mismatch.
    """
    series_keys = ("state_code", *_SERIES_KEYS)
    midpoints = ", ".join(
        f"{(step + 0.5) / QUANTILE_STEPS}D" for step in range(QUANTILE_STEPS)
    )
    quantiles = percentile_approx(
        "sample_measurement", expr(f"array({midpoints})"), SKETCH_ACCURACY
    )
    year = col("extracted_year")
    previous_stats = lag(struct(year, "readings", "steps")).over(
        Window.partitionBy(*series_keys).orderBy(year)
    )
    year_pairs = (
        filter_measured(readings, *series_keys, "date_gmt")
        .groupBy(*series_keys, year)
        .agg(count("*").alias("readings"), quantiles.alias("steps"))
        .filter(col("readings") >= min_readings)
        .withColumn("previous", previous_stats)
        .filter(col("previous.extracted_year") == year - 1)
        .withColumn("previous_readings", col("previous.readings"))
    )

    group_cols = (*series_keys, "extracted_year", "readings", "previous_readings")
    values = year_pairs.select(
        *group_cols,
        posexplode(concat("steps", "previous.steps")).alias("place", "value"),
    )
    sign = when(col("place") < QUANTILE_STEPS, 1).otherwise(-1)
    cumulative_diff = F.sum(sign).over(
        Window.partitionBy(*series_keys, year).orderBy("value")
    )
    distance = F.max(F.abs("lead")) / QUANTILE_STEPS
    return (
        values.withColumn("lead", cumulative_diff)
        .groupBy(*group_cols)
        .agg(distance.alias("shift_distance"))
    )
