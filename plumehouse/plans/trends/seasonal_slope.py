"""Seasonal Sen slope (Hirsch, Slack and Smith, 1982): a trend estimator robust to seasonality, gaps and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    flatten,
    month,
    size,
    sort_array,
    struct,
)

from plumehouse.functions.values import median_of_sorted
from plumehouse.plans.readings import convert_to_base_units
from plumehouse.plans.trends.annual import SITE_GAS_KEYS

_PAIRWISE_SLOPES_SQL = """
    flatten(transform(years, (later, earlier_years) ->
        transform(slice(years, 1, earlier_years), earlier ->
            (later.level - earlier.level) / (later.extracted_year - earlier.extracted_year))))
"""


def estimate_seasonal_slopes(
    gases: DataFrame, conversions: DataFrame, min_readings: int = 24, min_pairs: int = 3
) -> DataFrame:
    """Estimate the median yearly change per site and gas, comparing monthly means of the same calendar month.

    The estimator is defined on pairs of years, not of readings. A calendar month has one mean per year, so fifty
    years of data produce at most 14,700 slopes per site and gas, regardless of the number of instruments.
    """
    monthly_means = (
        convert_to_base_units(gases, conversions, *SITE_GAS_KEYS, "date_gmt")
        .groupBy(*SITE_GAS_KEYS, "extracted_year", month("date_gmt").alias("month"))
        .agg(count("*").alias("readings"), avg("base_value").alias("level"))
        .filter(col("readings") >= min_readings)
    )
    return (
        monthly_means.repartition(*SITE_GAS_KEYS)
        .groupBy(*SITE_GAS_KEYS, "month")
        .agg(sort_array(collect_list(struct("extracted_year", "level"))).alias("years"))
        .groupBy(*SITE_GAS_KEYS)
        .agg(
            sort_array(flatten(collect_list(expr(_PAIRWISE_SLOPES_SQL)))).alias(
                "slopes"
            )
        )
        .filter(size("slopes") >= min_pairs)
        .select(
            *SITE_GAS_KEYS,
            size("slopes").cast("bigint").alias("pairs"),
            median_of_sorted(col("slopes")).alias("slope_per_year"),
        )
    )
