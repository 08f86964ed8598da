"""Site rankings and year-over-year changes based on annual site means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from plumehouse.functions.values import all_present
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.plans.readings import convert_to_base_units
from plumehouse.schemas import SITE_KEY

SITE_GAS_KEYS = (*SITE_KEY, "parameter_code")


def compute_annual_means(gases: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute the `readings` count and `mean_value` in base units per site, gas and GMT year."""
    return (
        convert_to_base_units(gases, conversions, *SITE_GAS_KEYS, "date_gmt")
        .groupBy(*SITE_GAS_KEYS, "extracted_year")
        .agg(count("*").alias("readings"), avg("base_value").alias("mean_value"))
    )


def rank_most_polluted_sites(
    annual_means: DataFrame, top_n: int = 3, min_readings: int = 24
) -> DataFrame:
    """Return the `top_n` sites per state, gas and year from `compute_annual_means` output.

    Sites with fewer than `min_readings` readings are excluded.
    """
    group_keys = ("extracted_year", "parameter_code", "state_code")
    eligible = annual_means.filter(col("readings") >= min_readings)
    ranked = top_n_per_group(
        eligible,
        group_keys,
        [desc("mean_value"), "county_code", "site_num"],
        top_n,
        place="site_rank",
    )
    return ranked.select(
        *group_keys, "site_rank", "county_code", "site_num", "readings", "mean_value"
    )


def compute_yearly_change(annual_means: DataFrame) -> DataFrame:
    """Compute each state's year-over-year change from `compute_annual_means` output, using sites with both years."""
    previous_year_window = (
        Window.partitionBy(*SITE_GAS_KEYS)
        .orderBy("extracted_year")
        .rangeBetween(-1, -1)
    )
    return (
        annual_means.withColumn(
            "previous_mean", F.max("mean_value").over(previous_year_window)
        )
        .filter(all_present("previous_mean"))
        .groupBy("state_code", "parameter_code", "extracted_year")
        .agg(
            count("*").alias("paired_sites"),
            *(avg(name).alias(name) for name in ("mean_value", "previous_mean"))
        )
        .withColumn(
            "ratio",
            when(col("previous_mean") > 0, col("mean_value") / col("previous_mean")),
        )
    )
