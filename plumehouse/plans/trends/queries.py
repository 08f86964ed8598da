"""Entry points that run the trend analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.trends import (
    annual,
    network_adjusted,
    seasonal_slope,
    weather_normalised,
)
from plumehouse.sources.dataset import Dataset


def top_sites_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most polluted sites per state, gas and year."""
    return annual.rank_most_polluted_sites(_load_annual_means(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change per state and gas, using sites that reported in both years."""
    return annual.compute_yearly_change(_load_annual_means(spark, data_dir))


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gas's multi-year trend, adjusted for sites opening and closing."""
    return network_adjusted.estimate_year_effects(_load_annual_means(spark, data_dir))


def site_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a robust long-term slope per site and gas, in base units per year."""
    dataset = Dataset(spark, data_dir)
    return seasonal_slope.estimate_seasonal_slopes(
        dataset.gases(), dataset.unit_conversions()
    )


def weather_normalised_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's annual gas levels, both as measured and normalised to the site's average weather."""
    dataset = Dataset(spark, data_dir)
    return weather_normalised.compute_normalised_levels(
        dataset.gases(), dataset.weather(), dataset.unit_conversions()
    )


def _load_annual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return annual.compute_annual_means(dataset.gases(), dataset.unit_conversions())
