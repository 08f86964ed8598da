"""Entry points that compute the exposure metrics from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.exposure import air_index, episodes, flagged_days, ozone
from plumehouse.sources.dataset import Dataset


def county_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air quality index per county and day, with its category and dominant gas."""
    dataset = Dataset(spark, data_dir)
    return air_index.compute_county_index(dataset.gases(), dataset.index_bands())


def ozone_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily maximum eight-hour rolling ozone mean."""
    return ozone.compute_daily_maxima(Dataset(spark, data_dir).gases())


def ozone_three_year_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's annual fourth-highest daily ozone maximum and its three-year mean."""
    return ozone.compute_design_values(Dataset(spark, data_dir).gases())


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run of consecutive hours in which a site exceeded a gas's limit."""
    dataset = Dataset(spark, data_dir)
    return episodes.find_site_episodes(dataset.gases(), dataset.gas_limits())


def exceedance_days_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual exceedance day counts per site and gas, with and without readings flagged by staff."""
    dataset = Dataset(spark, data_dir)
    return flagged_days.count_exceedance_days(dataset.gases(), dataset.gas_limits())


def regional_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exceedances into episodes spanning adjacent grid cells and consecutive days."""
    dataset = Dataset(spark, data_dir)
    return episodes.find_regional_episodes(dataset.gases(), dataset.gas_limits())
