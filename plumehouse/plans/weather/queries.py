"""Gas and weather queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.weather import conditions, influence, pairing, units
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.scratch import new_folder


def unit_harmonised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading to its base unit, or flag it with the reason it cannot be converted."""
    dataset = Dataset(spark, data_dir)
    return units.harmonise_units(dataset.readings(), dataset.unit_conversions())


def site_hour_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a wide table of gas and weather values with one row per site and hour."""
    dataset = Dataset(spark, data_dir)
    wide_df = pairing.write_wide_table(
        dataset.readings(), dataset.unit_conversions(), new_folder(spark, "analysis")
    )
    return wide_df.drop("extracted_year")


def gas_with_latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each gas reading to the latest temperature at its site, looking back at most three hours."""
    dataset = Dataset(spark, data_dir)
    return pairing.with_latest_temperature(
        dataset.gases(), dataset.weather(), dataset.unit_conversions()
    )


def gas_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each gas and each weather parameter per site."""
    dataset = Dataset(spark, data_dir)
    return influence.compute_correlations(
        dataset.gases(), dataset.weather(), dataset.unit_conversions()
    )


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's gas levels by wind direction."""
    dataset = Dataset(spark, data_dir)
    return influence.aggregate_by_wind_sector(dataset.gases(), dataset.weather())


def ozone_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ozone on temperature, wind speed and humidity for each site."""
    dataset = Dataset(spark, data_dir)
    return influence.fit_ozone_regression(
        dataset.readings(), dataset.unit_conversions()
    )


def daily_wind_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scalar mean wind speed and the vector mean speed and direction per site and day."""
    dataset = Dataset(spark, data_dir)
    return conditions.compute_daily_wind(dataset.weather(), dataset.unit_conversions())


def weather_consistency_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-hours whose temperature, dew point and humidity are inconsistent."""
    dataset = Dataset(spark, data_dir)
    return conditions.find_inconsistent_hours(
        dataset.weather(), dataset.unit_conversions()
    )
