"""Queries that train and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.models import (
    level_shifts,
    ozone_forecast,
    site_types,
    suspect_values,
)
from plumehouse.sources.dataset import Dataset


def site_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into four clusters by their diurnal ozone profile."""
    return site_types.cluster_sites(Dataset(spark, data_dir).gases())


def next_day_ozone_forecast(
    spark: SparkSession, data_dir: str, test_year: int = 2023
) -> DataFrame:
    """Forecast each site's daily ozone from `test_year` onwards, using a model trained on earlier years."""
    return ozone_forecast.forecast_next_day(
        Dataset(spark, data_dir).gases(), date(test_year, 1, 1)
    )


def suspect_reading_classifier(
    spark: SparkSession, data_dir: str, test_year: int = 2023
) -> DataFrame:
    """Score hourly gas values from `test_year` onwards, using a model trained on earlier years' suspect flags."""
    return suspect_values.score_values(Dataset(spark, data_dir).gases(), test_year)


def monitor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a gas instrument's level shifts relative to the seasonal baseline and nearby sites."""
    dataset = Dataset(spark, data_dir)
    return level_shifts.find_level_shifts(dataset.gases(), dataset.unit_conversions())
