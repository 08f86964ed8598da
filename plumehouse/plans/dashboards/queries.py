"""Entry points that compute the dashboard aggregates from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.dashboards import aggregates
from plumehouse.sources.dataset import Dataset


def dashboard_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's monthly mean, range and rolling 12-month mean."""
    return aggregates.compute_monthly_trend(Dataset(spark, data_dir).readings())


def dashboard_state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each state's gas readings by pollutant, with state and overall means."""
    return aggregates.compute_state_distribution(Dataset(spark, data_dir).gases())


def dashboard_parameter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's coverage and summary statistics over the full history."""
    return aggregates.compare_parameters(Dataset(spark, data_dir).readings())


def dashboard_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading, site and day counts for every combination of the year, state and parameter filters."""
    return aggregates.build_summary_cube(Dataset(spark, data_dir).readings())


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gas's mean by state and local hour, separately for weekdays and weekends."""
    return aggregates.compute_diurnal_profile(Dataset(spark, data_dir).gases())
