"""Entry points that run the network analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.network import churn, neighbours, ozone_field
from plumehouse.sources.dataset import Dataset


def network_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and newly inactive sites per state and year."""
    return churn.compute_site_churn(Dataset(spark, data_dir).readings())


def nearest_weather_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather site within 100 km of each gas site."""
    return neighbours.find_nearest_weather_sites(Dataset(spark, data_dir).readings())


def site_proximity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located sites into connected components, linking sites at most 1 km apart."""
    return neighbours.group_sites_by_proximity(Dataset(spark, data_dir).readings())


def ozone_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's annual ozone with that of its three nearest neighbours on the same days."""
    return ozone_field.compare_with_neighbours(Dataset(spark, data_dir).gases())


def ozone_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the sites' annual ozone means onto a regular grid for a continuous map."""
    return ozone_field.interpolate_grid(Dataset(spark, data_dir).gases())
