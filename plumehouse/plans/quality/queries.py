"""Entry points that run the data quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.quality import conflicts, profile, sites
from plumehouse.sources.dataset import Dataset


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's null count, distinct count and max string length per feed and year."""
    return profile.profile_columns(Dataset(spark, data_dir).readings())


def duplicate_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings delivered more than once, distinguishing harmless duplicates from conflicting versions."""
    return conflicts.find_duplicate_readings(Dataset(spark, data_dir).readings())


def code_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report state, county, parameter and method codes that have more than one label."""
    return conflicts.find_label_conflicts(Dataset(spark, data_dir).readings())


def site_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each site's coordinates deviate from its most frequent position."""
    return sites.compute_coordinate_drift(Dataset(spark, data_dir).readings())


def local_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's offsets between local time and GMT, flagging the most frequent one."""
    return sites.compute_clock_offsets(Dataset(spark, data_dir).readings())
