"""Queries that run the monitor reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.monitors import (
    completeness,
    continuity,
    faults,
    methods,
    summaries,
)
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.scratch import new_folder


def daily_monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each monitor's daily statistics, including a completeness flag."""
    readings = Dataset(spark, data_dir).readings()
    return summaries.write_daily_summary(readings, new_folder(spark, "summaries")).drop(
        "extracted_year"
    )


def annual_monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gas monitor's annual data capture rate, mean, exact percentiles and highest hourly values."""
    return summaries.compute_annual_summary(Dataset(spark, data_dir).gases())


def monitor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three hours or more in each monitor's time series."""
    return continuity.find_outages(Dataset(spark, data_dir).readings())


def short_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate values for gaps of up to three hours in gas readings."""
    return continuity.interpolate_short_gaps(Dataset(spark, data_dir).gases())


def stuck_monitor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six hours or more in which a monitor repeats the same value."""
    return faults.find_stuck_runs(Dataset(spark, data_dir).readings())


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly gas values that are outliers for their monitor and month."""
    return faults.find_spikes(Dataset(spark, data_dir).gases())


def collocated_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gas instrument with the collocated instruments that measure the same gas in the same unit."""
    return faults.compute_peer_agreement(Dataset(spark, data_dir).gases())


def quarterly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monitor has enough complete days in each quarter of its history, including empty quarters."""
    return completeness.quarterly_completeness(Dataset(spark, data_dir).readings())


def method_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which each instrument used each measurement method."""
    return methods.find_method_periods(Dataset(spark, data_dir).readings())


def detection_limit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gas readings below the detection limit for each method, and report their effect on the mean."""
    return methods.summarise_non_detects(Dataset(spark, data_dir).gases())
