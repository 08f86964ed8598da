"""Entry points that run the ingest jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumehouse.functions.clock import format_clock_time
from plumehouse.plans.ingest import export, typed_feeds, validation
from plumehouse.schemas import READING_COLUMNS
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.line_archive import restored_files
from plumehouse.sources.scratch import new_folder


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files, ingest them, and return the rows of both typed feeds."""
    with restored_files(Dataset(spark, data_dir).feed_lines()) as raw_dir:
        typed_dataset = typed_feeds.ingest_raw_files(
            spark, raw_dir, new_folder(spark, "typed-feeds")
        )
    readings = typed_dataset.readings().withColumn(
        "time_gmt", format_clock_time(col("time_gmt"))
    )
    return readings.select("feed", *READING_COLUMNS, "extracted_year")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived feed file's header against the schema and report the first mismatch."""
    return validation.check_headers(Dataset(spark, data_dir).feed_lines())


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archived lines into accepted and quarantine tables, and return the quarantined lines."""
    output = validation.validate_and_quarantine_lines(
        Dataset(spark, data_dir).feed_lines(), new_folder(spark, "checked-lines")
    )
    return output.quarantine.read().drop("feed", "extracted_year")


def silver_year_state_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds partitioned by year and state, and return statistics for each partition."""
    partitioned_dataset = typed_feeds.write_by_year_and_state(
        Dataset(spark, data_dir), new_folder(spark, "typed-feeds")
    )
    return typed_feeds.describe_partitions(partitioned_dataset.readings())


def readings_time_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both feeds in global time order with row numbers, and return the exported rows."""
    return export.export_in_time_order(
        Dataset(spark, data_dir).readings(), new_folder(spark, "export")
    ).read()
