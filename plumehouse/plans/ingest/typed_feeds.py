"""Writers for the typed feeds, partitioned by year or by year and state."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from plumehouse.errors import InputError, IntegrityError
from plumehouse.functions.clock import gmt_second, seconds_to_timestamp
from plumehouse.functions.values import all_present
from plumehouse.operators.joins import union_all
from plumehouse.plans.readings import of_years
from plumehouse.schemas import FEEDS, READING_COLUMNS
from plumehouse.session import run_concurrently
from plumehouse.sources.dataset import FEED_TABLES, Dataset
from plumehouse.sources.filesystem import FileSystem
from plumehouse.sources.raw_csv import read_raw_feed
from plumehouse.sources.tables import Table

YEAR_PARTITION_COLUMNS = ("extracted_year",)
YEAR_STATE_PARTITION_COLUMNS = ("extracted_year", "state_code")


def get_feed_table(
    dataset: Dataset, feed: str, partition_by: Sequence[str] = YEAR_PARTITION_COLUMNS
) -> Table:
    """Return the table for one typed feed of a dataset."""
    columns = {**READING_COLUMNS, "extracted_year": "int"}
    return Table(dataset.spark, dataset.path(FEED_TABLES[feed]), columns, partition_by)


def ingest_raw_files(spark: SparkSession, raw_dir: str, out_dir: str) -> Dataset:
    """Overwrite both typed feeds in `out_dir` from the raw files of all years, partitioned by GMT year.

    Each row keeps its source `file_path`. Raw files are already split by year, so each task writes few files and
    no shuffle is needed.
    """
    target = Dataset(spark, out_dir)
    write_jobs = (
        partial(
            _get_ingested_table(target, feed).overwrite,
            read_raw_feed(spark, raw_dir, feed),
        )
        for feed in FEEDS
    )
    run_concurrently(spark, write_jobs)
    return target


def read_feeds_with_file_path(dataset: Dataset) -> DataFrame:
    """Return the union of both ingested feeds, including each row's source `file_path`."""
    return union_all(_get_ingested_table(dataset, feed).read() for feed in FEEDS)


def write_by_year(
    source: Dataset, out_dir: str, years: Sequence[int] | None = None
) -> Dataset:
    """Rewrite plain Parquet feeds partitioned by year, so that yearly loads can use partition pruning.

    Overwrites the partitions in `out_dir` for `years` (default: all years in the source). Other years are unchanged.
    """
    target = _get_target_dataset(source, out_dir)

    def write_feed(feed: str) -> None:
        get_feed_table(target, feed).replace_partitions(
            of_years(source.feed(feed), years)
        )

    run_concurrently(source.spark, (partial(write_feed, feed) for feed in FEEDS))
    return target


def write_by_year_and_state(source: Dataset, out_dir: str) -> Dataset:
    """Write both feeds partitioned by year and state, with each file sorted by site and time.

    Small partitions get a single file and large ones are split by size. Raises `IntegrityError` if the source and
    target row counts differ.
    """
    target = _get_target_dataset(source, out_dir)

    def write_feed(feed: str) -> None:
        table = get_feed_table(target, feed, YEAR_STATE_PARTITION_COLUMNS)
        readings = source.feed(feed).withColumn("second", gmt_second())
        table.overwrite(
            table.clustered(readings, order_by=["county_code", "site_num", "second"])
        )
        source_count = source.feed(feed).count()
        target_count = table.read().count()
        if target_count != source_count:
            raise IntegrityError(
                f"feed {feed} has {source_count} rows, but {target_count} were stored"
            )

    run_concurrently(source.spark, (partial(write_feed, feed) for feed in FEEDS))
    return target


def describe_partitions(readings: DataFrame) -> DataFrame:
    """Return the row, site and measurement counts and the time range for each feed, year and state."""
    partition_keys = ("feed", *YEAR_STATE_PARTITION_COLUMNS)
    site_stats = readings.groupBy(*partition_keys, "county_code", "site_num").agg(
        count("*").alias("row_count"),
        count("sample_measurement").alias("measured_rows"),
        F.min(gmt_second()).alias("first_second"),
        F.max(gmt_second()).alias("last_second"),
    )
    return site_stats.groupBy(*partition_keys).agg(
        F.sum("row_count").alias("row_count"),
        count_if(all_present("county_code", "site_num")).alias("sites"),
        F.sum("measured_rows").alias("measured_rows"),
        seconds_to_timestamp(F.min("first_second")).alias("first_time"),
        seconds_to_timestamp(F.max("last_second")).alias("last_time"),
    )


def _get_ingested_table(dataset: Dataset, feed: str) -> Table:
    table = get_feed_table(dataset, feed)
    return replace(table, columns={**table.columns, "file_path": "string"})


def _get_target_dataset(source: Dataset, out_dir: str) -> Dataset:
    if (
        FileSystem(source.spark, out_dir).url()
        == FileSystem(source.spark, source.folder).url()
    ):
        raise InputError(
            f"a copy in {out_dir} would replace the feeds that it is made from"
        )
    return Dataset(source.spark, out_dir)
