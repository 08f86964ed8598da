"""Queries that run the streaming jobs to completion by replaying the tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.warehouse import continuous
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.filesystem import FileSystem
from plumehouse.sources.line_archive import stage_files
from plumehouse.sources.scratch import materialize, new_folder, temporary_folder
from plumehouse.streaming import raw_files
from plumehouse.streaming.alerts import ExceedanceAlerts
from plumehouse.streaming.job import StreamJob, await_all
from plumehouse.streaming.location_counts import LocationCounts
from plumehouse.streaming.monitor_status import MonitorStatus
from plumehouse.streaming.ozone_temperature import OzoneTemperaturePairs
from plumehouse.streaming.replay import DEFAULT_BATCHES, deliver_files, replay
from plumehouse.streaming.revisions import RevisionUpsert
from plumehouse.streaming.sliding_means import SlidingMeans
from plumehouse.streaming.star_load import StarLoad


def stream_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files as a stream, latest year first, and summarise the typed feeds."""
    typed_feeds = Dataset(spark, new_folder(spark, "typed-feeds"))
    with temporary_folder(spark, "raw-files") as temp_dir:
        staged_files = stage_files(
            Dataset(spark, data_dir).feed_lines(), f"{temp_dir}/staged"
        )
        files_by_destination = {
            f"{temp_dir}/raw/{path}": staged_files[path]
            for path in sorted(staged_files, reverse=True)
        }

        def ingest_available() -> None:
            await_all(
                raw_files.start_ingest(spark, f"{temp_dir}/raw", typed_feeds.folder)
            )

        deliver_files(
            FileSystem(spark, temp_dir),
            files_by_destination,
            DEFAULT_BATCHES,
            ingest_available,
        )
    return raw_files.summarise_daily_ingest(typed_feeds.readings())


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into the star schema and return the fact count for each dimension member."""
    return _run_replay(StarLoad, spark, data_dir)


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into the star schema, compact it midway and at the end, and summarise the facts by year."""
    job = StarLoad(Dataset(spark, data_dir), new_folder(spark, "stream"))
    replay(job, batches=4, while_stopped=partial(continuous.compact, job.warehouse))
    before_df = materialize(
        continuous.count_files_by_year(job.warehouse).selectExpr(
            "extracted_year", "files AS files_before"
        )
    )
    continuous.compact(job.warehouse)
    after_df = continuous.count_files_by_year(job.warehouse).toDF(
        "extracted_year", "files_after", "bytes_after"
    )
    return (
        continuous.describe_years(job.warehouse)
        .join(before_df, "extracted_year")
        .join(after_df, "extracted_year")
    )


def stream_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return each site's reading count and most frequent coordinates."""
    return _run_replay(LocationCounts, spark, data_dir)


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revisions and return the latest version of each revised reading."""
    return _run_replay(RevisionUpsert, spark, data_dir)


def stream_sliding_state_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the gas feed and return 24-hour sliding window aggregates per state."""
    return _run_replay(SlidingMeans, spark, data_dir)


def stream_exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the gas feed and return the exceedance alerts per county and gas."""
    return _run_replay(ExceedanceAlerts, spark, data_dir)


def stream_ozone_temperature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return the maximum ozone and temperature per site and hour."""
    return _run_replay(OzoneTemperaturePairs, spark, data_dir)


def stream_monitor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return each monitor's latest value and whether it has stopped reporting."""
    return _run_replay(MonitorStatus, spark, data_dir)


def _run_replay(kind: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    job = kind(Dataset(spark, data_dir), new_folder(spark, "stream"))
    replay(job)
    return job.result()
