"""Tests for how streaming jobs handle restarts, late-arriving data and micro-batch retries."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plumehouse.definitions import sql_definition
from plumehouse.plans.ingest.typed_feeds import write_by_year_and_state
from plumehouse.schemas import TEMPERATURE
from plumehouse.sources.dataset import (
    GAS_READINGS,
    MET_READINGS,
    REVISED_READINGS,
    Dataset,
)
from plumehouse.streaming.job import await_all
from plumehouse.streaming.raw_files import start_ingest
from plumehouse.streaming.registry import STREAM_JOBS
from plumehouse.streaming.replay import replay
from tests.builders import (
    HEADER,
    csv_line,
    make_hourly_readings,
    make_reading,
    make_revision,
    write_raw_files,
    write_table,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    count_parquet_rows,
    collect_sorted_rows,
    run_sql,
)

DEFINITIONS = {
    "star-load": "stream_star_load",
    "location-counts": "stream_location_counts",
    "revisions": "stream_revision_upsert",
    "sliding-means": "stream_sliding_state_means",
    "alerts": "stream_exceedance_alerts",
    "ozone-temperature": "stream_ozone_temperature_join",
    "monitor-status": "stream_monitor_status",
}


@pytest.fixture
def landing(spark, tmp_path):
    """Return a landing dataset with an empty folder for each input table."""
    landing_dataset = Dataset(spark, f"{tmp_path}/landing")
    for table in (GAS_READINGS, MET_READINGS, REVISED_READINGS):
        Path(landing_dataset.path(table)).mkdir(parents=True)
    return landing_dataset


def deliver_and_process(job, landing, table, rows):
    """Write the rows to a new landing file and run the job until all available data is processed."""
    folder = Path(landing.path(table))
    write_table(folder / f"{len(os.listdir(folder))}.parquet", table, rows)
    job.start(landing=landing).awaitTermination()


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_crash_after_batch_write_neither_loses_nor_duplicates_rows(
    spark, tmp_path, odd_dir, landing, name
):
    class CrashingJob(STREAM_JOBS[name]):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("made-up crash")

    def write_alternate_rows(offset):
        for table in job.input_tables:
            rows = pq.read_table(job.source.path(table))
            pq.write_table(rows[offset::2], f"{landing.path(table)}/{offset}.parquet")

    job = STREAM_JOBS[name](Dataset(spark, odd_dir), f"{tmp_path}/job")
    write_alternate_rows(1)
    job.start(landing=landing).awaitTermination()
    write_alternate_rows(0)
    with pytest.raises(Exception, match="made-up crash"):
        CrashingJob(job.source, job.folder).start(landing=landing).awaitTermination()

    restarted_query = job.start(landing=landing)
    restarted_query.awaitTermination()

    assert restarted_query.recentProgress[0].batchId == 1
    assert_same_rows(job.result(), run_sql(odd_dir, sql_definition(DEFINITIONS[name])))


def test_multi_file_feeds_are_replayed_in_place_and_can_then_be_streamed(
    spark, tmp_path, odd_dir
):
    feeds = write_by_year_and_state(Dataset(spark, odd_dir), f"{tmp_path}/feeds")
    job = STREAM_JOBS["monitor-status"](feeds, f"{tmp_path}/job")

    replay(job)
    job.start().awaitTermination()

    assert (tmp_path / "job/checkpoint/commits/2").exists()
    assert_same_rows(
        job.result(), run_sql(odd_dir, sql_definition("stream_monitor_status"))
    )


@pytest.mark.parametrize("files", [1, 50])
def test_replay_stops_and_resumes_regardless_of_file_count(tmp_path, landing, files):
    rows = make_hourly_readings(range(50))
    for index in range(files):
        write_table(
            Path(landing.path(GAS_READINGS), f"{index}.parquet"),
            GAS_READINGS,
            rows[index::files],
        )
    job = STREAM_JOBS["monitor-status"](landing, f"{tmp_path}/job")
    partial_result = []

    replay(job, while_stopped=lambda: partial_result.extend(job.result().collect()))

    assert 0 < partial_result[0].readings < 50
    assert collect_sorted_rows(job.result(), "readings") == [(50,)]
    is_read_in_place = (
        landing.folder in (tmp_path / "job/checkpoint/sources/0/0").read_text()
    )
    assert is_read_in_place == (files == 50)


@pytest.mark.parametrize("name", [name for name in STREAM_JOBS if name != "star-load"])
def test_single_late_row_appends_few_rows_without_rewriting_files(
    tmp_path, dataset, landing, name
):
    job = STREAM_JOBS[name](dataset(), f"{tmp_path}/job")
    daily_rows = [
        make_revision(
            day, datetime(2020, 1, 1, 12) + timedelta(day), 90.0, site_num=day % 40
        )
        for day in range(300)
    ]
    deliver_and_process(job, landing, job.input_tables[0], daily_rows)
    files_before = list_data_files(job.folder)

    deliver_and_process(
        job,
        landing,
        job.input_tables[0],
        [make_revision(999, "2020-02-10 13:00", 95.0, site_num=0)],
    )

    assert files_before < list_data_files(job.folder)
    assert count_parquet_rows(list_data_files(job.folder) - files_before) <= 5


def test_late_reading_merges_two_alerts(tmp_path, dataset, landing):
    job = STREAM_JOBS["alerts"](dataset(), f"{tmp_path}/job")
    first = datetime(2020, 12, 31, 22)
    between = datetime(2021, 1, 1, 0, 30)
    last = datetime(2021, 1, 1, 1)

    deliver_and_process(
        job,
        landing,
        GAS_READINGS,
        [make_reading(first, 90.0), make_reading(last, 120.0)],
    )
    assert collect_sorted_rows(job.result(), "first_time", "last_time") == [
        (first, first),
        (last, last),
    ]

    deliver_and_process(
        job, landing, GAS_READINGS, [make_reading(between, 61.0, site_num=2)]
    )
    assert collect_sorted_rows(
        job.result(), "first_time", "last_time", "sites", "peak_ratio"
    ) == [(first, last, 2, 2.0)]


def test_temperature_joins_with_arbitrarily_late_ozone_reading(
    tmp_path, dataset, landing
):
    job = STREAM_JOBS["ozone-temperature"](dataset(), f"{tmp_path}/job")
    temperature = make_reading(
        "2019-06-01 12:40", 68.0, parameter_code=TEMPERATURE, units_of_measure="degF"
    )

    deliver_and_process(job, landing, MET_READINGS, [temperature])
    deliver_and_process(
        job, landing, GAS_READINGS, [make_reading("2023-06-01 12:00", 50.0)]
    )
    assert collect_sorted_rows(job.result(), "max_ozone_ppb", "max_temperature") == [
        (50.0, None)
    ]

    deliver_and_process(
        job, landing, GAS_READINGS, [make_reading("2019-06-01 12:00", 30.0)]
    )
    assert collect_sorted_rows(job.result(), "max_ozone_ppb", "max_temperature") == [
        (30.0, 20.0),
        (50.0, None),
    ]


def test_late_stale_revision_is_counted_but_does_not_replace_latest(
    tmp_path, dataset, landing
):
    job = STREAM_JOBS["revisions"](dataset(), f"{tmp_path}/job")

    deliver_and_process(
        job,
        landing,
        REVISED_READINGS,
        [make_revision(1, value=5.0), make_revision(2, poc=None)],
    )
    deliver_and_process(
        job,
        landing,
        REVISED_READINGS,
        [make_revision(3, value=6.0, date_of_last_change="2023-01-01")],
    )

    assert collect_sorted_rows(
        job.result(), "revision_id", "sample_measurement", "versions_seen"
    ) == [(1, 5.0, 2)]
    assert collect_sorted_rows(job.quarantine.read(), "revision_id") == [(2,)]


def test_running_job_discovers_first_year_partition_of_empty_feed(tmp_path, landing):
    job = STREAM_JOBS["location-counts"](landing, f"{tmp_path}/job")
    write_table(tmp_path / "new/a.parquet", GAS_READINGS, [make_reading()])

    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "new").rename(f"{landing.path(GAS_READINGS)}/extracted_year=2020")
        # The first call may return based on a directory listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(job.result(), "total_readings") == [(1,)]


def test_late_raw_file_is_ingested_once_and_reaches_downstream_jobs(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    typed_feeds = Dataset(spark, f"{tmp_path}/typed")
    status_job = STREAM_JOBS["monitor-status"](typed_feeds, f"{tmp_path}/job")

    for year in (2022, 2019):
        path = f"{year}/gases/a.csv"
        write_raw_files(
            raw_dir,
            {path: [HEADER, csv_line(make_reading(f"{year}-06-01 00:00", year))]},
        )
        os.utime(raw_dir / path, (datetime(year, 6, 2).timestamp(),) * 2)
        await_all(start_ingest(spark, str(raw_dir), typed_feeds.folder))
        status_job.start().awaitTermination()

    assert collect_sorted_rows(typed_feeds.readings(), "extracted_year") == [
        (2019,),
        (2022,),
    ]
    assert collect_sorted_rows(status_job.result(), "latest_value", "readings") == [
        (2022.0, 2)
    ]
