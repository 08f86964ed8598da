"""Tests for ingesting raw files into typed feeds and for alternative feed layouts. Malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from plumehouse.functions.clock import gmt_timestamp
from plumehouse.plans.ingest import export, typed_feeds, validation
from plumehouse.schemas import READING_COLUMNS
from plumehouse.sources.dataset import GAS_READINGS, Dataset
from plumehouse.sources.line_archive import read_raw_lines, restored_files
from plumehouse.streaming.job import await_all
from plumehouse.streaming.raw_files import start_ingest
from tests.builders import (
    HEADER,
    csv_line,
    make_hourly_readings,
    make_reading,
    write_raw_files,
)
from tests.support import assert_same_rows, list_data_files, collect_sorted_rows


def normalise_readings(readings_df):
    """Select the 24 reading columns, replacing the arbitrary date part of `time_gmt` with `date_gmt`."""
    return readings_df.withColumn("time_gmt", gmt_timestamp()).select(*READING_COLUMNS)


def list_subfolders(path):
    return {folder.name for folder in Path(path).iterdir() if folder.is_dir()}


def test_readings_round_trip_through_raw_csv(spark, tmp_path, dataset):
    rows = [
        make_reading(
            "2020-03-08 02:30:15",
            -0.001,
            county_name=' Lake, "Upper" ',
            method_name="a\\b" * 500,
        ),
        make_reading(
            "2021-01-01 00:00",
            None,
            site_num=5_000_000_000,
            state_name="#Ríos",
            uncertainty="NULL",
        ),
        make_reading(date_gmt=None, time_gmt=None, state_code=None),
    ]
    raw_dir = write_raw_files(
        tmp_path / "raw", {"2020/gases/a.csv": [HEADER, *map(csv_line, rows)]}
    )

    ingested = typed_feeds.ingest_raw_files(spark, raw_dir, f"{tmp_path}/typed")

    assert_same_rows(
        normalise_readings(ingested.readings()),
        normalise_readings(dataset(rows).gases()),
    )
    years = ("2020", "2021", "__HIVE_DEFAULT_PARTITION__")
    assert list_subfolders(ingested.path(GAS_READINGS)) == {
        f"extracted_year={year}" for year in years
    }


def test_reingest_fully_overwrites_each_feed(spark, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    old_files = {
        f"2019/{feed}/a.csv": [HEADER, csv_line(make_reading("2019-05-01 00:00"))]
        for feed in ("gases", "met")
    }
    new_files = {"2020/met/a.csv": [HEADER, csv_line()]}

    for name, files in {"old": old_files, "new": new_files}.items():
        ingested = typed_feeds.ingest_raw_files(
            spark, write_raw_files(tmp_path / name, files), f"{tmp_path}/typed"
        )

    assert collect_sorted_rows(ingested.readings(), "feed", "extracted_year") == [
        ("met", 2020)
    ]


def test_ingest_overwrites_streamed_and_state_partitioned_feeds(
    spark, tmp_path, dataset
):
    old_dir, new_dir = (
        write_raw_files(
            tmp_path / poc, {"2020/gases/a.csv": [HEADER, csv_line(poc=poc)]}
        )
        for poc in "12"
    )
    await_all(start_ingest(spark, old_dir, f"{tmp_path}/streamed"))
    typed_feeds.write_by_year_and_state(
        dataset([make_reading("2019-01-01")]), f"{tmp_path}/by-state"
    )

    for name in ("streamed", "by-state"):
        assert collect_sorted_rows(
            typed_feeds.ingest_raw_files(
                spark, new_dir, f"{tmp_path}/{name}"
            ).readings(),
            "poc",
        ) == [("2",)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "2020/gases/long.csv": [
            HEADER,
            *map(csv_line, make_hourly_readings(range(60))),
        ],
        "2021/met/a+b 100%.csv": ["", "é", ""],
    }

    lines_df = read_raw_lines(
        spark, write_raw_files(tmp_path, {**files, "2021/other/a.csv": [HEADER]})
    )

    assert collect_sorted_rows(lines_df) == [
        (path, *line) for path, lines in files.items() for line in enumerate(lines, 1)
    ]


def test_large_archived_file_is_restored_in_chunks_without_data_loss(
    spark, tmp_path, dataset
):
    archive = dataset(
        files={
            "2020/gases/long.csv": [
                HEADER,
                *map(csv_line, make_hourly_readings(range(25))),
            ]
        }
    )

    with restored_files(archive.feed_lines(), lines_per_file=10) as raw_dir:
        assert len(list(Path(raw_dir).glob("2020/gases/*.csv"))) == 3
        ingested = typed_feeds.ingest_raw_files(spark, raw_dir, f"{tmp_path}/typed")

    assert collect_sorted_rows(ingested.gases(), "sample_measurement") == list(
        zip(range(25))
    )


def test_validation_parses_valid_lines_and_quarantines_invalid_lines_with_first_error(
    tmp_path, dataset
):
    lines = [
        csv_line(),
        csv_line(site_num="", date_gmt="x"),
        csv_line(latitude="1e1"),
        csv_line() + ",",
        "  ",
    ]
    archive = dataset(files={"2019/met/a.csv": [HEADER, *lines]})

    validated = validation.validate_and_quarantine_lines(
        archive.feed_lines(), f"{tmp_path}/out"
    )

    accepted = collect_sorted_rows(
        validated.accepted.read(),
        "line_no",
        "feed",
        "extracted_year",
        "date_gmt",
        "sample_measurement",
    )
    assert accepted == [(2, "met", 2020, date(2020, 6, 1), 30.0)]
    assert collect_sorted_rows(
        validated.quarantine.read(), "line_no", "reason", "bad_column", "line_text"
    ) == [
        (3, "missing", "site_num", lines[1]),
        (4, "unparsable", "latitude", lines[2]),
        (5, "cell_count", None, lines[3]),
    ]


def test_line_with_100k_fields_yields_one_row_and_one_validation_error(spark, tmp_path):
    long_name = 'a "long", name' * 5000
    lines = [
        csv_line(method_name=long_name) + ',"x"' * 100_000,
        "," * 100_000,
        csv_line(method_name=long_name),
    ]
    raw_dir = write_raw_files(
        tmp_path / "raw", {"2020/gases/a.csv": [HEADER + "," * 100_000, *lines]}
    )

    ingested = typed_feeds.ingest_raw_files(spark, raw_dir, f"{tmp_path}/typed")
    await_all(start_ingest(spark, raw_dir, f"{tmp_path}/streamed"))
    validated = validation.validate_and_quarantine_lines(
        read_raw_lines(spark, raw_dir), f"{tmp_path}/checked"
    )

    for feeds in (ingested, Dataset(spark, f"{tmp_path}/streamed")):
        rows = collect_sorted_rows(feeds.gases(), "method_name", "date_of_last_change")
        assert rows == [
            (long_name, "2024-01-01"),
            (long_name, "2024-01-01"),
            (None, None),
        ]
    assert collect_sorted_rows(validated.quarantine.read(), "line_no", "reason") == [
        (2, "cell_count"),
        (3, "cell_count"),
    ]


def test_write_by_year_and_state_preserves_rows_in_compact_sorted_files(
    spark, tmp_path, odd_dir
):
    source = Dataset(spark, odd_dir)

    for _ in range(2):
        partitioned = typed_feeds.write_by_year_and_state(source, str(tmp_path))

    assert_same_rows(
        partitioned.readings().select(*source.readings().columns), source.readings()
    )
    (file,) = list_data_files(
        f"{partitioned.path(GAS_READINGS)}/extracted_year=2022/state_code=1"
    )
    rows = (
        pq.ParquetFile(file)
        .read(["county_code", "site_num", "date_gmt", "time_gmt"])
        .drop_null()
        .to_pylist()
    )
    sort_keys = [
        (row["county_code"], row["site_num"], row["date_gmt"], f"{row['time_gmt']:%T}")
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_large_state_partition_is_split_into_multiple_files(
    spark, tmp_path, settings, sample_dir
):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.files.maxPartitionBytes": "32k",
        }
    )

    partitioned = typed_feeds.write_by_year_and_state(
        Dataset(spark, sample_dir), str(tmp_path)
    )

    files = list_data_files(partitioned.path(GAS_READINGS))
    assert len(files) > len({file.parent for file in files})


def test_export_row_numbers_are_consecutive_in_filename_order(
    spark, tmp_path, settings, odd_dir
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    table = export.export_in_time_order(
        Dataset(spark, odd_dir).readings(), str(tmp_path)
    )

    files = sorted(list_data_files(table.path))
    row_numbers = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, table.read().count() + 1))
