"""Tests for mart refresh, serving, publishing and lineage."""

import pytest

from plumehouse.errors import IntegrityError
from plumehouse.plans.warehouse import (
    lineage,
    publishing,
    queries,
    rebuild,
    serving,
    yearly_load,
)
from plumehouse.plans.warehouse.model import Marts, Warehouse
from tests.builders import HEADER, csv_line, make_reading, write_raw_files
from tests.support import collect_sorted_rows

READINGS = [
    make_reading("2020-06-01", 1.0),
    make_reading("2021-01-01", 2.0),
    make_reading("2021-02-01", 3.0),
    make_reading("2021-02-01", 4.0, site_num=2, state_name="", county_name="_x"),
]


@pytest.fixture
def warehouse(spark, tmp_path, dataset):
    loaded_warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    yearly_load.backfill(
        loaded_warehouse, dataset(READINGS).readings(), years_per_step=None
    )
    return loaded_warehouse


@pytest.fixture
def gold(spark, tmp_path):
    return Marts(spark, f"{tmp_path}/marts")


def corrupt_files(files):
    """Corrupt the given files so that any job that reads one fails."""
    assert files
    for file in files:
        file.write_text("not Parquet")


def test_rerunning_reset_and_reload_creates_no_new_schemas(spark, empty_dir):
    queries.warehouse_reset_and_reload(spark, empty_dir)
    schemas = spark.catalog.listDatabases()

    queries.warehouse_reset_and_reload(spark, empty_dir)

    assert spark.catalog.listDatabases() == schemas


def test_lineage_tracks_duplicate_lines_per_file_and_detects_count_mismatch(
    spark, tmp_path
):
    other_location_line = csv_line(make_reading("2020-07-01", latitude=41.0))
    files = {
        "2020/gases/a b.csv": [
            HEADER,
            csv_line(),
            other_location_line,
            other_location_line,
        ],
        "2019/met/b.csv": [HEADER, csv_line(), "made-up junk"],
        "2020/met/c.csv": [HEADER, csv_line(state_code="")],
    }

    lineage_table = lineage.build_with_lineage(
        spark, write_raw_files(tmp_path / "raw", files), str(tmp_path)
    )

    assert collect_sorted_rows(
        lineage_table.read(),
        "file_path",
        "extracted_month",
        "source_lines",
        "mart_rows",
    ) == [
        ("2019/met/b.csv", 6, 1, 8),
        ("2020/gases/a b.csv", 6, 1, 8),
        ("2020/gases/a b.csv", 7, 2, 16),
    ]
    mart = Marts(spark, f"{tmp_path}/marts").metrics
    mart.append(mart.read().limit(1))
    with pytest.raises(IntegrityError, match="in 1 partitions"):
        lineage.reconcile_lineage_links(lineage_table, mart)
