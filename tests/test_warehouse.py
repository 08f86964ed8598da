"""Tests for warehouse behaviour across multiple runs: reloads, failures, restatements and refreshes."""

import pytest
from plumehouse.operators.joins import BROADCAST_LIMIT_SETTING
from plumehouse.plans.readings import of_years
from plumehouse.plans.warehouse import history, rebuild, yearly_load
from plumehouse.plans.warehouse.model import LOCATION, UNCERTAINTY, Warehouse
from plumehouse.plans.warehouse.reconciliation import count_mart_outcomes
from plumehouse.sources.dataset import Dataset
from tests.builders import make_hourly_readings, make_reading, write_dataset
from tests.support import (
    assert_same_rows,
    list_data_files,
    inject_failure,
    collect_sorted_rows,
)

ONLY_IN_2021 = 21


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    """Return readings for 2020 to 2022.

    Site 1 has two equally frequent coordinate pairs in 2020 and has moved by 2021, when the ozone
    parameter name also changes spelling. Site 2 starts reporting in 2022.
    """
    rows = [
        make_reading("2020-06-01 00:00", 1.0, latitude=40.0),
        make_reading("2020-06-01 01:00", 2.0, latitude=40.5),
        *make_hourly_readings(
            [ONLY_IN_2021, 3], "2021-06-01 00:00", latitude=41.0, parameter_name="OZONE"
        ),
        *make_hourly_readings(
            [4, 5, 6], "2022-06-01 00:00", site_num=2, county_name="Hill"
        ),
    ]
    return Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("feeds"), rows)
    ).readings()


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, readings):
    """Return the warehouse after one successful backfill. Tests must treat it as read-only."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    yearly_load.backfill(warehouse, readings)
    return warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


def facts_per_year(warehouse):
    return dict(
        warehouse.fact.read().groupBy(warehouse.fact.partition_by[0]).count().collect()
    )


def assert_same_tables(warehouse, expected):
    for name, table in warehouse.tables.items():
        assert_same_rows(table.read(), expected.tables[name].read())


def test_tied_coordinates_fan_out_facts_and_null_member_is_reinserted_each_year(loaded):
    assert facts_per_year(loaded) == {2020: 2 * 2 * 2, 2021: 2, 2022: 3}
    assert collect_sorted_rows(
        loaded.dimension(LOCATION).read(), "site_num", "latitude"
    ) == [(1, 40.0), (1, 40.5), (2, 40.0)]
    assert collect_sorted_rows(loaded.dimension(UNCERTAINTY).read(), "load_year") == [
        (2020,),
        (2021,),
        (2022,),
    ]


def test_single_step_backfill_without_broadcasts_matches_yearly_backfill(
    settings, warehouse, readings, loaded
):
    settings(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )

    yearly_load.backfill(warehouse, readings, years_per_step=None)

    assert_same_tables(warehouse, loaded)


def test_backfill_resumes_after_failed_fact_write(warehouse, readings, loaded):
    with pytest.raises(Exception, match="made-up task failure"):
        yearly_load.backfill(warehouse, inject_failure(readings, ONLY_IN_2021))
    assert 2021 not in warehouse.finished_years() | set(facts_per_year(warehouse))

    resumed_years = yearly_load.backfill(warehouse, readings)
    files_after_resume = list_data_files(warehouse.folder)

    assert resumed_years[0] == 2021
    assert_same_tables(warehouse, loaded)
    assert yearly_load.backfill(warehouse, readings) == []
    assert list_data_files(warehouse.folder) == files_after_resume


def test_reloading_year_duplicates_facts_and_restatement_repairs_only_that_year(
    warehouse, readings
):
    yearly_load.backfill(warehouse, readings, years=[2021, 2022], years_per_step=None)
    files_2022 = list_data_files(f"{warehouse.fact.path}/load_year=2022")

    yearly_load.load_year(warehouse, readings, 2021)
    assert facts_per_year(warehouse) == {2021: 4, 2022: 3}
    yearly_load.restate_year(warehouse, readings, 2021)
    assert facts_per_year(warehouse) == {2021: 2, 2022: 3}
    yearly_load.restate_year(warehouse, of_years(readings, [2022]), 2021)
    assert facts_per_year(warehouse) == {2022: 3}
    assert list_data_files(f"{warehouse.fact.path}/load_year=2022") == files_2022


def test_renamed_parameter_readings_are_reported_as_missing_from_mart(readings):
    outcomes = collect_sorted_rows(
        count_mart_outcomes(readings), "extracted_year", "outcome", "readings"
    )

    assert outcomes == [
        (2020, "shown", 2),
        (2021, "renamed_parameter", 2),
        (2022, "shown", 3),
    ]


def test_rebuild_failure_during_dimension_load_leaves_no_facts_with_stale_keys(
    tmp_path, monkeypatch, readings
):
    def fail(lookup_df):
        raise RuntimeError("made-up crash")

    warehouse = rebuild.rebuild(readings, str(tmp_path))
    monkeypatch.setattr(rebuild, "broadcast_if_small", fail)

    with pytest.raises(RuntimeError, match="made-up crash"):
        rebuild.rebuild(of_years(readings, [2022]), str(tmp_path))

    assert warehouse.fact.read().isEmpty()


def test_location_history_updates_are_incremental_and_idempotent(
    spark, tmp_path, dataset
):
    latitude_by_year = {2018: 40.0, 2019: 40.0, 2021: 41.0, 2022: 40.0}
    readings = dataset(
        [
            make_reading(f"{year}-01-01", latitude=latitude)
            for year, latitude in latitude_by_year.items()
        ]
    ).gases()
    table = history.get_history_table(spark, str(tmp_path))

    for years in ([2018, 2019, 2021], [2022], [2022], list(latitude_by_year)):
        history.update_history(table, of_years(readings, years))

    versions = collect_sorted_rows(
        table.read(), "version_no", "latitude", "valid_from_year", "valid_to_year"
    )
    assert versions == [
        (1, 40.0, 2018, 2021),
        (2, 41.0, 2021, 2022),
        (3, 40.0, 2022, None),
    ]


def test_late_arriving_years_are_merged_into_location_history(spark, tmp_path, dataset):
    on_time_rows = [make_reading(f"{year}-01-01") for year in (2019, 2021)] + [
        make_reading("2022-01-01", latitude=42.0)
    ]
    late_rows = [
        make_reading("2020-01-01", latitude=41.0),
        make_reading("2021-01-01", site_num=2),
    ]
    table = history.get_history_table(spark, str(tmp_path))

    for rows in (on_time_rows, late_rows):
        history.update_history(table, dataset(rows).gases())

    assert collect_sorted_rows(
        table.read(),
        "site_num",
        "version_no",
        "latitude",
        "valid_from_year",
        "valid_to_year",
    ) == [
        (1, 1, 40.0, 2019, 2020),
        (1, 2, 41.0, 2020, 2021),
        (1, 3, 40.0, 2021, 2022),
        (1, 4, 42.0, 2022, None),
        (2, 1, 40.0, 2021, None),
    ]
