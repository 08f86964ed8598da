"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from plumehouse.plans.ingest.typed_feeds import write_by_year
from plumehouse.plans.readings import of_years
from plumehouse.plans.warehouse.facts import (
    LOOKUP_DIMENSIONS,
    build_facts,
    build_key_lookups,
)
from plumehouse.plans.warehouse.members import take_census
from plumehouse.plans.warehouse.observations import (
    get_dated_observations,
    count_coordinate_pairs,
    select_modal_coordinates,
)
from plumehouse.queries import QUERIES
from plumehouse.sources.dataset import Dataset
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plan_texts(settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})


@pytest.fixture
def odd(spark, odd_dir):
    return Dataset(spark, odd_dir)


def test_year_filter_prunes_partitions_or_row_groups(odd, tmp_path):
    by_year = write_by_year(odd, str(tmp_path))

    assert re.search(
        r"PartitionFilters: \[[^]]*extracted_year#\d+ = 2020",
        get_physical_plan(of_years(by_year.gases(), [2020])),
    )
    assert "GreaterThanOrEqual(date_gmt,2020-01-01)" in get_physical_plan(
        of_years(odd.gases(), [2020])
    )


def test_scan_prunes_columns_and_pushes_down_parameter_filter(spark, odd_dir):
    plan = get_physical_plan(QUERIES["ozone_8h_daily_max"](spark, odd_dir))

    assert plan.count("FileScan") == 1
    assert "EqualTo(parameter_code,51040)" in plan
    assert "method_name" not in plan


def test_facts_are_sorted_before_key_lookups_without_shuffle(odd):
    observations = get_dated_observations(odd.readings())
    with take_census(observations) as census:
        lookups = build_key_lookups(census)

        plan = get_physical_plan(
            build_facts(observations, [2020, 2021], lookups).sortWithinPartitions(
                "load_year"
            )
        )

    operators = re.findall(r"\b(BroadcastHashJoin|Sort|Exchange)\b", plan)
    assert operators == ["BroadcastHashJoin"] * len(LOOKUP_DIMENSIONS) + ["Sort"]


def test_modal_coordinates_use_partial_window_group_limit(odd):
    plan = get_physical_plan(
        select_modal_coordinates(
            count_coordinate_pairs(get_dated_observations(odd.readings()))
        )
    )

    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_parameter_comparison",
        "collocated_agreement",
        "gas_with_latest_temperature",
        "nearest_weather_site",
        "ozone_neighbour_check",
        "ozone_grid_map",
        "stratified_dashboard_sample",
    ],
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(spark, odd_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition",
        get_physical_plan(QUERIES[name](spark, odd_dir)),
    )
