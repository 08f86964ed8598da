"""Tests that large jobs minimise sorts and shuffles. A low rows-per-task setting simulates large tables."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from plumehouse.definitions import sql_definition
from plumehouse.functions.keys import pack_key, unpack_key
from plumehouse.operators.dealing import ROWS_PER_TASK_SETTING, plan_write_batches
from plumehouse.operators.joins import BROADCAST_LIMIT_SETTING
from plumehouse.plans.network.neighbours import find_nearest_sites_per_day
from plumehouse.plans.readings import aggregate_monitor_hours
from plumehouse.plans.revisions import monthly_summary
from plumehouse.plans.trends import weather_normalised
from plumehouse.plans.warehouse import facts
from plumehouse.queries import QUERIES
from plumehouse.schemas import (
    COORDINATE_COLUMNS,
    HUMIDITY,
    SITE_KEY,
    TEMPERATURE,
    WIND_DIRECTION,
    WIND_SPEED,
)
from plumehouse.sources.tables import Table
from tests.builders import (
    make_hourly_readings,
    make_reading,
    make_revision,
    write_dataset,
)
from tests.support import (
    assert_same_rows,
    haversine_km,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write gas readings (two years spanning several tasks each, two sharing one task), weather and revisions."""
    gases = [
        *make_hourly_readings([1] * 8 + [None, 2, 3, 4], "2020-07-01"),
        *make_hourly_readings(
            range(12),
            "2021-07-01",
            site_num=2,
            state_code=2,
            state_name="",
            uncertainty="0.1",
        ),
        *(
            make_reading("2020-07-01", 5.0, **{column: None})
            for column in ("time_gmt", "units_of_measure", "method_name")
        ),
        make_reading("2018-01-01"),
        make_reading("2019-01-01"),
    ]
    units = {
        WIND_DIRECTION: "degrees",
        WIND_SPEED: "m/s",
        TEMPERATURE: "degC",
        HUMIDITY: "percent",
    }
    weather = [
        row
        for code, unit in units.items()
        for row in make_hourly_readings(
            [10, 50, 90],
            "2020-07-01",
            parameter_code=code,
            parameter_name=unit,
            units_of_measure=unit,
        )
    ]
    revisions = [
        make_revision(1, "2020-07-01", 9.0),
        make_revision(2, "2021-07-02"),
        make_revision(3, "2020-07-01 01:00", None),
    ]
    distinct_readings = make_hourly_readings(
        range(250), "2020-07-01", parameter_code=1, parameter_name="Other"
    )
    return write_dataset(
        tmp_path_factory.mktemp("large"),
        gases * 40,
        weather + distinct_readings,
        revisions,
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, spark, settings):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    settings(
        {ROWS_PER_TASK_SETTING: "100", "spark.sql.maxMetadataStringLength": "5000"}
    )


@pytest.fixture
def writes(monkeypatch):
    """Return a function listing the plans of partitioned writes so far by table name, including the writer's implicit sort."""
    captured_writes = []
    original_writer = Table._writer
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda table, df: captured_writes.append((table, df))
        or original_writer(table, df),
    )
    return lambda table_name: [
        get_physical_plan(df.sortWithinPartitions(*table.partition_by))
        for table, df in captured_writes
        if table.path.endswith(f"/{table_name}") and table.partition_by
    ]


@pytest.fixture
def checked(spark, folder):
    """Return a function that runs a query, asserts it matches its SQL definition and returns its physical plan."""

    def run_and_verify(query_name):
        result_df = QUERIES[query_name](spark, folder)
        plan = get_physical_plan(result_df)
        assert_same_rows(result_df, run_sql(folder, sql_definition(query_name)))
        return plan

    return run_and_verify


def steps(operator_name, plans):
    return [len(re.findall(rf"\b{operator_name}\b", plan)) for plan in plans]


def test_only_small_partitions_share_a_write_batch(spark):
    partition_sizes = {2018: 1, 2019: 60, 2020: 500, 2021: 50, 2022: 40}

    assert plan_write_batches(spark, partition_sizes) == [
        [2020],
        [2019],
        [2021, 2022, 2018],
    ]


@pytest.mark.parametrize(
    ("limit", "join"),
    [(10**6, "BroadcastHashJoin .* BuildRight"), (0, "SortMergeJoin")],
)
def test_broadcasts_wind_sectors_within_limit_but_never_gas_readings(
    checked, settings, limit, join
):
    settings({BROADCAST_LIMIT_SETTING: str(limit)})

    assert re.search(join, checked("pollution_rose"))


def test_streaming_load_writes_large_fact_partitions_without_sorting(checked, writes):
    checked("stream_star_load")

    assert steps("Sort", writes("fact")).count(0) >= 6


def test_finds_nearest_sites_per_day_when_closer_sites_have_no_data(spark):
    rng = random.Random(7)
    days = [date(1969, 12, 30) + timedelta(offset) for offset in (0, 1, 2, 65, 66)]
    points = [(40 + rng.gauss(0, 0.3), -100 + rng.gauss(0, 0.3)) for _ in range(40)]
    sites = [
        (1, 1, site_num, *point)
        for site_num, point in enumerate([*points, *points[:1] * 8])
    ]
    reporting_rates = dict(zip(days, (0, 0.1, 0.2, 0.5, 1)))
    candidate_rows = [
        (*site, day)
        for site in sites
        for day in days
        if rng.random() < reporting_rates[day]
    ]
    origin_rows = [
        (*point, day)
        for point in [*points, (10.0, 10.0)]
        for day in rng.sample(days, 3)
    ]

    def find_expected_neighbours(*point, day):
        ranked = sorted(
            (haversine_km(point, row[3:5]), row[2])
            for row in candidate_rows
            if row[5] == day
        )
        return [site_num for distance, site_num in ranked[:2] if distance <= 60]

    origins_df = spark.createDataFrame(origin_rows, [*COORDINATE_COLUMNS, "day"])
    nearest_df = find_nearest_sites_per_day(
        origins_df,
        spark.createDataFrame(candidate_rows, [*SITE_KEY, *COORDINATE_COLUMNS, "day"]),
        60,
        2,
        "day",
    )

    expected = [
        (*point, day, site_nums)
        for *point, day in origin_rows
        if (site_nums := find_expected_neighbours(*point, day=day))
    ]
    assert collect_sorted_rows(
        nearest_df, *COORDINATE_COLUMNS, "day", "nearest.neighbour_site_num"
    ) == sorted(expected)


def test_pack_key_halves_hex_key_length_and_round_trips_any_string(spark):
    keys = ["ab" * 32, "AB" * 32, "xy" * 32, "ab" * 16, "", " é", None]

    packed_df = spark.createDataFrame(zip(keys), "key string").select(
        pack_key("key").alias("key")
    )

    assert len(packed_df.first().key) == 32
    assert [key for (key,) in packed_df.select(unpack_key("key")).collect()] == keys


def test_unsorted_year_partitions_are_compacted_without_data_loss(
    spark, folder, writes
):
    yearly_counts = collect_sorted_rows(
        QUERIES["fact_compaction"](spark, folder),
        "extracted_year",
        "facts",
        "files_after",
    )

    assert yearly_counts == [
        (2018, 40, 1),
        (2019, 40, 1),
        (2020, 782, 1),
        (2021, 480, 1),
    ]
    assert 0 in steps("Sort", writes("fact"))


def test_weather_normalised_trend_does_not_shuffle_regression_moments(
    monkeypatch, spark, folder
):
    plans = []
    original_materialize = weather_normalised.materialize
    monkeypatch.setattr(
        weather_normalised,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )

    yearly_counts = collect_sorted_rows(
        QUERIES["weather_normalised_trend"](spark, folder),
        "extracted_year",
        "hours",
        "weather_hours",
    )

    assert yearly_counts == [(2018, 1, 0), (2019, 1, 0), (2020, 11, 3), (2021, 12, 0)]
    assert re.findall(r"\bExchange hashpartitioning\((\w+)#\w+, \d+\)", plans[-1]) == [
        "share"
    ]
    assert steps("Exchange", plans[-1:]) == [1]


@pytest.mark.parametrize("limit", [0, 10**6])
def test_revisions_are_matched_to_readings_in_one_shuffle(checked, settings, limit):
    settings({BROADCAST_LIMIT_SETTING: str(limit)})

    plan = checked("revision_triage")

    assert plan.count("Exchange hashpartitioning(site_day") == 1
    assert steps("Sort", [plan]) == [1]


def test_summary_refresh_avoids_join_when_revised_days_exceed_broadcast_limit(
    monkeypatch, checked, settings
):
    settings({BROADCAST_LIMIT_SETTING: "0"})
    plans = []
    original_materialize = monthly_summary.materialize
    monkeypatch.setattr(
        monthly_summary,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )

    checked("monthly_summary_refresh")

    assert steps("SortMergeJoin", plans) == [0, 0]
    assert steps("Exchange", plans[:1]) == [2]


def test_distinct_key_count_sizes_partitions_by_fact_count(checked):
    assert re.search(
        r"hashpartitioning\(surr_key#\d+, \d+\), REPARTITION_BY_NUM",
        checked("star_load_resume"),
    )


def test_gap_fill_partition_size_stays_bounded_as_input_grows(checked, dataset):
    checked("short_gap_fill")
    for num_sites in (20, 200):
        gases_df = dataset(
            [
                row
                for site in range(num_sites)
                for row in make_hourly_readings(range(20), site_num=site)
            ]
        ).gases()

        partition_sizes_df = (
            aggregate_monitor_hours(gases_df).groupBy(spark_partition_id()).count()
        )

        assert partition_sizes_df.agg(F.max("count")).first()[0] <= 300
