"""Test the report queries on small synthetic datasets against hand-calculated expected values."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from plumehouse import schemas
from plumehouse.queries import QUERIES
from tests.builders import make_hourly_readings, make_reading
from tests.support import collect_sorted_rows

NITROGEN_DIOXIDE_OVERRIDES = {"parameter_code": schemas.NITROGEN_DIOXIDE}


@pytest.fixture
def report(spark, dataset):
    return lambda query_name, *feeds: QUERIES[query_name](spark, dataset(*feeds).folder)


def weather(parameter_code, unit, values, **overrides):
    return make_hourly_readings(
        values, parameter_code=parameter_code, units_of_measure=unit, **overrides
    )


def test_completeness_includes_empty_quarters_and_requires_18_hours_per_day(report):
    gas_readings = [
        *make_hourly_readings([1] * 24 * 69, "2020-01-01"),
        *make_hourly_readings([1] * 18, "2020-07-01"),
        *make_hourly_readings([1] * 17, "2020-07-02") * 2,
    ]

    quarters = collect_sorted_rows(
        report("quarterly_completeness", gas_readings).drop(*schemas.MONITOR_KEY)
    )

    assert quarters == [
        (date(2020, 1, 1), 24 * 69, 69, 69 / 91, True),
        (date(2020, 4, 1), 0, 0, 0, False),
        (date(2020, 7, 1), 35, 1, 1 / 92, False),
    ]


def test_method_history_spans_missing_days_and_uses_most_frequent_daily_method(report):
    method_codes_by_day = {1: "AAB", 5: "A", 6: "BBA", 7: "CB", 9: "A"}
    gas_readings = [
        make_reading(f"2020-06-0{day}", method_code=code)
        for day in method_codes_by_day
        for code in method_codes_by_day[day]
    ]

    periods = collect_sorted_rows(
        report("method_history", gas_readings).drop(*schemas.INSTRUMENT_KEY)
    )

    assert [
        (period_number, code, start_date.day, end_date.day, day_count)
        for period_number, code, start_date, end_date, day_count in periods
    ] == [
        (1, "A", 1, 5, 2),
        (2, "B", 6, 7, 2),
        (3, "A", 9, 9, 1),
    ]


def test_values_below_detection_limit_are_substituted_with_half_the_limit(report):
    gas_readings = [
        *make_hourly_readings([-1, 0.25, 2, 6.75], mdl="2"),
        make_reading(value=0.5, mdl="n/a"),
        make_reading(value=None),
    ]

    metric_columns = (
        "readings",
        "with_limit",
        "below_limit",
        "mean_value",
        "substituted_mean",
    )
    assert collect_sorted_rows(
        report("detection_limit_summary", gas_readings), *metric_columns
    ) == [(5, 4, 2, 8.5 / 5, 11.25 / 5)]


def test_exceedance_day_is_excluded_only_if_all_exceeding_readings_are_flagged(report):
    readings_by_day = {
        1: [(60, None)],
        2: [(300, "SU")],
        3: [(300, "MT"), (90, None)],
        4: [(240, "EV")],
        5: [(61, None)] * 2,
    }
    gas_readings = [
        make_reading(f"2020-06-0{day}", value, qualifier=flag)
        for day in readings_by_day
        for value, flag in readings_by_day[day]
    ]

    exceedance_counts_df = report("exceedance_days_by_flag", gas_readings).drop(
        *schemas.SITE_KEY
    )

    assert collect_sorted_rows(exceedance_counts_df) == [
        (schemas.OZONE, 2020, 4, 3, 2, 1.5)
    ]


def test_mean_wind_direction_wraps_around_north_and_is_null_for_opposing_winds(report):
    wind_readings = [
        *weather(schemas.WIND_SPEED, "m/s", [3, 3, 0, 9]),
        *weather(schemas.WIND_DIRECTION, "degrees", [300, 60, 180]),
        *weather(schemas.WIND_SPEED, "m/s", [2, 2], site_num=2),
        *weather(schemas.WIND_DIRECTION, "degrees", [90, 270], site_num=2),
    ]

    site_1_row, site_2_row = collect_sorted_rows(
        report("daily_wind_summary", [], wind_readings).drop(
            "state_code", "county_code", "date_gmt"
        )
    )

    assert site_1_row == pytest.approx((1, 3, 1, 2, 1, 0, 0.5))
    assert site_2_row == pytest.approx((2, 2, 0, 2, 0, None, 0))


def test_flags_inconsistent_temperature_dew_point_and_humidity(report):
    weather_readings = [
        *weather(schemas.TEMPERATURE, "degF", [68, 68, 68, 68]),
        *weather(schemas.DEW_POINT, "degC", [20, 20, 21, 20]),
        *weather(schemas.HUMIDITY, "percent", [95, 60, None, 104]),
    ]

    flags = collect_sorted_rows(
        report("weather_consistency_flags", [], weather_readings),
        "hour_start",
        "rule",
        "implied_humidity",
    )

    assert [
        (hour_start.hour, rule, round(implied_humidity))
        for hour_start, rule, implied_humidity in flags
    ] == [
        (1, "humidity_contradicts_dew_point", 100),
        (2, "dew_point_above_temperature", 106),
        (3, "humidity_out_of_range", 100),
    ]


def test_cube_sums_reading_counts_and_counts_distinct_sites_and_days(report):
    gas_readings = [
        make_reading(),
        make_reading(value=None, qualifier="NV", **NITROGEN_DIOXIDE_OVERRIDES),
        make_reading("2020-06-02", site_num=None),
    ]

    cube_rows = collect_sorted_rows(report("dashboard_summary_cube", gas_readings))

    expected_by_parameter = [
        (schemas.NITROGEN_DIOXIDE, 1, 0, 1, 1, 1),
        (schemas.OZONE, 2, 2, 0, 1, 2),
        (None, 3, 2, 1, 1, 2),
    ]
    assert cube_rows == [
        (year, state, *row)
        for year in (2020, None)
        for state in (1, None)
        for row in expected_by_parameter
    ]


def test_spike_score_uses_median_and_median_absolute_deviation(report):
    gas_readings = make_hourly_readings(
        [9] * 10 + [10] * 3 + [11] * 8 + [15, 20, 2, 11]
    )

    spikes = collect_sorted_rows(
        report("spike_flags", gas_readings).drop(*schemas.MONITOR_KEY)
    )

    assert spikes == [
        (datetime(2020, 6, 1, 22), 20, 10, 1, pytest.approx(6.745)),
        (datetime(2020, 6, 1, 23), 2, 10, 1, pytest.approx(-5.396)),
    ]


def test_county_index_uses_highest_scoring_pollutant(report):
    gas_readings = [
        *make_hourly_readings([25, 500]),
        make_reading(value=65.0, site_num=2, **NITROGEN_DIOXIDE_OVERRIDES),
        make_reading("2020-06-02", 125.0),
    ]

    assert collect_sorted_rows(
        report("county_daily_index", gas_readings).drop("state_code", "county_code")
    ) == [
        (date(2020, 6, 1), 30 + 70 / 2, schemas.NITROGEN_DIOXIDE, "overlapping", 2),
        (date(2020, 6, 2), 40 + 60 / 2, schemas.OZONE, "poor", 1),
    ]


def test_ozone_grid_uses_inverse_distance_squared_weighting(report):
    gas_readings = [
        *make_hourly_readings([10, 30], latitude=40.125),
        make_reading(value=60.0, site_num=2, latitude=40.375),
    ]

    meridian_df = report("ozone_grid_map", gas_readings).filter("lon_index = -400")

    expected = [
        (159, 1, 20),
        (160, 2, (9 * 20 + 60) / 10),
        (161, 2, 40),
        (162, 2, (20 + 9 * 60) / 10),
        (163, 1, 60),
    ]
    assert collect_sorted_rows(meridian_df, "lat_index", "sites", "ozone_ppb") == [
        pytest.approx(point) for point in expected
    ]


@pytest.mark.parametrize("wild", [1e9, -3e38])
def test_peer_mean_retains_precision_with_extreme_outlier(report, wild):
    values = [float(np.float32(value)) for value in (wild, 0.031, 0.033)]
    gas_readings = [
        make_reading(value=value, poc=str(poc)) for poc, value in enumerate(values)
    ]

    peer_means = [
        mean
        for _, mean in collect_sorted_rows(
            report("collocated_agreement", gas_readings), "poc", "peer_mean"
        )
    ]

    expected = [math.fsum(values[:i] + values[i + 1 :]) / 2 for i in range(3)]
    assert peer_means == pytest.approx(expected, rel=1e-12)
