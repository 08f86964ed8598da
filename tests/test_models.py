"""Tests for model accuracy on held-out years and for recovery of effects injected into synthetic data."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from plumehouse import schemas
from plumehouse.definitions import sql_definition
from plumehouse.plans.models import ozone_forecast, queries, suspect_values
from plumehouse.plans.trends.queries import (
    network_adjusted_trend,
    weather_normalised_trend,
)
from plumehouse.schemas import MONITOR_KEY, SITE_KEY
from plumehouse.sources.dataset import Dataset
from tests.builders import make_hourly_readings, make_reading
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

INVALID_ROWS = [
    make_reading(value=math.nan),
    make_reading(value=math.inf),
    make_reading(value=None),
    make_reading(value=900.0, units_of_measure="PPM"),
    make_reading(value=900.0, site_num=None),
]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_each_site_is_assigned_to_nearest_cluster_centroid(spark, data_dir):
    hourly_means = run_sql(
        data_dir,
        rf"""SELECT state_code, county_code, site_num, time_local[:2] AS hour, avg(ppb) AS level
             FROM ({sql_definition("ozone_readings")})
             WHERE regexp_full_match(time_local, '([01]\d|2[0-3]):[0-5]\d') GROUP BY ALL""",
    )
    diurnal_cycles = (
        hourly_means.to_pandas()
        .pivot(index=list(SITE_KEY), columns="hour", values="level")
        .dropna()
        .sort_index()
    )
    profiles = diurnal_cycles.sub(diurnal_cycles.mean(axis=1), axis=0).to_numpy()

    assignments = (
        queries.site_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index(list(SITE_KEY))
        .sort_index()
    )

    assert list(assignments.index) == list(diurnal_cycles.index)
    assert set(assignments.cluster_id) == {0, 1, 2, 3}
    centroids = [
        profiles[assignments.cluster_id == cluster].mean(axis=0) for cluster in range(4)
    ]
    min_distances = np.min(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids], axis=0
    )
    assert assignments.distance.to_numpy() == pytest.approx(min_distances, abs=1e-6)
    assert assignments.profile_norm.to_numpy() == pytest.approx(
        np.linalg.norm(profiles, axis=1)
    )


def test_each_day_with_previous_day_data_gets_finite_forecast(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""WITH hours AS (
                SELECT state_code, county_code, site_num, date_gmt, hour_start, avg(ppb) AS ppb
                FROM ({sql_definition("ozone_readings")}) WHERE hour_start IS NOT NULL GROUP BY ALL
            ), days AS (
                SELECT state_code, county_code, site_num, date_gmt, avg(ppb) AS ppb
                FROM hours GROUP BY ALL HAVING count(*) >= 12
            )
            SELECT state_code, county_code, site_num, date_gmt, eves.ppb AS previous_ppb, days.ppb AS actual_ppb
            FROM days JOIN (SELECT * REPLACE (date_gmt + 1 AS date_gmt) FROM days) AS eves
                USING (state_code, county_code, site_num, date_gmt)
            WHERE year(date_gmt) >= 2023""",
    )

    forecasts = queries.next_day_ozone_forecast(spark, data_dir).toArrow()

    assert_same_rows(forecasts.drop_columns("forecast_ppb"), expected)
    assert (
        len(forecasts) > 0 and np.isfinite(forecasts["forecast_ppb"].to_numpy()).all()
    )


def test_forecast_beats_persistence_baseline_without_data_leakage(spark, sample_dir):
    gases_df = Dataset(spark, sample_dir).gases()
    start = date(2023, 1, 1)
    cutoff = date(2023, 7, 1)
    value = col("sample_measurement")
    perturbed_df = gases_df.withColumn(
        "sample_measurement", when(col("date_gmt") >= cutoff, -value).otherwise(value)
    )

    forecasts_df, perturbed_forecasts_df = (
        ozone_forecast.forecast_next_day(df, start) for df in (gases_df, perturbed_df)
    )

    days = forecasts_df.toPandas()
    assert ((days.forecast_ppb - days.actual_ppb) ** 2).mean() < (
        (days.previous_ppb - days.actual_ppb) ** 2
    ).mean()
    assert_same_rows(
        *(
            df.where(col("date_gmt") <= cutoff).drop("actual_ppb")
            for df in (forecasts_df, perturbed_forecasts_df)
        )
    )


@pytest.mark.parametrize("examples", [1, 44])
def test_forecast_model_fits_on_small_training_set(dataset, examples):
    start = datetime(2023, 1, 1) - timedelta(days=examples + 1)
    daily_readings = [
        make_hourly_readings(
            [30 + 10 * (day % 2)] * 12, str(start + timedelta(days=day))
        )
        for day in range(examples + 11)
    ]

    forecasts = ozone_forecast.forecast_next_day(
        dataset(sum(daily_readings, [])).gases(), date(2023, 1, 1)
    ).toPandas()

    assert (forecasts.forecast_ppb - forecasts.previous_ppb).abs().min() > 5
    assert (
        examples == 1 or (forecasts.forecast_ppb - forecasts.actual_ppb).abs().max() < 3
    )


def test_classifier_labels_and_scores_each_held_out_monitor_hour(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""SELECT {", ".join(MONITOR_KEY)}, hour_start, max(finite_value) AS hourly_value,
                   bool_or(qualifier IS NOT DISTINCT FROM 'SU') AS is_suspect
            FROM ({sql_definition("all_readings")})
            WHERE feed = 'gases' AND has_site AND year(hour_start) >= 2023
              AND COLUMNS(['parameter_code', 'poc', 'units_of_measure', 'finite_value']) IS NOT NULL
            GROUP BY ALL""",
    )

    scored = queries.suspect_reading_classifier(spark, data_dir).toArrow()

    assert_same_rows(scored.drop_columns("score"), expected)
    assert len(scored) > 0 and all(
        0 <= score <= 1 for score in scored["score"].to_pylist()
    )


def test_classifier_meets_auc_threshold_without_label_leakage(spark, sample_dir):
    gases_df = Dataset(spark, sample_dir).gases()
    masked_df = gases_df.withColumn(
        "qualifier", when(col("extracted_year") < 2023, col("qualifier"))
    )

    scored, scored_without_labels = (
        suspect_values.score_values(df, 2023).toArrow() for df in (gases_df, masked_df)
    )

    assert_same_rows(scored, scored_without_labels, ignore=["is_suspect"])
    predictions = scored.to_pandas()
    n_pos = predictions.is_suspect.sum()
    n_neg = (~predictions.is_suspect).sum()
    roc_auc = (
        predictions.score.rank()[predictions.is_suspect].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.8


def test_detects_monitor_level_shift_and_ignores_regional_shift(spark, dataset):
    rng = np.random.default_rng(9)
    start = datetime(2020, 3, 1)
    rows = list(INVALID_ROWS)
    for day in range(130):
        regional_level = 40 * math.exp(rng.normal(0, 0.05)) * (1.6 if day >= 100 else 1)
        for site in range(1, 7):
            method_changed = site == 2 and day >= 45
            level = (
                regional_level
                * math.exp(rng.normal(0, 0.03))
                * (1.5 if method_changed else 1)
            )
            overrides = {
                "site_num": site,
                "latitude": 40 + site / 50,
                "method_code": "087" if method_changed else "011",
            }
            if site == 3 and day >= 70:
                level, overrides["units_of_measure"] = level / 1000, "ppm"
            rows += make_hourly_readings(
                [level] * 12, (start + timedelta(days=day)).isoformat(), **overrides
            )

    (shift,) = queries.monitor_level_shifts(spark, dataset(rows).folder).collect()

    assert (shift.site_num, shift.shift_date, shift.method_changed) == (
        2,
        date(2020, 4, 15),
        True,
    )
    assert shift.ratio == pytest.approx(1.5, rel=0.05)


def generate_region_readings(seed, shifts_by_site, days=120, **overrides):
    """Generate ozone readings for sites 2 km apart that share a regional weather signal.

    `shifts_by_site` maps each site to the start day and multiplier of its level shift.
    """
    rng = np.random.default_rng(seed)
    start = datetime(2020, 3, 1)
    rows = []
    for day in range(days):
        regional_level = 40 * math.exp(rng.normal(0, 0.1))
        for site, (shift_day, factor) in shifts_by_site.items():
            level = (
                regional_level
                * math.exp(rng.normal(0, 0.05))
                * (factor if day >= shift_day else 1)
            )
            site_columns = {
                "site_num": site,
                "latitude": 40 + site % 100 / 50,
                **overrides,
            }
            rows += make_hourly_readings(
                [level] * 12, str(start + timedelta(days=day)), **site_columns
            )
    return rows


def test_regional_shift_near_other_gas_sites_is_ignored_and_isolated_shift_is_unconfirmed(
    spark, dataset
):
    regional_shift_rows = generate_region_readings(
        1, dict.fromkeys(range(1, 7), (75, 2.0))
    )
    stable_rows = generate_region_readings(
        2, dict.fromkeys(range(1, 13), (0, 1)), longitude=-90.0, county_code=2
    )
    isolated_rows = generate_region_readings(
        3, {1: (45, 0.4)}, longitude=-80.0, county_code=3
    )
    colocated_sites = dict.fromkeys(
        (100 * copy + site for copy in range(1, 7) for site in range(1, 7)), (0, 1)
    )
    so2_rows = generate_region_readings(
        4, colocated_sites, days=3, parameter_code=schemas.SULFUR_DIOXIDE
    )

    shifts_df = queries.monitor_level_shifts(
        spark,
        dataset(regional_shift_rows + stable_rows + isolated_rows + so2_rows).folder,
    )

    assert collect_sorted_rows(
        shifts_df, "county_code", "neighbour_days_before", "confirmed"
    ) == [(3, 0, False)]


def test_detects_random_level_shifts_without_false_positives(spark, dataset):
    rng = np.random.default_rng(77)
    injected_shifts = {
        site: (int(rng.integers(25, 95)), rng.choice([0.5, 0.65, 1.5, 2]))
        for site in range(2, 31, 4)
    }
    rows = generate_region_readings(
        78, dict.fromkeys(range(1, 31), (0, 1)) | injected_shifts
    )

    shifts = queries.monitor_level_shifts(spark, dataset(rows).folder).collect()

    detected_days = sorted(
        (shift.site_num, (shift.shift_date - date(2020, 3, 1)).days) for shift in shifts
    )
    assert detected_days == [
        (site, pytest.approx(day, abs=2)) for site, (day, _) in injected_shifts.items()
    ]
    assert all(shift.confirmed and shift.neighbour_days_after >= 20 for shift in shifts)


def test_weather_matching_skips_single_reading_site_and_falls_back_when_site_closes(
    spark, dataset
):
    rng, gases = np.random.default_rng(11), []
    weather = [
        make_reading(
            site_num=9,
            latitude=40.001,
            parameter_code=schemas.HUMIDITY,
            units_of_measure="percent",
        )
    ]
    units = {
        schemas.TEMPERATURE: "degC",
        schemas.WIND_SPEED: "m/s",
        schemas.HUMIDITY: "percent",
    }
    for year, weather_site, hours in (
        (2019, 5, 240),
        (2020, 6, 240),
        (2021, 6, 5),
        (2022, 6, 0),
    ):
        conditions = rng.normal((year - 2000, 4, 50), (4, 1, 9), (240, 3)).T
        start = f"{year}-06-01"
        gases += make_hourly_readings(10 + 2 * conditions[0], start)
        for values, (code, unit) in zip(conditions, units.items()):
            site_columns = {
                "site_num": weather_site,
                "latitude": 40 + weather_site / 50,
            }
            weather += make_hourly_readings(
                values[:hours],
                start,
                parameter_code=code,
                units_of_measure=unit,
                **site_columns,
            )

    trend_df = weather_normalised_trend(spark, dataset(gases, weather).folder)

    assert collect_sorted_rows(
        trend_df,
        "extracted_year",
        "weather_site_num",
        "weather_hours",
        "missing_because",
    ) == [
        (2019, 5, 240, None),
        (2020, 6, 240, None),
        (2021, 6, 5, "too_few_hours_in_year"),
        (2022, None, 0, "no_mast_in_reach"),
    ]
    (first_mean,), (second_mean,), *_ = collect_sorted_rows(trend_df, "normalised_mean")
    assert first_mean == pytest.approx(second_mean)


def test_weather_normalisation_recovers_emissions_decline_masked_by_hot_year(
    spark, dataset
):
    rng = np.random.default_rng(10)
    gases = list(INVALID_ROWS)
    weather = []
    for year, emissions, mean_temperature in ((2020, 30, 15), (2021, 26, 25)):
        start = f"{year}-06-01 00:00"
        temperature, wind, humidity = rng.normal(
            (mean_temperature, 4, 50), (4, 1, 9), (240, 3)
        ).T
        weather += make_hourly_readings(
            temperature,
            start,
            parameter_code=schemas.TEMPERATURE,
            units_of_measure="degC",
        )
        weather += make_hourly_readings(
            wind, start, parameter_code=schemas.WIND_SPEED, units_of_measure="m/s"
        )
        weather += make_hourly_readings(
            humidity, start, parameter_code=schemas.HUMIDITY, units_of_measure="percent"
        )
        for site, latitude in {1: 40.0, 2: 40.1, 3: 50.0}.items():
            levels = emissions + 1.2 * temperature - 2 * wind + rng.normal(0, 1, 240)
            gases += make_hourly_readings(
                levels, start, site_num=site, latitude=latitude
            )

    levels = weather_normalised_trend(spark, dataset(gases, weather).folder).toPandas()

    by_year = (
        levels.drop(columns="missing_because")
        .set_index(["extracted_year", "site_num"])
        .sort_index()
    )
    colocated_delta, nearby_delta, unmatched_delta = (
        by_year.loc[2021] - by_year.loc[2020]
    ).itertuples()
    assert (
        min(
            colocated_delta.observed_mean,
            nearby_delta.observed_mean,
            unmatched_delta.observed_mean,
        )
        > 6
    )
    assert (
        colocated_delta.normalised_mean,
        nearby_delta.normalised_mean,
    ) == pytest.approx((-4, -4), abs=0.6)
    assert math.isnan(unmatched_delta.normalised_mean)


def test_year_effects_match_full_least_squares_fit(spark, sample_dir):
    annual_means = run_sql(sample_dir, sql_definition("annual_site_means")).to_pandas()

    trend = (
        network_adjusted_trend(spark, sample_dir)
        .toPandas()
        .sort_values("extracted_year")
    )

    for parameter_code, gas_means in annual_means.groupby("parameter_code"):
        years = gas_means.groupby("extracted_year")
        sites = gas_means.groupby(list(SITE_KEY))
        design_matrix = np.c_[
            np.eye(years.ngroups)[years.ngroup()][:, 1:],
            np.eye(sites.ngroups)[sites.ngroup()],
        ]
        expected_effects = np.linalg.lstsq(
            design_matrix, gas_means.mean_value, rcond=None
        )[0][: years.ngroups - 1]
        actual = trend[trend.parameter_code == parameter_code]
        assert list(actual.year_effect) == pytest.approx(
            [0, *expected_effects], abs=1e-6
        )
        assert list(actual.raw_mean) == pytest.approx(list(years.mean_value.mean()))
        assert list(actual.sites) == list(years.size())


def test_new_polluted_site_does_not_bias_trend_and_disconnected_years_have_null_effect(
    spark, dataset
):
    levels_by_site = {
        1: {2018: 10, 2019: 9},
        2: {2019: 80, 2020: 77},
        3: {2022: 5, 2023: 6},
    }
    rows = [
        make_reading(f"{year}-05-01", level, site_num=site)
        for site in levels_by_site
        for year, level in levels_by_site[site].items()
    ]

    trend_df = network_adjusted_trend(spark, dataset(rows + INVALID_ROWS).folder)

    effects = dict(collect_sorted_rows(trend_df, "extracted_year", "year_effect"))
    assert effects == pytest.approx(
        {2018: 0, 2019: -1, 2020: -4, 2022: None, 2023: None}
    )
