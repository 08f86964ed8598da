"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plumehouse.definitions import sql_definition
from plumehouse.plans.ingest.typed_feeds import write_by_year
from plumehouse.plans.readings import of_years
from plumehouse.plans.sketches import coverage, queries
from plumehouse.plans.sketches.sample import STRATUM_KEYS
from plumehouse.sources.dataset import Dataset
from tests.builders import make_hourly_readings, make_reading
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

READINGS_SQL = f"({sql_definition('all_readings')})"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_by_key(data_dir, sql):
    """Run a query and return a dict of its last column, keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def query_sorted_values(data_dir, group_keys):
    return query_by_key(
        data_dir,
        f"""SELECT {group_keys}, list(finite_value ORDER BY finite_value) FROM {READINGS_SQL}
            WHERE COLUMNS(['state_code', 'date_gmt', 'parameter_code', 'units_of_measure', 'finite_value']) IS NOT NULL
            GROUP BY ALL""",
    )


def ks_distance(left, right):
    """Return the Kolmogorov-Smirnov distance between two samples."""
    ecdfs = (
        np.searchsorted(np.sort(sample), [*left, *right], "right") / len(sample)
        for sample in (left, right)
    )
    return np.abs(np.subtract(*ecdfs)).max()


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = query_sorted_values(
        data_dir, "extracted_year, parameter_code, units_of_measure"
    )

    rows = queries.approx_measurement_quantiles(spark, data_dir).collect()

    assert {row[:3]: row.readings for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        assert list(row[4:]) == sorted(row[4:])
        for percentile in (5, 25, 50, 75, 95, 99):
            lower_rank, upper_rank = (
                np.searchsorted(groups[row[:3]], row[f"p{percentile:02}"], side)
                for side in ("left", "right")
            )
            assert lower_rank < upper_rank
            assert lower_rank <= (percentile / 100 + 0.002) * row.readings + 1
            assert upper_rank >= (percentile / 100 - 0.002) * row.readings - 1


def test_approx_distribution_shift_is_close_to_exact_ks_distance(spark, data_dir):
    groups = query_sorted_values(
        data_dir, "state_code, parameter_code, units_of_measure, extracted_year"
    )
    year_pairs = {
        key: (values, groups.get((*key[:3], key[3] - 1), []))
        for key, values in groups.items()
    }
    year_pairs = {
        key: pair for key, pair in year_pairs.items() if min(map(len, pair)) >= 100
    }

    rows = queries.approx_distribution_shift(spark, data_dir).collect()

    assert (
        {row[:4]: row[4:6] for row in rows}
        == {key: tuple(map(len, pair)) for key, pair in year_pairs.items()}
        != {}
    )
    for row in rows:
        assert row.shift_distance == pytest.approx(
            ks_distance(*year_pairs[row[:4]]), abs=0.02
        )


def test_approx_coverage_is_close_to_exact_distinct_count(spark, data_dir):
    exact_counts = query_by_key(
        data_dir,
        f"""SELECT state_code, parameter_code, count(*), count(DISTINCT (state_code, county_code, site_num, hour_start))
            FROM {READINGS_SQL}
            WHERE has_site AND COLUMNS(['parameter_code', 'hour_start', 'finite_value']) IS NOT NULL
            GROUP BY CUBE (state_code, parameter_code)""",
    )

    estimates = {
        row[:3]: row.site_hours
        for row in queries.approx_site_hour_coverage(spark, data_dir).collect()
    }

    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_coverage_is_unchanged_by_extra_instruments_and_incremental_writes(
    spark, tmp_path, sample_dir
):
    readings_df = of_years(Dataset(spark, sample_dir).readings(), [2020, 2021])
    full_table, incremental_table = (
        coverage.get_sketch_table(spark, f"{tmp_path}/{name}")
        for name in ("at-once", "by-year")
    )

    coverage.write_sketches(full_table, readings_df)
    for year in (2021, 2020):
        coverage.write_sketches(
            incremental_table,
            of_years(
                readings_df.union(readings_df.withColumn("poc", lit("x"))), [year]
            ),
        )

    assert_same_rows(
        *(
            coverage.estimate_coverage(table).drop("readings")
            for table in (incremental_table, full_table)
        )
    )


def test_sample_covers_every_stratum_and_weights_sum_to_stratum_size(spark, data_dir):
    sample_df = queries.stratified_dashboard_sample(spark, data_dir)
    columns = sample_df.columns[:-1]
    population = run_sql(
        data_dir,
        f"""SELECT {", ".join(columns)} FROM {READINGS_SQL}
            WHERE COLUMNS(['state_code', 'parameter_code', 'combined_datetime']) IS NOT NULL""",
    )

    sample = sample_df.toArrow()

    assert Counter(map(repr, sample.select(columns).to_pylist())) <= Counter(
        map(repr, population.to_pylist())
    )
    sampled_strata = sample.to_pandas().groupby(list(STRATUM_KEYS))
    for key, stratum in population.to_pandas().groupby(list(STRATUM_KEYS)):
        sampled_rows = sampled_strata.get_group(key)
        assert len(sampled_rows) == min(len(stratum), 100)
        assert sampled_rows.sample_weight.sum() == pytest.approx(len(stratum))
        for column in ("combined_datetime", "sample_measurement"):
            assert (
                ks_distance(sampled_rows[column].to_numpy(), stratum[column].to_numpy())
                <= 0.3
            )


def test_duplicates_are_sampled_independently_and_seed_determines_sample(
    spark, dataset
):
    input_dir = dataset(
        [make_reading(value=-1.0)] * 500 + make_hourly_readings(range(500))
    ).folder

    sample, same_seed_sample, other_seed_sample = (
        collect_sorted_rows(queries.stratified_dashboard_sample(spark, input_dir, seed))
        for seed in (1, 1, 2)
    )

    assert sample == same_seed_sample != other_seed_sample
    assert 30 <= sum(value == -1 for *_, value, _ in sample) <= 70


def test_sample_is_independent_of_row_order_and_file_layout(spark, tmp_path, dataset):
    rows = [make_reading(value=-1.0)] * 200 + make_hourly_readings(range(500))
    source = dataset(rows)
    input_dirs = (
        source.folder,
        dataset(rows[::-1]).folder,
        write_by_year(source, f"{tmp_path}/again").folder,
    )

    baseline, *other_samples = (
        collect_sorted_rows(queries.stratified_dashboard_sample(spark, input_dir))
        for input_dir in input_dirs
    )

    assert other_samples == [baseline, baseline]
