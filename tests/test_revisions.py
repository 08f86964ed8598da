"""Tests for merging revisions into stored tables."""

import pytest
from plumehouse.operators.joins import union_all
from plumehouse.plans.revisions import triage
from plumehouse.plans.revisions.monthly_summary import MonthlySummary
from plumehouse.sources.dataset import Dataset
from tests.builders import make_hourly_readings, make_reading, make_revision
from tests.support import (
    assert_same_rows,
    list_data_files,
    inject_failure,
    count_parquet_rows,
    collect_sorted_rows,
)


@pytest.fixture
def data(dataset):
    """Return a dataset covering four hours of 2020 and one of 2019, with one revision of each kind."""
    gases = [
        *make_hourly_readings([10, 11, 12, 13]),
        make_reading("2019-01-01 00:00", 9.0),
        make_reading(poc=None),
    ]
    revisions = [
        make_revision(1, "2020-06-01 00:00", 20.0),
        make_revision(2, "2020-06-01 01:00", 21.0, date_of_last_change="2023-01-01"),
        make_revision(3, "2020-06-01 02:00", None),
        make_revision(4, "2020-06-01 03:00", 13.0),
        make_revision(5, "2020-06-01 04:00", 24.0),
        make_revision(6, site_num=None),
    ]
    return dataset(gases, revisions=revisions)


def test_revisions_are_classified_by_change_type(data):
    counts_df = triage.count_by_kind(data.revisions(), data.readings())

    assert collect_sorted_rows(counts_df, "kind", "revisions", "max_change") == [
        ("correction", 1, 10.0),
        ("new_reading", 1, None),
        ("no_key", 1, None),
        ("resend", 1, 0.0),
        ("stale", 1, 10.0),
        ("withdrawal", 1, None),
    ]


@pytest.mark.parametrize(
    "deliveries", [["true"], ["revision_id % 2 = 1", "revision_id % 2 = 0", "true"]]
)
def test_incremental_summary_refresh_matches_full_rebuild(
    spark, tmp_path, odd_dir, deliveries
):
    source = Dataset(spark, odd_dir)
    refreshed, rebuilt = (
        MonthlySummary(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    rebuilt.build(union_all([source.readings(), source.revisions()]))
    processed_df = source.readings()
    refreshed.build(processed_df)

    for batch_df in map(source.revisions().where, deliveries):
        refreshed.refresh(processed_df, batch_df)
        processed_df = union_all([processed_df, batch_df])

    assert_same_rows(refreshed.read(), rebuilt.read())


def test_refresh_recomputes_only_revised_day_and_drops_withdrawn_outlier(
    spark, tmp_path, dataset
):
    gases = [
        *make_hourly_readings([3e38, 0.25]),
        make_reading("2020-06-02", 0.5),
        make_reading("2020-07-01", 0.5),
    ]
    source = dataset(gases, revisions=[make_revision(1, value=None)])
    summary = MonthlySummary(spark, f"{tmp_path}/summary")
    summary.build(source.readings())
    files_before = list_data_files(summary.folder)

    changes_df = summary.refresh(
        inject_failure(source.readings(), 0.5), source.revisions()
    )

    assert collect_sorted_rows(
        changes_df, "readings_before", "readings_after", "mean_after"
    ) == [(3, 2, 0.375)]
    assert count_parquet_rows(list_data_files(summary.folder) - files_before) == 2
