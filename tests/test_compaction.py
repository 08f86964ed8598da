"""Tests for compaction of the incrementally loaded warehouse."""

import pytest

from plumehouse.definitions import sql_definition
from plumehouse.plans.warehouse import continuous
from plumehouse.plans.warehouse.model import DATETIME, UNIT
from plumehouse.sources.tables import Table
from plumehouse.streaming.queries import fact_compaction
from tests.builders import make_reading
from tests.support import (
    assert_same_rows,
    list_data_files,
    killed_in_swap,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return continuous.get_continuous_warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def load(dataset, warehouse):
    """Return a function that loads a batch of two identical readings whose value is the batch ID."""

    def load_batch(batch_id, year=2020):
        rows = [make_reading(f"{year}-06-01 {batch_id:02}:00", float(batch_id))] * 2
        continuous.load_batch(warehouse, dataset(rows).gases(), batch_id)

    return load_batch


def values(warehouse):
    return [
        value
        for (value,) in collect_sorted_rows(
            continuous.read_facts(warehouse), "sample_measurement"
        )
    ]


def test_compaction_preserves_facts_and_reduces_file_count(spark, odd_dir):
    expected = run_sql(
        odd_dir,
        f"""SELECT extracted_year, count(*) AS facts, count(*) FILTER (isfinite(sample_measurement)) AS measured,
                   max(sample_measurement) FILTER (isfinite(sample_measurement)) AS max_value,
                   count(DISTINCT location_surr_key) AS locations, count(DISTINCT date_surr_key) AS instants
            FROM ({sql_definition("strict_versions")}) GROUP BY ALL""",
    )

    yearly_stats = fact_compaction(spark, odd_dir).toArrow()

    assert_same_rows(yearly_stats.select(expected.column_names), expected)
    assert set(yearly_stats["files_after"].to_pylist()) == {1}
    assert max(yearly_stats["files_before"].to_pylist()) > 1


def test_compaction_skips_compacted_years_and_batch_replay_is_idempotent(
    warehouse, load
):
    load(0, 2019)
    files_2019 = list_data_files(warehouse.fact.path)
    load(1)
    load(2)
    facts_before = continuous.read_facts(warehouse).toArrow()

    continuous.compact(warehouse)
    compacted_files = list_data_files(warehouse.folder)
    continuous.compact(warehouse)
    load(2)

    assert files_2019 < compacted_files == list_data_files(warehouse.folder)
    assert len(list_data_files(warehouse.fact.path)) == 2
    assert_same_rows(continuous.read_facts(warehouse), facts_before)


@pytest.mark.parametrize("is_spare", [True, False])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    monkeypatch, warehouse, load, is_spare
):
    def recreate_with_failure(table, df):
        original_recreate(table, df)
        if ("/spare/" in table.path) == is_spare:
            killed_in_swap(table, df)

    load(0)
    load(1)
    original_recreate = Table.recreate
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up kill"
    ):
        patch.setattr(Table, "recreate", recreate_with_failure)
        continuous.compact(warehouse)
    assert values(warehouse) == [0, 0, 1, 1]
    assert continuous.read_members(warehouse, DATETIME).count() == 2

    load(1)
    load(2)

    assert values(warehouse) == [0, 0, 1, 1, 2, 2]
    assert warehouse.dimension(DATETIME).read().count() == 3
    assert list_data_files(f"{warehouse.folder}/spare") == set()


def test_auto_compaction_bounds_file_count_across_batches(monkeypatch, warehouse, load):
    monkeypatch.setattr(continuous, "FILES_BEFORE_COMPACTING", 2)

    for batch_id in range(6):
        load(batch_id)
        assert all(
            len(list_data_files(table.path)) <= 2 for table in warehouse.tables.values()
        )

    assert values(warehouse) == sorted([*range(6)] * 2)
    assert len(list_data_files(warehouse.dimension(UNIT).path)) == 1
