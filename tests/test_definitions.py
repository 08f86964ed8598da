"""Tests that queries return the same results as their SQL definitions."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from plumehouse.definitions import has_sql_definition, sql_definition
from plumehouse.queries import QUERIES
from tests.support import assert_same_rows, run_sql

DEFINED_QUERIES = [name for name in QUERIES if has_sql_definition(name)]
GENERATED_COLUMNS = {"star_rebuild_generated_keys": ["fact_surr_key"]}


def compare_with_definition(
    spark, name: str, data_dir: str, has_readings: bool
) -> None:
    expected = run_sql(data_dir, sql_definition(name))
    assert_same_rows(
        QUERIES[name](spark, data_dir), expected, ignore=GENERATED_COLUMNS.get(name, ())
    )
    assert (
        expected.num_rows > 0 or not has_readings
    ), "the tables give this query nothing to get wrong"


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, odd_dir, empty_dir
) -> Iterator[dict[str, list[Future]]]:
    """Submit comparisons for all selected queries up front to run in parallel, since one leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(os.cpu_count())
    submit_comparison = partial(pool.submit, compare_with_definition, spark)
    has_readings_by_dir = {sample_dir: True, odd_dir: True, empty_dir: False}
    yield {
        name: [submit_comparison(name, *args) for args in has_readings_by_dir.items()]
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in DEFINED_QUERIES]
)
def test_query_without_sql_definition_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
