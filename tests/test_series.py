"""Tests that runs, gaps and moving windows match a plain Python reference, regardless of block size."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plumehouse.operators.numbering import with_running_totals
from plumehouse.operators.series import (
    find_consecutive_runs,
    aggregate_forward_window,
    find_gaps,
)
from tests.support import collect_sorted_rows

_RNG = random.Random(3)
SERIES = {
    "broken": {
        position: _RNG.choice((0, 0, 0, 1))
        for position in range(-60, 90)
        if _RNG.random() < 0.8
    },
    "lone": {5: 1},
    "sparse": {position: 2 for position in sorted(_RNG.sample(range(200), 25))},
    "unbroken": dict.fromkeys(range(-3, 50), 7),
}

BLOCK_SIZES = pytest.mark.parametrize("block_size", [1, 4, 1000])


def make_blocked_series_df(spark, block_size):
    rows = [
        (key, position, value, position // block_size)
        for key in SERIES
        for position, value in SERIES[key].items()
    ]
    return spark.createDataFrame(
        rows, "key string, place bigint, value int, part bigint"
    )


@BLOCK_SIZES
def test_finds_consecutive_runs_of_equal_values(spark, block_size):
    expected = []
    for key, values in SERIES.items():
        offsets = {position: position - index for index, position in enumerate(values)}
        for (_, value), run in groupby(
            values, lambda position: (offsets[position], values[position])
        ):
            positions = list(run)
            if len(positions) >= 3:
                expected.append(
                    (key, value, positions[0], positions[-1], len(positions))
                )

    runs_df = find_consecutive_runs(
        make_blocked_series_df(spark, block_size),
        ["key"],
        "place",
        "part",
        constant=["value"],
        min_length=3,
    )

    assert collect_sorted_rows(runs_df) == sorted(expected)


@BLOCK_SIZES
def test_finds_gaps_with_boundary_values(spark, block_size):
    expected = [
        (key, before, after - before - 1, values[before], values[after])
        for key, values in SERIES.items()
        for before, after in pairwise(values)
        if 1 <= after - before - 1 <= 9
    ]

    gaps_df = find_gaps(
        make_blocked_series_df(spark, block_size),
        ["key"],
        "place",
        "part",
        carry=["value"],
        max_length=9,
    )

    assert collect_sorted_rows(
        gaps_df, "key", "before.place", "length", "before.value", "after.value"
    ) == sorted(expected)


@pytest.mark.parametrize("block_size", [5, 1000])
def test_aggregates_forward_windows(spark, block_size):
    expected = [
        (key, position, sum(values.get(position + offset, 0) for offset in range(5)))
        for key, values in SERIES.items()
        for position in values
    ]

    windows_df = aggregate_forward_window(
        make_blocked_series_df(spark, 1),
        ["key"],
        "place",
        5,
        block_size,
        total=F.sum("value"),
    )

    assert collect_sorted_rows(windows_df, "key", "place", "total") == sorted(expected)


def test_running_totals_continue_across_range_partitions_of_large_group(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    group_sizes = {"hot": 300, "small": 3, None: 90}
    rows = [
        (group, position)
        for group, size in group_sizes.items()
        for position in range(size)
    ]
    unordered_df = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), "name string, place int"
    )

    totals_df = with_running_totals(
        unordered_df, {"total": col("place")}, ["place"], per=["name"]
    )

    assert collect_sorted_rows(totals_df) == [
        (group, position, position * (position + 1) // 2) for group, position in rows
    ]
