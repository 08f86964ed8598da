"""Tests for join correctness against brute-force results, broadcast limits and skew handling."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, repeat

from plumehouse.operators import joins
from tests.support import get_physical_plan, collect_sorted_rows

# Lower the thresholds so that a few hundred thousand rows with a hot key trigger skew join handling.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize(
    ("limit", "strategy"), [(100_000, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_in_memory_size_is_within_limit(
    spark, settings, limit, strategy
):
    settings({joins.BROADCAST_LIMIT_SETTING: str(limit)})
    lookup_df = spark.range(20).withColumn("label", repeat(lit("x"), 1000))

    joined_df = spark.range(100).join(joins.broadcast_if_small(lookup_df), "id")

    assert len(joined_df.collect()) == 20
    assert strategy in get_physical_plan(joined_df)


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (2, "c")], "key int, left string"
    )
    right_df = spark.createDataFrame([(1, "x"), (None, "y")], "key int, right string")

    joined_df = joins.join_null_safe(left_df, right_df, ["key"], "left")

    assert collect_sorted_rows(joined_df) == [
        (1, "a", "x"),
        (2, "c", None),
        (None, "b", "y"),
    ]


def test_skew_aware_join_splits_hot_key_when_other_side_is_aggregated(spark, settings):
    settings(SKEW_JOIN_SETTINGS)
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS x"
    )
    max_by_key_df = skewed_df.groupBy("key").agg(F.max("x").alias("greatest"))

    joined_df = joins.join_skew_aware(skewed_df, max_by_key_df, ["key"]).agg(
        count_if(col("x") <= col("greatest"))
    )

    assert joined_df.collect()[0][0] == 300_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize("tolerance", [1, 7])
def test_as_of_join_matches_latest_row_within_tolerance(spark, tolerance):
    rng = random.Random(2)
    left_rows = [
        (rng.choice([1, 2, 3, None]), rng.choice([*range(-40, 40), None]))
        for _ in range(400)
    ]
    right_rows = [
        (key, time) for key in (1, 2, None) for time in rng.sample(range(-40, 40), 18)
    ]

    def find_latest_match(key, time):
        if key is None or time is None:
            return None
        return max(
            (
                ts
                for right_key, ts in right_rows
                if right_key == key and 0 <= time - ts <= tolerance
            ),
            default=None,
        )

    input_dfs = spark.createDataFrame(
        left_rows, "key int, time bigint"
    ), spark.createDataFrame(right_rows, "key int, seen bigint")
    joined_df = joins.join_as_of(*input_dfs, ["key"], "time", "seen", tolerance)

    assert sorted(collect_sorted_rows(joined_df), key=repr) == sorted(
        ((*row, find_latest_match(*row)) for row in left_rows), key=repr
    )


def test_repeat_rows_repeats_by_count_and_treats_null_as_one(spark):
    df = spark.createDataFrame([("a", 3), ("b", None)], "name string, times int")

    assert collect_sorted_rows(joins.repeat_rows(df, col("times")), "name") == [
        ("a",),
        ("a",),
        ("a",),
        ("b",),
    ]


@pytest.mark.parametrize(
    "heap, megabytes", [("800m", 50), ("1G", 64), ("1024", 64), ("12gb", 128)]
)
def test_broadcast_limit_scales_with_driver_memory(heap, megabytes):
    stub_df = SimpleNamespace(
        sparkSession=SimpleNamespace(conf={"spark.driver.memory": heap})
    )

    assert joins.broadcast_limit(stub_df) == megabytes * 2**20
