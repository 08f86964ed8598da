"""Tests for medians, row numbering, least squares and k-means, using NumPy as the reference."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import asc, lit, spark_partition_id

from plumehouse.operators import regression
from plumehouse.operators.clustering import k_means
from plumehouse.operators.numbering import add_row_numbers
from plumehouse.operators.quantiles import exact_median
from tests.support import collect_sorted_rows


def test_medians_are_exact(spark):
    rng = np.random.default_rng(6)
    groups = {
        "single": [2.5],
        "across zero": [-1e30, -1e-30, 1e-40, 3e38],
        "mostly one value": [7.0] * 500 + [1.0, 9.0],
        "narrow": 1000 + rng.normal(0, 0.01, 400),
        None: rng.normal(0, 50, 1001).round(),
    }
    groups = {
        key: np.float32(values).astype(float).tolist() for key, values in groups.items()
    }
    counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]

    medians_df = exact_median(
        spark.createDataFrame(counts, "key string, x float, n bigint"),
        ["key"],
        "x",
        "n",
    )

    assert dict(medians_df.collect()) == {
        key: np.median(values) for key, values in groups.items()
    }


def test_row_numbers_are_consecutive_and_skewed_key_is_spread_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 500, id * 7919 % 1000) AS x"
    )

    numbered_df = add_row_numbers(skewed_df, [asc("x")], "place").withColumn(
        "task", spark_partition_id()
    )
    row_numbers, values, partition_ids = zip(*collect_sorted_rows(numbered_df))

    assert row_numbers == tuple(range(1, 9001))
    assert list(zip(values)) == collect_sorted_rows(skewed_df)
    assert max(Counter(partition_ids).values()) < 9000 / 3


def fit(spark, samples):
    df = spark.createDataFrame(samples.tolist(), ["a", "b", "y"]).withColumn(
        "key", lit(1)
    )
    return regression.solve_least_squares(
        regression.compute_moments(df, ["key"], ["a", "b", "y"]), ["a", "b"], "y"
    ).first()


def test_least_squares_is_numerically_stable_far_from_origin(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(1e5, 1, 200)
    b = rng.normal(0, 30, 200)
    y = 3 + 2 * a - 0.5 * b + rng.normal(0, 1, 200)
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.c_[np.ones(200), a, b], y, rcond=None
    )

    result = fit(spark, np.c_[a, b, y])

    assert (result.intercept, result.slope_a, result.slope_b) == pytest.approx(
        coefficients, rel=1e-6
    )
    assert result.rmse == pytest.approx(np.sqrt(residual_sum_squares / 200))


@pytest.mark.parametrize("factor", [0, 0.3], ids=["constant", "collinear"])
def test_rank_deficient_fit_returns_nulls(spark, factor):
    a = np.arange(50) / 7

    result = fit(spark, np.c_[a, 0.1 + factor * a, np.sin(a)])

    assert (result.intercept, result.slope_a, result.slope_b, result.rmse) == (
        None,
        None,
        None,
        None,
    )


def test_k_means_assigns_nearest_centroid_regardless_of_partitioning(spark):
    vectors = np.random.default_rng(8).normal(size=(40, 3))
    points_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id int, v array<double>"
    )

    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            k_means(points_df.coalesce(num_partitions), "v", 4),
            "id",
            "cluster_id",
            "distance",
        )
        for num_partitions in (1, 3)
    )

    _, labels, distances = map(np.array, zip(*single_partition_rows))
    centroid_distances = np.array(
        [
            np.linalg.norm(vectors - vectors[labels == label].mean(axis=0), axis=1)
            for label in range(4)
        ]
    )
    assert (
        labels.tolist()
        == centroid_distances.argmin(axis=0).tolist()
        == [label for _, label, _ in multi_partition_rows]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=0))


def test_k_means_creates_no_more_clusters_than_distinct_points(spark):
    points_df = spark.createDataFrame(
        [([0.1, 0.7],)] * 7 + [([2.3, 0.1],)] * 3, "v array<double>"
    ).coalesce(1)

    cluster_sizes_df = k_means(points_df, "v", 4).groupBy("cluster_id").count()

    assert collect_sorted_rows(cluster_sizes_df, "cluster_id") == [(0,), (1,)]
    assert collect_sorted_rows(cluster_sizes_df, "count") == [(3,), (7,)]


def test_k_means_stops_early_with_assignments_within_tolerance(spark):
    points_df = spark.createDataFrame(
        zip(np.random.default_rng(4).random((400, 2)).tolist()), "v array<double>"
    )

    vectors, labels, distances = map(
        np.array, zip(*k_means(points_df.checkpoint(), "v", 4, slack=0.3).collect())
    )

    centroid_distances = np.array(
        [
            np.linalg.norm(vectors - vectors[labels == label].mean(axis=0), axis=1)
            for label in range(4)
        ]
    )
    assert distances == pytest.approx(centroid_distances[labels, np.arange(400)])
    assert 1 < (distances / centroid_distances.min(axis=0)).max() <= 1.3
