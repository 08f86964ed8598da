"""Tests for column expressions, checked against plain Python reference results."""

import hashlib
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from plumehouse.functions import clock
from plumehouse.functions.geo import distance_km
from plumehouse.functions.keys import hash_key, strict_key
from plumehouse.functions.values import finite, round_float
from tests.support import haversine_km


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("decimals", [2, 5])
def test_round_float_rounds_ties_away_from_zero(spark, decimals):
    rng = random.Random(1)
    ties = [0.125, -0.125, 40.015625, -100.015625]
    values = [
        float(np.float32(value))
        for value in (*ties, *(rng.uniform(-180, 180) for _ in range(2000)))
    ]
    expected = [
        np.float32(Decimal(value).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))
        for value in values
    ]

    assert (
        evaluate(spark, "x float", zip(values), round_float("x", decimals)) == expected
    )


def test_round_float_preserves_null_non_finite_and_large_values(spark):
    *non_nan_values, nan = evaluate(
        spark,
        "x float",
        zip([None, math.inf, -(2.0**100), math.nan]),
        round_float("x", 5),
    )

    assert non_nan_values == [None, math.inf, -(2.0**100)]
    assert math.isnan(nan)


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, None, math.nan, math.inf, -math.inf]

    assert evaluate(spark, "x float", zip(values), finite("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_gmt_timestamp_ignores_date_part_of_time_column_and_session_timezone(spark):
    rows = [
        (date(2020, 3, 8), datetime(2025, 3, 9, 2, 30, 15, 999_999)),
        (date(1969, 12, 31), datetime(1960, 1, 1, 23, 59, 59, 500_000)),
        (None, datetime(2020, 1, 1)),
        (date(2020, 1, 1), None),
    ]

    timestamps = evaluate(
        spark,
        "date_gmt date, time_gmt timestamp_ntz",
        rows,
        clock.gmt_timestamp().cast("string"),
    )

    assert timestamps == ["2020-03-08 02:30:15", "1969-12-31 23:59:59", None, None]


def test_local_second_requires_strict_date_and_time_format(spark):
    invalid_dates = [
        (text, "07:00")
        for text in ("2021-02-29", "1970-1-2", "01/02/1970", " 1970-01-02", None)
    ]
    invalid_times = [
        ("1970-01-02", text)
        for text in ("24:00", "7:00", "07:60", "07:00\n", "07:00:00", None)
    ]
    rows = [("1970-01-02", "01:01"), *invalid_dates, *invalid_times]

    valid_result, *invalid_results = evaluate(
        spark, "date_local string, time_local string", rows, clock.local_second()
    )

    assert valid_result == 86_400 + 3_660
    assert set(invalid_results) == {None}


def test_hash_key_skips_nulls_and_strict_key_encodes_them(spark):
    schema = "a int, b string, c string"
    rows = [(7, None, "é"), (7, "é", None), (None, None, None)]

    hash_keys = evaluate(spark, schema, rows, hash_key("a", "b", "c"))
    strict_keys = evaluate(spark, schema, rows, strict_key("a", "b", "c"))

    assert hash_keys == [sha256("7_é"), sha256("7_é"), sha256("")]
    assert strict_keys == [
        sha256("7_NULL_é"),
        sha256("7_é_NULL"),
        sha256("NULL_NULL_NULL"),
    ]


def test_distance_km_handles_antimeridian_and_antipodes(spark):
    rows = [
        (10.0, 179.9, 10.0, -179.9),
        (40.0, -100.0, -40.0, 80.0),
        (89.9, 0.0, 89.9, 180.0),
        (5.0, 5.0, 5.0, 5.0),
    ]

    distances = evaluate(
        spark,
        "a double, b double, c double, d double",
        rows,
        distance_km(*map(col, "abcd")),
    )

    assert distances == pytest.approx(
        [haversine_km(row[:2], row[2:]) for row in rows], abs=1e-3
    )
    assert distances[1] == pytest.approx(math.pi * 6371)
