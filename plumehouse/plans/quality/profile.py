"""Column profiling for the feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, when

from plumehouse.functions.clock import gmt_second_of_day
from plumehouse.operators.joins import union_all
from plumehouse.schemas import (
    COORDINATE_COLUMNS,
    PLACE_NAME_COLUMNS,
    READING_COLUMNS,
    SITE_KEY,
)

FEED_YEAR_KEYS = ("feed", "extracted_year")

# Correlated columns, grouped so that each group's cardinality is close to that of its highest-cardinality column.
COLUMN_GROUPS = (
    (*SITE_KEY, *COORDINATE_COLUMNS, "datum", *PLACE_NAME_COLUMNS),
    (
        "parameter_code",
        "parameter_name",
        "units_of_measure",
        "mdl",
        "method_type",
        "method_code",
        "method_name",
    ),
    ("date_local", "date_gmt", "date_of_last_change"),
    ("time_local", "time_gmt", "poc", "uncertainty", "qualifier"),
    ("sample_measurement",),
)


def profile_columns(readings: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and max string length per feed and year.

    Unpivoting all 24 columns up front would multiply the row count by 24. Instead, each column group is
    pre-aggregated in its own column-pruned scan, and only its distinct combinations are unpivoted.
    """
    with_time_of_day = readings.withColumn("time_gmt", gmt_second_of_day())
    unpivoted = union_all(
        _count_column_values(with_time_of_day, columns) for columns in COLUMN_GROUPS
    )
    value_counts = unpivoted.groupBy(*FEED_YEAR_KEYS, "column_name", "value").agg(
        F.sum("count").alias("rows")
    )
    is_string = col("column_name").isin(
        [name for name, sql_type in READING_COLUMNS.items() if sql_type == "string"]
    )
    return value_counts.groupBy(*FEED_YEAR_KEYS, "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(isnull("value"), col("rows")).otherwise(0)).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(when(is_string, length("value"))).alias("max_length"),
    )


def _count_column_values(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    combinations = readings.groupBy(*FEED_YEAR_KEYS, *columns).count()
    as_strings = combinations.selectExpr(
        *FEED_YEAR_KEYS, "count", *(f"CAST({name} AS string)" for name in columns)
    )
    return as_strings.unpivot(
        [*FEED_YEAR_KEYS, "count"], list(columns), "column_name", "value"
    )
