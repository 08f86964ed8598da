"""Conflict detection: readings with multiple versions and codes with multiple labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from plumehouse.functions.values import all_present, finite
from plumehouse.operators.joins import join_skew_aware
from plumehouse.plans.revisions.current import versions_of
from plumehouse.schemas import READING_KEY
from plumehouse.sources.scratch import materialize

# Maps each kind of code to (code columns, label column).
LABELLED_CODES = {
    "state": (("state_code",), "state_name"),
    "county": (("state_code", "county_code"), "county_name"),
    "parameter": (("parameter_code",), "parameter_name"),
    "method": (("method_code",), "method_name"),
}


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find readings delivered more than once and flag those whose duplicates differ in value or unit."""
    variants = (
        versions_of(readings)
        .groupBy(*READING_KEY, "sample_measurement", "units_of_measure")
        .count()
    )
    report = variants.groupBy(*READING_KEY).agg(
        F.sum("count").alias("copies"),
        count("*").alias("distinct_values"),
        (count("*") > 1).alias("conflicting"),
        F.min(finite("sample_measurement")).alias("min_value"),
        F.max(finite("sample_measurement")).alias("max_value"),
    )
    return report.filter(col("copies") > 1)


def find_label_conflicts(readings: DataFrame) -> DataFrame:
    """Return the row count and date range per label for codes with multiple labels. Null counts as a label."""
    columns = dict.fromkeys(
        name
        for code_cols, label_col in LABELLED_CODES.values()
        for name in (*code_cols, label_col)
    )
    combinations = readings.groupBy(*columns).agg(
        count("*").alias("row_count"),
        F.min("date_gmt").alias("first_date"),
        F.max("date_gmt").alias("last_date"),
    )
    label_structs = (
        struct(
            lit(kind).alias("kind"),
            when(all_present(*code_cols), concat_ws("_", *code_cols)).alias("code"),
            col(label_col).alias("label"),
        )
        for kind, (code_cols, label_col) in LABELLED_CODES.items()
    )
    labels = materialize(
        combinations.select(
            inline(array(*label_structs)), "row_count", "first_date", "last_date"
        )
        .filter(all_present("code"))
        .groupBy("kind", "code", "label")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    conflicting_codes = labels.groupBy("kind", "code").count().filter(col("count") > 1)
    return join_skew_aware(labels, conflicting_codes, ["kind", "code"], "left_semi")
