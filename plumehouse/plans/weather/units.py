"""Conversion of readings to one base unit per parameter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from plumehouse.functions.clock import gmt_timestamp
from plumehouse.functions.values import all_present, is_finite
from plumehouse.plans.readings import base_value
from plumehouse.schemas import MONITOR_KEY


def harmonise_units(readings: DataFrame, conversions: DataFrame) -> DataFrame:
    """Convert readings with a non-null `state_code` to base units, recording the reason for any failure in `status`.

    Units are looked up by exact match. A misspelt unit is reported as `unknown_unit` rather than guessed.
    """
    has_value = is_finite("sample_measurement")
    status = (
        when(isnull("base_unit"), "unknown_unit")
        .when(has_value, "ok")
        .otherwise("no_value")
    )
    return (
        readings.filter(all_present("state_code"))
        .join(conversions, "units_of_measure", "left")
        .select(
            *MONITOR_KEY,
            gmt_timestamp().alias("combined_datetime"),
            "sample_measurement",
            "base_unit",
            when(has_value, base_value()).alias("base_value"),
            status.alias("status"),
        )
    )
