"""Measurement method history per instrument, and detection limit statistics per method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lag, when

from plumehouse.functions.text import matches
from plumehouse.functions.values import all_present
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.plans.readings import filter_measured
from plumehouse.schemas import INSTRUMENT_KEY

_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def find_method_periods(readings: DataFrame) -> DataFrame:
    """Find the periods in which each instrument used one method code, so that trends can be split at method changes.

    Each day is assigned its most frequent code, with ties going to the smallest. Days without data do not end a period.
    """
    grouped = readings.filter(
        all_present(*INSTRUMENT_KEY, "date_gmt", "method_code")
    ).groupBy(*INSTRUMENT_KEY, "date_gmt", "method_code")
    daily_methods = top_n_per_group(
        grouped.count(), [*INSTRUMENT_KEY, "date_gmt"], [desc("count"), "method_code"]
    )
    # Each window partition has only one row per day for one instrument.
    time_window = Window.partitionBy(*INSTRUMENT_KEY).orderBy("date_gmt")
    return (
        daily_methods.withColumn(
            "is_change",
            ~lag("method_code").over(time_window).eqNullSafe(col("method_code")),
        )
        .withColumn("spell_no", count_if("is_change").over(time_window).cast("int"))
        .groupBy(*INSTRUMENT_KEY, "spell_no", "method_code")
        .agg(
            F.min("date_gmt").alias("first_date"),
            F.max("date_gmt").alias("last_date"),
            count("*").alias("days"),
        )
    )


def summarise_non_detects(gases: DataFrame) -> DataFrame:
    """Count the readings below their own detection limit, per year, gas, unit and method.

    Non-detects are mostly noise. `substituted_mean` replaces them with half the limit; the more it differs from
    `mean_value`, the less suitable the method is for the observed levels. Limits that are not plain decimals are
    treated as null.
    """
    value = col("sample_measurement")
    limit = col("detection_limit")
    return (
        filter_measured(gases, "date_gmt", "parameter_code")
        .withColumn(
            "detection_limit",
            when(matches(col("mdl"), _DECIMAL_PATTERN), col("mdl").try_cast("float")),
        )
        .groupBy("extracted_year", "parameter_code", "units_of_measure", "method_code")
        .agg(
            count("*").alias("readings"),
            count(limit).alias("with_limit"),
            count_if(value < limit).alias("below_limit"),
            avg(value).alias("mean_value"),
            avg(when(value < limit, limit / 2).otherwise(value)).alias(
                "substituted_mean"
            ),
        )
    )
