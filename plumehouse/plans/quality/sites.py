"""Consistency checks for the coordinates and local times that sites report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit, when

from plumehouse.functions.clock import gmt_second, local_second
from plumehouse.functions.geo import distance_km, has_usable_position
from plumehouse.functions.values import all_present
from plumehouse.operators.joins import join_skew_aware
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.plans.readings import count_site_coordinates, resolve_site_positions
from plumehouse.schemas import COORDINATE_COLUMNS, SITE_KEY
from plumehouse.sources.scratch import materialize


def compute_coordinate_drift(
    readings: DataFrame, threshold_km: float = 0.1
) -> DataFrame:
    """Return each site's most frequent position, with counts of rows that are unusable or over `threshold_km` away.

    Rounding noise shifts a position by metres, a relocation by kilometres, and a sign error by thousands of kilometres.
    """
    coordinate_counts = materialize(count_site_coordinates(readings))
    modal_cols = [f"usual_{name}" for name in COORDINATE_COLUMNS]
    positions = resolve_site_positions(coordinate_counts).toDF(*SITE_KEY, *modal_cols)
    drift_km = when(
        has_usable_position(),
        distance_km(*map(col, (*COORDINATE_COLUMNS, *modal_cols))),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("pair_rows")).otherwise(0))

    return (
        join_skew_aware(coordinate_counts, positions, SITE_KEY, "left")
        .withColumn("km", drift_km)
        .groupBy(*SITE_KEY, *modal_cols)
        .agg(
            count_rows_where(isnull("km")).alias("unusable_rows"),
            count("km").alias("distinct_pairs"),
            count_rows_where(col("km") > threshold_km).alias("far_rows"),
            F.max("km").alias("max_km"),
        )
        .withColumnsRenamed(dict(zip(modal_cols, COORDINATE_COLUMNS)))
    )


def compute_clock_offsets(readings: DataFrame) -> DataFrame:
    """Return each site's distinct offsets of local time from GMT. The offset is null if local time cannot be parsed.

    Local time should be standard time, so any offset but the most frequent indicates daylight saving or a clock error.
    """
    offsets = materialize(
        readings.filter(all_present(*SITE_KEY, "date_gmt", "time_gmt"))
        .groupBy(*SITE_KEY, (local_second() - gmt_second()).alias("offset_seconds"))
        .agg(
            count("*").alias("row_count"),
            F.min("date_gmt").alias("first_date"),
            F.max("date_gmt").alias("last_date"),
        )
    )
    non_null_offsets = offsets.filter(all_present("offset_seconds"))
    modal_offsets = top_n_per_group(
        non_null_offsets, SITE_KEY, [desc("row_count"), "offset_seconds"]
    )
    modal_flags = modal_offsets.select(
        *SITE_KEY, "offset_seconds", lit(True).alias("is_usual")
    )
    return offsets.join(modal_flags, [*SITE_KEY, "offset_seconds"], "left").fillna(
        {"is_usual": False}
    )
