"""Filters and aggregations over the typed feeds, shared across jobs."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, get, posexplode, when, year

from plumehouse.functions.clock import HOURS_PER_DAY, gmt_hour, hour_number
from plumehouse.functions.geo import has_usable_position
from plumehouse.functions.values import all_present, is_finite
from plumehouse.operators.dealing import repartition_by_keys
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.schemas import COORDINATE_COLUMNS, MONITOR_KEY, OZONE, SITE_KEY

PPB_PER_PPM = 1000


def of_years(readings: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """Filter readings to the given years, or return all of them if `years` is None.

    The year predicate prunes partitions in feeds partitioned by year; the date predicate skips row groups in others.
    """
    if years is None:
        return readings
    years = sorted(years)
    filtered = readings.filter(col("extracted_year").isin(years))
    if years and date.min.year <= years[0] and years[-1] <= date.max.year:
        return filtered.filter(
            f"date_gmt BETWEEN DATE '{years[0]:04}-01-01' AND DATE '{years[-1]:04}-12-31'"
        )
    return filtered


def filter_measured(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Keep readings that have a finite measurement and no nulls in the required columns."""
    return readings.filter(
        all_present("sample_measurement", *required_cols)
        & is_finite("sample_measurement")
    )


def base_value() -> Column:
    """Convert the measurement to its base unit. The reading must already be joined to its unit conversion."""
    return (col("sample_measurement").cast("double") + col("shift")) * col("factor")


def convert_to_base_units(
    readings: DataFrame, conversions: DataFrame, *required_cols: str
) -> DataFrame:
    """Add `base_value` to the measured readings, dropping those whose unit has no conversion."""
    return (
        filter_measured(readings, *required_cols)
        .join(conversions, "units_of_measure")
        .withColumn("base_value", base_value())
    )


def is_ozone() -> Column:
    """Return whether a reading measures ozone in ppb or ppm."""
    return (col("parameter_code") == OZONE) & col("units_of_measure").isin("ppb", "ppm")


def ozone_ppb() -> Column:
    """Return the ozone concentration in ppb, or null for any other reading."""
    factor = when(col("units_of_measure") == "ppm", PPB_PER_PPM).otherwise(1)
    return when(is_ozone(), col("sample_measurement").cast("double") * factor)


def filter_ozone(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Keep measured ozone readings that have a complete site key, and add `ozone_ppb`."""
    return (
        filter_measured(readings, *SITE_KEY, *required_cols)
        .filter(is_ozone())
        .withColumn("ozone_ppb", ozone_ppb())
    )


def compute_hourly_ozone(gases: DataFrame) -> DataFrame:
    """Average `ozone_ppb` per site and epoch `hour`, across all of the site's instruments."""
    by_site_hour = filter_ozone(gases, "date_gmt", "time_gmt").groupBy(
        *SITE_KEY, gmt_hour().alias("hour")
    )
    return by_site_hour.agg(avg("ozone_ppb").alias("ozone_ppb"))


def site_hours(
    readings: DataFrame, conversions: DataFrame, parameters: Mapping[str, int]
) -> DataFrame:
    """Pivot to one row per site and epoch `hour`, with each parameter's mean base value and a `readings` count."""
    code_col = col("parameter_code")
    filtered = readings.filter(code_col.isin(*parameters.values()))
    means = (
        avg(when(code_col == code, col("base_value"))).alias(name)
        for name, code in parameters.items()
    )
    return (
        convert_to_base_units(filtered, conversions, *SITE_KEY, "date_gmt", "time_gmt")
        .groupBy(*SITE_KEY, gmt_hour().alias("hour"))
        .agg(*means, count("*").alias("readings"))
    )


def find_exceedances(
    gases: DataFrame, limits: DataFrame, *required_cols: str
) -> DataFrame:
    """Return readings strictly above the positive limit for their gas and unit, with their `ratio` to that limit."""
    value = col("sample_measurement")
    limit = col("hourly_limit")
    return (
        filter_measured(gases, *required_cols)
        .join(limits.filter(limit > 0), ["parameter_code", "units_of_measure"])
        .filter(value > limit)
        .withColumn("ratio", value.cast("double") / limit.cast("double"))
    )


def aggregate_monitor_days(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per monitor and GMT day, with each hour's max measurement (or null) in `hourly_values`.

    Feeds have about one row per monitor and hour, so grouping by hour would shuffle the whole feed. Aggregating each
    day into one fixed-size row shuffles 1/24 as many rows and removes duplicates in the same step.
    """
    hourly_max_sql = ", ".join(
        f"max(IF(hour_of_day = {hour}, sample_measurement, NULL))"
        for hour in range(HOURS_PER_DAY)
    )
    return (
        filter_measured(readings, *MONITOR_KEY, "date_gmt", "time_gmt")
        .withColumn("hour_of_day", F.hour("time_gmt"))
        .groupBy(*MONITOR_KEY, "date_gmt")
        .agg(
            F.expr(f"array({hourly_max_sql}) AS hourly_values"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .withColumn("extracted_year", year("date_gmt"))
    )


def explode_hours(monitor_days: DataFrame) -> DataFrame:
    """Explode `aggregate_monitor_days` output into one row per epoch `hour` with a non-null `hourly_value`.

    Partitioning is preserved.
    """
    return (
        monitor_days.select(
            "*", posexplode("hourly_values").alias("hour_of_day", "hourly_value")
        )
        .filter(all_present("hourly_value"))
        .withColumn("hour", hour_number("date_gmt", col("hour_of_day")))
        .drop("hourly_values")
    )


def aggregate_monitor_hours(readings: DataFrame) -> DataFrame:
    """Return each monitor's hourly values, partitioned by monitor and year.

    Values are shuffled as daily arrays and exploded afterwards, so partitions are sized by the number of readings.
    """
    return explode_hours(_repartition_monitor_days(readings))


def find_run_boundaries(readings: DataFrame) -> DataFrame:
    """Return the `aggregate_monitor_hours` rows that start or end a run of consecutive hours within a day.

    A complete day yields two rows. `unbroken` is true if the previous hour of the same day has a value.
    """
    hours = explode_hours(
        _repartition_monitor_days(readings).withColumn("day", col("hourly_values"))
    )
    has_previous, has_next = (
        get("day", col("hour_of_day") + offset).isNotNull() for offset in (-1, 1)
    )
    return (
        hours.filter(~(has_previous & has_next))
        .withColumn("unbroken", has_previous)
        .drop("day")
    )


def count_site_coordinates(readings: DataFrame) -> DataFrame:
    """Count the rows per site and coordinate pair, as `pair_rows`."""
    return (
        readings.filter(all_present(*SITE_KEY))
        .groupBy(*SITE_KEY, *COORDINATE_COLUMNS)
        .agg(count("*").alias("pair_rows"))
    )


def resolve_site_positions(coordinate_counts: DataFrame) -> DataFrame:
    """Select each site's most frequent usable coordinates from `count_site_coordinates` output.

    Ties are broken by lowest latitude, then lowest longitude.
    """
    usable = coordinate_counts.filter(has_usable_position())
    return top_n_per_group(
        usable, SITE_KEY, [desc("pair_rows"), *COORDINATE_COLUMNS]
    ).select(*SITE_KEY, *COORDINATE_COLUMNS)


def _repartition_monitor_days(readings: DataFrame) -> DataFrame:
    return repartition_by_keys(
        aggregate_monitor_days(readings),
        [*MONITOR_KEY, "extracted_year"],
        readings.count(),
    )
