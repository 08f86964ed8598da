"""Analyses of the effect of weather on gas levels at each site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    floor,
    isnull,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from plumehouse import schemas
from plumehouse.functions.clock import gmt_hour
from plumehouse.functions.values import all_present, has_variance
from plumehouse.operators import regression
from plumehouse.operators.dealing import repartition_by_keys
from plumehouse.operators.joins import broadcast_if_small, join_skew_aware
from plumehouse.plans.readings import convert_to_base_units, filter_measured, site_hours
from plumehouse.schemas import SITE_KEY
from plumehouse.sources.scratch import materialize

SITE_HOUR_KEYS = (*SITE_KEY, "hour")
PREDICTORS = {
    "temperature": schemas.TEMPERATURE,
    "wind": schemas.WIND_SPEED,
    "humidity": schemas.HUMIDITY,
}
WIND_SECTORS = 8


def compute_hourly_levels(
    readings: DataFrame, conversions: DataFrame, code_col: str, value_col: str
) -> DataFrame:
    """Average base values per site, hour and parameter, aliasing the code to `code_col` and the mean to `value_col`."""
    scalar_readings = readings.filter(col("parameter_code") != schemas.WIND_DIRECTION)
    converted = convert_to_base_units(
        scalar_readings, conversions, *SITE_KEY, "date_gmt", "time_gmt"
    )
    # Groups have about one reading each, so partial aggregation before the shuffle would only waste memory.
    return (
        repartition_by_keys(converted, [*SITE_KEY, "date_gmt"], readings.count())
        .groupBy(
            *SITE_KEY,
            "date_gmt",
            gmt_hour().alias("hour"),
            col("parameter_code").alias(code_col),
        )
        .agg(avg("base_value").alias(value_col))
        .drop("date_gmt")
    )


def compute_correlations(
    gases: DataFrame, weather: DataFrame, conversions: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation per site, gas and weather parameter; null if either series is constant."""
    joined = compute_hourly_levels(gases, conversions, "gas_code", "gas").join(
        compute_hourly_levels(weather, conversions, "weather_code", "weather"),
        list(SITE_HOUR_KEYS),
    )
    pearson = try_divide(
        covar_pop("gas", "weather"), stddev_pop("gas") * stddev_pop("weather")
    )
    both_have_variance = has_variance("gas") & has_variance("weather")
    return (
        joined.groupBy(*SITE_KEY, "gas_code", "weather_code")
        .agg(
            count("*").alias("shared_hours"),
            when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(col("shared_hours") >= min_hours)
    )


def aggregate_by_wind_sector(gases: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate each site's gas readings by the compass sector the wind came from in that hour (0 is north).

    If a site has several wind vanes, the one with the lowest instrument number (`poc`) is used.
    """
    series_keys = (*SITE_KEY, "parameter_code", "units_of_measure")
    wind_readings = filter_measured(weather, *SITE_KEY, "date_gmt", "time_gmt").filter(
        (col("parameter_code") == schemas.WIND_DIRECTION)
        & (col("units_of_measure") == "degrees")
        & col("sample_measurement").between(0, 360)
    )
    direction = F.min(struct(isnull("poc"), "poc", "sample_measurement"))[
        "sample_measurement"
    ].cast("double")
    sector_width = 360 / WIND_SECTORS
    sector = (floor((direction + sector_width / 2) / sector_width) % WIND_SECTORS).cast(
        "int"
    )
    hourly_sectors = wind_readings.groupBy(*SITE_KEY, gmt_hour().alias("hour")).agg(
        sector.alias("sector")
    )
    # Based on file size estimates alone, Spark may broadcast the gas readings, which are many times larger in memory.
    hourly_sectors = broadcast_if_small(materialize(hourly_sectors))
    gas_readings = filter_measured(
        gases, *series_keys, "date_gmt", "time_gmt"
    ).withColumn("hour", gmt_hour())
    return (
        join_skew_aware(gas_readings, hourly_sectors, SITE_HOUR_KEYS)
        .groupBy(*series_keys, "sector")
        .agg(
            count("*").alias("readings"),
            avg("sample_measurement").alias("mean_value"),
            F.max("sample_measurement").alias("max_value"),
        )
    )


def fit_ozone_regression(
    readings: DataFrame, conversions: DataFrame, min_hours: int = 48
) -> DataFrame:
    """Fit a per-site OLS model of hourly ozone on temperature, wind speed and humidity; null if no unique solution."""
    variables = {**PREDICTORS, "ozone": schemas.OZONE}
    complete_hours = site_hours(readings, conversions, variables).filter(
        all_present(*variables)
    )
    moments = regression.compute_moments(
        complete_hours, SITE_KEY, list(variables)
    ).filter(col("rows") >= min_hours)
    return regression.solve_least_squares(moments, list(PREDICTORS), "ozone").select(
        *SITE_KEY,
        col("rows").alias("hours"),
        "intercept",
        *(col(f"slope_{name}").alias(f"{name}_slope") for name in PREDICTORS),
        "rmse",
    )
