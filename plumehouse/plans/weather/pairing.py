"""Tables that combine gas and weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, year

from plumehouse import schemas
from plumehouse.functions.clock import (
    hours_to_date,
    gmt_second,
    hours_to_timestamp,
    seconds_to_timestamp,
)
from plumehouse.functions.values import all_present
from plumehouse.operators.joins import join_as_of
from plumehouse.plans.readings import convert_to_base_units, site_hours
from plumehouse.schemas import MONITOR_KEY, SITE_KEY
from plumehouse.sources.tables import publish

# Maps wide table columns to parameter codes. Wind direction is excluded because angles cannot be averaged directly.
WIDE_COLUMNS = {
    "carbon_monoxide": schemas.CARBON_MONOXIDE,
    "sulfur_dioxide": schemas.SULFUR_DIOXIDE,
    "nitrogen_dioxide": schemas.NITROGEN_DIOXIDE,
    "ozone": schemas.OZONE,
    "wind_speed": schemas.WIND_SPEED,
    "temperature": schemas.TEMPERATURE,
    "humidity": schemas.HUMIDITY,
    "dew_point": schemas.DEW_POINT,
    "pressure": schemas.PRESSURE,
}


def write_wide_table(
    readings: DataFrame, conversions: DataFrame, out_dir: str
) -> DataFrame:
    """Overwrite and return the wide table in `out_dir`, with each parameter's mean base value per site and hour."""
    wide_df = site_hours(readings, conversions, WIDE_COLUMNS).select(
        *SITE_KEY,
        hours_to_timestamp(col("hour")).alias("hour_start"),
        *WIDE_COLUMNS,
        "readings",
        year(hours_to_date(col("hour"))).alias("extracted_year"),
    )
    return publish(wide_df, f"{out_dir}/site_hour_wide", ["extracted_year"])


def with_latest_temperature(
    gases: DataFrame,
    weather: DataFrame,
    conversions: DataFrame,
    max_age_seconds: int = 3 * 3600,
) -> DataFrame:
    """As-of join gas readings with a known site and time to the site's latest temperature within `max_age_seconds`."""
    required = (*SITE_KEY, "date_gmt", "time_gmt")
    temperatures = (
        convert_to_base_units(
            weather.filter(col("parameter_code") == schemas.TEMPERATURE),
            conversions,
            *required,
        )
        .groupBy(*SITE_KEY, gmt_second().alias("temperature_second"))
        .agg(avg("base_value").alias("temperature"))
    )
    gas_df = gases.filter(all_present(*required)).select(
        *MONITOR_KEY, gmt_second().alias("second"), "sample_measurement"
    )
    return join_as_of(
        gas_df, temperatures, SITE_KEY, "second", "temperature_second", max_age_seconds
    ).select(
        *MONITOR_KEY,
        seconds_to_timestamp(col("second")).alias("combined_datetime"),
        "sample_measurement",
        seconds_to_timestamp(col("temperature_second")).alias("temperature_time"),
        "temperature",
    )
