"""Daily wind statistics and hourly consistency checks that use only the weather feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    atan2,
    avg,
    col,
    cos,
    count,
    count_if,
    degrees,
    exp,
    explode,
    expr,
    hour,
    hypot,
    radians,
    sin,
    try_divide,
    when,
)

from plumehouse import schemas
from plumehouse.functions.clock import hours_to_timestamp
from plumehouse.functions.values import all_present
from plumehouse.plans.readings import convert_to_base_units, site_hours
from plumehouse.schemas import SITE_KEY

CALM_SPEED = 0.5
"""The wind speed, in m/s, below which an hour counts as calm."""

# Rule name -> SQL condition that flags an inconsistent site-hour. The tolerances allow for normal sensor error.
CONSISTENCY_RULES = {
    "humidity_out_of_range": "humidity < 0 OR humidity > 100",
    "dew_point_above_temperature": "dew_point > temperature + 0.5",
    "humidity_contradicts_dew_point": "abs(humidity - implied_humidity) > 10",
}

# The coefficients of the Magnus formula over water (Alduchov and Eskridge, 1996).
_MAGNUS_FACTOR = 17.625
_MAGNUS_DEGREES = 243.04

_MOISTURE_PARAMETERS = {
    "temperature": schemas.TEMPERATURE,
    "dew_point": schemas.DEW_POINT,
    "humidity": schemas.HUMIDITY,
}
_MIN_RESULTANT_LENGTH = 1e-9
_DIRECTION_DECIMALS = 1


def compute_daily_wind(weather: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute wind statistics per site and GMT day, over the hours that have both a speed and a direction.

    Directions are averaged as vectors, since the arithmetic mean of 350 and 10 degrees points south. `steadiness` is
    the resultant speed divided by the mean speed: 1 for a constant direction. The direction is null when the wind
    vectors cancel out.
    """
    code = col("parameter_code")
    value = col("base_value")
    angle = when(
        (code == schemas.WIND_DIRECTION) & value.between(0, 360), radians(value)
    )
    wind = weather.filter(code.isin(schemas.WIND_SPEED, schemas.WIND_DIRECTION))
    hourly_wind = (
        convert_to_base_units(wind, conversions, *SITE_KEY, "date_gmt", "time_gmt")
        .groupBy(*SITE_KEY, "date_gmt", hour("time_gmt"))
        .agg(
            avg(when((code == schemas.WIND_SPEED) & (value >= 0), value)).alias(
                "speed"
            ),
            avg(sin(angle)).alias("east"),
            avg(cos(angle)).alias("north"),
        )
    )
    east, north = (
        avg(col("speed") * col(component)) for component in ("east", "north")
    )
    resultant = hypot(east, north)
    direction = F.round(degrees(atan2(east, north)) + 360, _DIRECTION_DECIMALS) % 360
    return (
        hourly_wind.filter(all_present("speed", "east"))
        .groupBy(*SITE_KEY, "date_gmt")
        .agg(
            count("*").cast("int").alias("hours"),
            count_if(col("speed") < CALM_SPEED).cast("int").alias("calm_hours"),
            avg("speed").alias("mean_speed"),
            resultant.alias("resultant_speed"),
            when(resultant > _MIN_RESULTANT_LENGTH, direction).alias(
                "resultant_direction"
            ),
            try_divide(resultant, avg("speed")).alias("steadiness"),
        )
    )


def find_inconsistent_hours(weather: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one row per site-hour and violated rule, with its values and the humidity implied by temperature and dew point."""
    implied_humidity = 100 * exp(
        _magnus_term("dew_point") - _magnus_term("temperature")
    )
    violations = (
        when(expr(condition), name) for name, condition in CONSISTENCY_RULES.items()
    )
    return (
        site_hours(weather, conversions, _MOISTURE_PARAMETERS)
        .withColumn("implied_humidity", implied_humidity)
        .withColumn("rule", explode(array_compact(array(*violations))))
        .select(
            *SITE_KEY,
            hours_to_timestamp(col("hour")).alias("hour_start"),
            "rule",
            *_MOISTURE_PARAMETERS,
            "implied_humidity"
        )
    )


def _magnus_term(celsius_col: str) -> Column:
    return try_divide(
        _MAGNUS_FACTOR * col(celsius_col), _MAGNUS_DEGREES + col(celsius_col)
    )
