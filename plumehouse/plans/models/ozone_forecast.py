"""Forecast next-day ozone with a single ridge regression, fitted across all sites, of the day-over-day change."""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    dayofyear,
    lead,
    lit,
    pmod,
    sin,
    unix_date,
    when,
)

from plumehouse.functions.clock import HOURS_PER_DAY, hours_to_date
from plumehouse.plans.readings import compute_hourly_ozone
from plumehouse.schemas import SITE_KEY
from plumehouse.sources.scratch import materialize

MIN_HOURS_PER_DAY = 12
FEATURES = (
    "above_usual",
    "recent_above_usual",
    "closing_above_usual",
    "season_sine",
    "season_cosine",
)

_CLOSING_HOURS = 4
_RECENT_DAYS = 7
_RIDGE_PENALTY = 0.1


def forecast_next_day(gases: DataFrame, first_forecast_day: date) -> DataFrame:
    """Train on the days before `first_forecast_day`, then forecast each remaining day whose previous day has a value.

    The output includes the actual daily mean and the previous day's mean, which is the persistence baseline.
    """
    examples = materialize(_build_examples(_compute_daily_levels(gases)))
    is_forecast = col("date_gmt") >= lit(first_forecast_day.isoformat()).cast("date")
    forecast = col("previous_ppb") + _fit_change_model(examples.filter(~is_forecast))
    return examples.filter(is_forecast).select(
        *SITE_KEY,
        "date_gmt",
        "previous_ppb",
        "actual_ppb",
        forecast.alias("forecast_ppb"),
    )


def _compute_daily_levels(gases: DataFrame) -> DataFrame:
    is_end_of_day = pmod("hour", lit(HOURS_PER_DAY)) >= HOURS_PER_DAY - _CLOSING_HOURS
    daily = (
        compute_hourly_ozone(gases)
        .groupBy(*SITE_KEY, hours_to_date(col("hour")).alias("day"))
        .agg(
            count("*").alias("hours"),
            avg("ozone_ppb").alias("level"),
            (avg(when(is_end_of_day, col("ozone_ppb"))) - avg("ozone_ppb")).alias(
                "closing"
            ),
        )
    )
    return daily.filter(col("hours") >= MIN_HOURS_PER_DAY)


def _build_examples(daily: DataFrame) -> DataFrame:
    """Build one example per site and pair of consecutive days. Features only use data from the first day or earlier.

    Ozone reverts to the site and seasonal mean, and the last hours of a day indicate the short-term trend.
    Each window partition has only one row per day for one site.
    """
    time_window = Window.partitionBy(*SITE_KEY).orderBy(unix_date("day"))
    running_mean = avg("level").over(time_window)
    season_angle = 2 * math.pi * dayofyear("day") / 365.25
    examples = daily.select(
        *SITE_KEY,
        "day",
        lead("day").over(time_window).alias("date_gmt"),
        col("level").alias("previous_ppb"),
        lead("level").over(time_window).alias("actual_ppb"),
        (col("level") - running_mean).alias("above_usual"),
        (
            avg("level").over(time_window.rangeBetween(1 - _RECENT_DAYS, 0))
            - running_mean
        ).alias("recent_above_usual"),
        coalesce(col("closing") - avg("closing").over(time_window), lit(0.0)).alias(
            "closing_above_usual"
        ),
        sin(season_angle).alias("season_sine"),
        cos(season_angle).alias("season_cosine"),
    )
    return examples.filter(col("date_gmt") == col("day") + 1)


def _fit_change_model(training: DataFrame) -> Column:
    """Fit the model and return the predicted day-over-day change as an expression, or zero if `training` is empty."""
    if training.isEmpty():
        return lit(0.0)
    labelled = training.withColumn("label", col("actual_ppb") - col("previous_ppb"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        labelled
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(vectors)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
