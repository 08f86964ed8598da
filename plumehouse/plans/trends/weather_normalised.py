"""Yearly gas levels normalised to each site's average weather, to isolate changes in emissions."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    first,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
    year,
)

from plumehouse.functions.clock import HOURS_PER_DAY, hours_to_date
from plumehouse.functions.values import all_present
from plumehouse.operators import regression
from plumehouse.operators.dealing import repartition_by_keys
from plumehouse.operators.joins import broadcast_if_small, join_skew_aware, union_all
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.plans.network.neighbours import (
    NEIGHBOUR_KEYS,
    WEATHER_SITE_KEYS,
    find_nearest_sites_per_day,
)
from plumehouse.plans.readings import (
    count_site_coordinates,
    site_hours,
    resolve_site_positions,
)
from plumehouse.plans.trends.annual import SITE_GAS_KEYS
from plumehouse.plans.weather.influence import PREDICTORS, compute_hourly_levels
from plumehouse.schemas import COORDINATE_COLUMNS, SITE_KEY
from plumehouse.session import run_concurrently
from plumehouse.sources.scratch import materialize

WEATHER_SITE_RADIUS_KM = 100
MIN_HOURS_PER_YEAR = 24

_VARIABLES = (*PREDICTORS, "level")
_SITE_YEAR_KEYS = (*SITE_GAS_KEYS, "extracted_year")

# Prefer a nearer weather site as long as it covers at least this fraction of the best candidate's hours.
_MIN_RELATIVE_COVERAGE = 0.8


def compute_normalised_levels(
    gases: DataFrame, weather: DataFrame, conversions: DataFrame, min_hours: int = 96
) -> DataFrame:
    """Compute the observed and weather-normalised mean level per site, gas and year.

    For each year, temperature, wind speed and humidity come from a weather site that reports all three in the same
    hours as the gas site. Levels are regressed on them by least squares within each year and hour of the day, so
    that neither the trend itself nor the daily traffic cycle is attributed to the weather. `weather_effect` applies
    the fitted slopes to the deviation from the site's average weather over the year's `weather_hours`, and
    `normalised_mean` is `observed_mean` minus that effect.

    Every site, gas and year gets a row. If `normalised_mean` is null, `missing_because` gives the reason: no weather
    site in range, fewer than `MIN_HOURS_PER_YEAR` hours of weather, too few hours for a fit (`min_hours` beyond one
    for each year and hour of the day), or no variance in the weather.
    """
    moments = materialize(_compute_weather_moments(gases, weather, conversions))
    with_weather = moments.filter("has_weather")

    degrees_of_freedom = with_weather.groupBy(*SITE_GAS_KEYS).agg(
        (F.sum("rows") - F.count("*")).alias("spare_hours")
    )
    pooled = regression.pool_moments(with_weather, SITE_GAS_KEYS, _VARIABLES).join(
        degrees_of_freedom, list(SITE_GAS_KEYS)
    )
    fits = regression.solve_least_squares(
        pooled.filter(col("spare_hours") >= min_hours), list(PREDICTORS), "level"
    ).select(
        *SITE_GAS_KEYS,
        "spare_hours",
        "r_squared",
        *(f"slope_{name}" for name in PREDICTORS),
        *(col(f"mean_{name}").alias(f"usual_{name}") for name in PREDICTORS),
    )

    effect = sum(
        col(f"slope_{name}") * (col(f"mean_{name}") - col(f"usual_{name}"))
        for name in PREDICTORS
    )
    weather_hours = F.sum(when(col("has_weather"), col("rows")).otherwise(0))
    mean_effect = when(
        weather_hours >= MIN_HOURS_PER_YEAR, F.sum(effect * col("rows")) / weather_hours
    )
    missing_reason = (
        when(weather_hours == 0, "no_mast_in_reach")
        .when(weather_hours < MIN_HOURS_PER_YEAR, "too_few_hours_in_year")
        .when(F.count("spare_hours") == 0, "too_few_hours_for_fit")
        .when(mean_effect.isNull(), "weather_does_not_vary")
    )
    observed_mean = F.sum(col("mean_level") * col("rows")) / F.sum("rows")
    by_site_year = moments.join(fits, list(SITE_GAS_KEYS), "left").groupBy(
        *_SITE_YEAR_KEYS, *WEATHER_SITE_KEYS
    )
    return by_site_year.agg(
        F.sum("rows").alias("hours"),
        weather_hours.alias("weather_hours"),
        observed_mean.alias("observed_mean"),
        F.max("r_squared").alias("r_squared"),
        mean_effect.alias("weather_effect"),
        (observed_mean - mean_effect).alias("normalised_mean"),
        missing_reason.alias("missing_because"),
    )


def _compute_weather_moments(
    gases: DataFrame, weather: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compute the moments of level and weather per site, gas, year and hour of the day, split by `has_weather`."""
    scans = (
        compute_hourly_levels(gases, conversions, "parameter_code", "level").withColumn(
            "extracted_year", year(_day())
        ),
        site_hours(weather, conversions, PREDICTORS).filter(all_present(*PREDICTORS)),
        resolve_site_positions(count_site_coordinates(gases.unionByName(weather))),
    )
    levels, conditions, positions = run_concurrently(
        gases.sparkSession, (partial(materialize, scan) for scan in scans)
    )
    weather_sites = broadcast_if_small(
        materialize(_select_weather_sites(levels, conditions, positions))
    )
    hourly = _join_weather(
        levels.join(weather_sites, list(_SITE_YEAR_KEYS), "left"),
        conditions,
        levels.count() + conditions.count(),
    )
    group_keys = [
        "share",
        *_SITE_YEAR_KEYS,
        *WEATHER_SITE_KEYS,
        "hour_of_day",
        "has_weather",
    ]
    return regression.compute_moments(
        hourly.withColumn("has_weather", all_present(*PREDICTORS)),
        group_keys,
        _VARIABLES,
    ).drop("share")


def _join_weather(levels: DataFrame, conditions: DataFrame, count: int) -> DataFrame:
    """Join each level to its weather site's conditions for the same hour, partitioning the result by `share`.

    `share` is a hash of the weather site, year and `hour_of_day`, so moments can be aggregated within a partition.
    Joining on the hour would spread each group across partitions, and a group's partial moments are ten times as
    wide as an input row.
    """
    weather_rows = conditions.select(*SITE_KEY, "hour", *PREDICTORS).withColumnsRenamed(
        dict(zip(SITE_KEY, WEATHER_SITE_KEYS))
    )
    df = union_all([levels, weather_rows]).withColumn(
        "hour_of_day", pmod("hour", lit(HOURS_PER_DAY))
    )
    coalesced_keys = (coalesce(*names) for names in zip(WEATHER_SITE_KEYS, SITE_KEY))
    df = repartition_by_keys(
        df.withColumn("share", xxhash64(*coalesced_keys, year(_day()), "hour_of_day")),
        ["share"],
        count,
    )
    is_level = all_present("parameter_code")
    weather_first = Window.partitionBy("share", "hour", *WEATHER_SITE_KEYS).orderBy(
        "parameter_code"
    )
    running_window = weather_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {name: first(name).over(running_window) for name in PREDICTORS}
    ).filter(is_level)


def _select_weather_sites(
    levels: DataFrame, conditions: DataFrame, positions: DataFrame
) -> DataFrame:
    """For each site, gas and year, select the nearest weather site whose hourly coverage is close to the best.

    The candidates are the site itself and, for each day it reports, the two nearest sites with weather on that day.
    """
    hour_bitmask = expr(f"bit_or(shiftleft(1, int(pmod(hour, {HOURS_PER_DAY}))))")
    site_days = materialize(
        levels.groupBy(*_SITE_YEAR_KEYS, _day()).agg(hour_bitmask.alias("own_hours"))
    )
    weather_days = materialize(
        conditions.groupBy(*SITE_KEY, _day()).agg(hour_bitmask.alias("mast_hours"))
    )
    origins, weather_sites = (
        join_skew_aware(df, broadcast_if_small(positions), SITE_KEY)
        for df in (site_days, weather_days)
    )
    nearest = find_nearest_sites_per_day(
        origins, weather_sites, WEATHER_SITE_RADIUS_KM, 2, "day"
    )
    neighbours = join_skew_aware(origins, nearest, [*COORDINATE_COLUMNS, "day"]).select(
        "*", inline("nearest")
    )
    same_site = site_days.withColumns(
        {**dict(zip(NEIGHBOUR_KEYS, map(col, SITE_KEY))), "distance_km": lit(-1.0)}
    )
    candidates = same_site.unionByName(neighbours.select(*same_site.columns)).groupBy(
        *_SITE_YEAR_KEYS, *NEIGHBOUR_KEYS
    )
    candidates = candidates.agg(F.min("distance_km").alias("distance_km"))

    candidate_days = candidates.join(site_days.hint("merge"), list(_SITE_YEAR_KEYS))
    candidate_days = join_skew_aware(
        candidate_days,
        weather_days.toDF(*NEIGHBOUR_KEYS, "day", "mast_hours"),
        [*NEIGHBOUR_KEYS, "day"],
    )
    overlap_hours = F.sum(
        bit_count(col("own_hours").bitwiseAND(col("mast_hours")))
    ).alias("shared")
    overlaps = (
        candidate_days.groupBy(*candidates.columns)
        .agg(overlap_hours)
        .filter("shared > 0")
    )
    overlaps = overlaps.withColumn(
        "best", F.max("shared").over(Window.partitionBy(*_SITE_YEAR_KEYS))
    )
    eligible = overlaps.filter(col("shared") >= _MIN_RELATIVE_COVERAGE * col("best"))
    selected = top_n_per_group(
        eligible, _SITE_YEAR_KEYS, ["distance_km", *NEIGHBOUR_KEYS]
    )
    return selected.select(*_SITE_YEAR_KEYS, *NEIGHBOUR_KEYS).toDF(
        *_SITE_YEAR_KEYS, *WEATHER_SITE_KEYS
    )


def _day() -> Column:
    return hours_to_date(col("hour")).alias("day")
