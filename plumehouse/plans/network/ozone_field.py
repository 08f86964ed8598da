"""Spatial ozone analyses. Ozone is fairly uniform over tens of kilometres, so nearby sites are a good proxy."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
    year,
)

from plumehouse.functions.geo import EARTH_RADIUS_KM, distance_km
from plumehouse.operators.joins import join_skew_aware
from plumehouse.plans.network.neighbours import NEIGHBOUR_KEYS, find_nearest_other_sites
from plumehouse.plans.readings import (
    count_site_coordinates,
    filter_ozone,
    resolve_site_positions,
)
from plumehouse.schemas import COORDINATE_COLUMNS, SITE_KEY
from plumehouse.session import run_concurrently
from plumehouse.sources.scratch import materialize

POINTS_PER_DEGREE = 4

_GRID_POINT_KEYS = ("lat_index", "lon_index")


def compare_with_neighbours(
    gases: DataFrame, radius_km: float = 50, num_neighbours: int = 3
) -> DataFrame:
    """Compare each site's annual mean ozone with that of its nearest neighbours, using only shared days."""
    ozone = filter_ozone(gases, "date_gmt")
    scans = (
        resolve_site_positions(count_site_coordinates(ozone)),
        ozone.groupBy(*SITE_KEY, "date_gmt").agg(avg("ozone_ppb").alias("own_level")),
    )
    sites, daily_means = run_concurrently(
        gases.sparkSession, (partial(materialize, scan) for scan in scans)
    )
    # Including the date in the join key reduces skew when one site is the neighbour of many others.
    return (
        join_skew_aware(
            daily_means,
            find_nearest_other_sites(sites, radius_km, num_neighbours),
            SITE_KEY,
        )
        .join(
            daily_means.toDF(*NEIGHBOUR_KEYS, "date_gmt", "level"),
            [*NEIGHBOUR_KEYS, "date_gmt"],
        )
        .groupBy(*SITE_KEY, "date_gmt", "own_level")
        .agg(avg("level").alias("neighbour_level"))
        .groupBy(*SITE_KEY, year("date_gmt").alias("extracted_year"))
        .agg(
            count("*").cast("int").alias("shared_days"),
            avg("own_level").alias("own_mean"),
            avg("neighbour_level").alias("neighbour_mean"),
        )
    )


def interpolate_grid(gases: DataFrame, radius_km: float = 50) -> DataFrame:
    """Interpolate annual ozone onto a quarter-degree grid by inverse squared distance weighting within `radius_km`.

    Distances are clamped to at least 1 km so that a site on a grid point does not dominate the weights.
    """
    partial_sums = materialize(
        filter_ozone(gases, "date_gmt")
        .groupBy(*SITE_KEY, *COORDINATE_COLUMNS, "extracted_year")
        .agg(count("*").alias("rows"), F.sum("ozone_ppb").alias("total"))
    )
    sites = resolve_site_positions(
        partial_sums.groupBy(*SITE_KEY, *COORDINATE_COLUMNS).agg(
            F.sum("rows").alias("pair_rows")
        )
    )
    annual_means = partial_sums.groupBy(*SITE_KEY, "extracted_year").agg(
        (F.sum("total") / F.sum("rows")).alias("level")
    )
    positions = (
        annual_means.join(sites, list(SITE_KEY))
        .groupBy(*COORDINATE_COLUMNS, "extracted_year")
        .agg(count("*").alias("sites"), F.sum("level").alias("levels"))
    )
    weight = greatest("distance_km", lit(1.0)) ** -2
    return (
        _with_grid_points(positions, radius_km)
        .groupBy("extracted_year", *_GRID_POINT_KEYS)
        .agg(
            F.sum("sites").alias("sites"),
            (F.sum(weight * col("levels")) / F.sum(weight * col("sites"))).alias(
                "ozone_ppb"
            ),
        )
    )


def _with_grid_points(positions: DataFrame, radius_km: float) -> DataFrame:
    """Explode each position into one row per grid point within `radius_km`, checking only its bounding box."""
    latitude, longitude = (col(name).cast("double") for name in COORDINATE_COLUMNS)
    radius_rad = radius_km / EARTH_RADIUS_KM
    lat_bound = 90 * POINTS_PER_DEGREE
    lon_bound = 180 * POINTS_PER_DEGREE

    south = greatest(
        floor((latitude - math.degrees(radius_rad)) * POINTS_PER_DEGREE),
        lit(-lat_bound),
    )
    north = least(
        ceil((latitude + math.degrees(radius_rad)) * POINTS_PER_DEGREE), lit(lat_bound)
    )
    contains_pole = F.abs(latitude) + math.degrees(radius_rad) >= 90
    half_width = when(contains_pole, 180).otherwise(
        degrees(asin(math.sin(radius_rad) / cos(radians(latitude))))
    )
    west = floor((longitude - half_width) * POINTS_PER_DEGREE)
    east = least(
        ceil((longitude + half_width) * POINTS_PER_DEGREE), west + 2 * lon_bound - 1
    )

    return (
        positions.withColumn(
            "lat_index", explode(sequence(south, north).cast("array<int>"))
        )
        .withColumn("lon_index", explode(sequence(west, east).cast("array<int>")))
        .withColumn(
            "lon_index",
            pmod(col("lon_index") + lon_bound, lit(2 * lon_bound)) - lon_bound,
        )
        .withColumn(
            "distance_km",
            distance_km(
                latitude,
                longitude,
                *(col(name) / POINTS_PER_DEGREE for name in _GRID_POINT_KEYS)
            ),
        )
        .filter(col("distance_km") <= radius_km)
    )
