"""Site-level and regional episodes in which a gas exceeds its hourly limit."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, struct

from plumehouse.functions.clock import gmt_hour, hours_to_timestamp
from plumehouse.functions.geo import has_usable_position
from plumehouse.operators.components import with_components, with_node_ids
from plumehouse.operators.joins import join_skew_aware
from plumehouse.operators.series import find_consecutive_runs
from plumehouse.plans.readings import find_exceedances
from plumehouse.schemas import SITE_KEY

CELLS_PER_DEGREE = 2

_CELL_DAY_KEYS = ("date_gmt", "lat_cell", "lon_cell")

# Adjacency is symmetric, so each cell-day only checks the 13 of its 26 neighbours that sort after it.
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset
    for offset in product((-1, 0, 1), repeat=len(_CELL_DAY_KEYS))
    if offset > (0, 0, 0)
]


def find_site_episodes(gases: DataFrame, limits: DataFrame) -> DataFrame:
    """Find runs of consecutive exceedance hours per site and gas, with their duration and peak ratio."""
    series_keys = (*SITE_KEY, "parameter_code")
    hourly_peaks = (
        find_exceedances(gases, limits, *SITE_KEY, "date_gmt", "time_gmt")
        .groupBy(*series_keys, "extracted_year", gmt_hour().alias("hour"))
        .agg(F.max("ratio").alias("peak_ratio"))
    )
    return find_consecutive_runs(
        hourly_peaks, series_keys, "hour", "extracted_year", peaks=["peak_ratio"]
    ).select(
        *series_keys,
        hours_to_timestamp(col("first")).alias("first_hour"),
        hours_to_timestamp(col("last")).alias("last_hour"),
        col("length").cast("int").alias("hours"),
        "peak_ratio",
    )


def find_regional_episodes(gases: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each half-degree grid cell and day with an exceedance, with the start, end and size of its episode.

    An episode is a connected component of one gas's cell-days, which are adjacent if at most a cell and a day apart.
    """
    cell_indices = (
        floor(col(coordinate).cast("double") * CELLS_PER_DEGREE).cast("int").alias(name)
        for coordinate, name in (("latitude", "lat_cell"), ("longitude", "lon_cell"))
    )
    geolocated_exceedances = find_exceedances(gases, limits, "date_gmt").filter(
        has_usable_position()
    )
    # Assigning node IDs in time order keeps most of an episode's cell-days in the same partition.
    nodes = with_node_ids(
        geolocated_exceedances.select("parameter_code", "date_gmt", *cell_indices)
        .distinct()
        .orderBy("parameter_code", *_CELL_DAY_KEYS)
    )
    neighbours = nodes.withColumn(
        "step", explode(lit([list(offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS]))
    ).select(
        "parameter_code",
        *(
            (col(name) + col("step")[axis]).alias(name)
            for axis, name in enumerate(_CELL_DAY_KEYS)
        ),
        col("node").alias("other"),
    )
    labelled_nodes = with_components(
        nodes, nodes.join(neighbours, ["parameter_code", *_CELL_DAY_KEYS])
    )
    episodes = labelled_nodes.groupBy("component").agg(
        F.min(struct(*_CELL_DAY_KEYS)).alias("start"),
        F.max("date_gmt").alias("end_date"),
        count("*").alias("cell_days"),
    )
    return join_skew_aware(labelled_nodes, episodes, ["component"]).select(
        "parameter_code",
        *_CELL_DAY_KEYS,
        col("start.date_gmt").alias("start_date"),
        col("start.lat_cell").alias("start_lat_cell"),
        col("start.lon_cell").alias("start_lon_cell"),
        "end_date",
        "cell_days",
    )
