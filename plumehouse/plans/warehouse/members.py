"""Extract dimension members from observations.

Running one DISTINCT per dimension would scan a feed six times. Instead, a single aggregation reduces it to
`descriptions`: the distinct combinations of site, parameter, method, unit and uncertainty, a few per instrument and
year. Five dimensions are derived from those. The time dimension uses a separate scan over different columns.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from plumehouse.plans.warehouse.model import (
    CALENDAR_FIELDS,
    DATETIME,
    DIMENSIONS,
    LOCATION,
    Dimension,
)
from plumehouse.plans.warehouse.observations import (
    SITE_YEAR_KEYS,
    select_modal_coordinates,
)
from plumehouse.schemas import PLACE_NAME_COLUMNS
from plumehouse.session import run_concurrently
from plumehouse.sources.scratch import materialize, temporary_folder

NON_TIME_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if dimension is not DATETIME
)


def describe(observations: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Return the `row_count` for each `load_year` and combination of the given dimensions' attributes."""
    attributes = (
        name
        for dimension in dimensions
        for name in dimension.attributes
        if name not in CALENDAR_FIELDS
    )
    return observations.groupBy("load_year", *attributes).agg(
        count("*").alias("row_count")
    )


def extract_members(descriptions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return a dimension's distinct members per `load_year`, without keys. Nulls are treated like any other value.

    Locations combine each of a site's place name variants with each of its modal coordinate pairs; `tied_pairs` holds
    the number of such pairs. For the time dimension, `descriptions` must be aggregated on that dimension alone.
    """
    if dimension is LOCATION:
        tied_pairs = count("*").over(Window.partitionBy(*SITE_YEAR_KEYS))
        coordinates = select_modal_coordinates(descriptions).withColumn(
            "tied_pairs", tied_pairs
        )
        return get_place_name_variants(descriptions).join(
            coordinates, list(SITE_YEAR_KEYS), "left"
        )
    if dimension is DATETIME:
        return descriptions.withColumns(
            {
                name: extract("combined_datetime")
                for name, (_, extract) in CALENDAR_FIELDS.items()
            }
        )
    return descriptions.select("load_year", *dimension.identity).distinct()


def get_place_name_variants(descriptions: DataFrame) -> DataFrame:
    """Return the distinct state and county names per site and year."""
    return descriptions.select(*SITE_YEAR_KEYS, *PLACE_NAME_COLUMNS).distinct()


@dataclass(frozen=True)
class ObservationProfile:
    """Observation counts by attribute combination, timestamp and year, backed by files in `folder`."""

    folder: str
    descriptions: DataFrame
    instants: DataFrame
    rows_by_year: dict[int, int]

    @property
    def years(self) -> list[int]:
        return sorted(self.rows_by_year)

    def members(self, dimension: Dimension) -> DataFrame:
        return extract_members(
            self.instants if dimension is DATETIME else self.descriptions, dimension
        )


@contextmanager
def take_census(observations: DataFrame) -> Iterator[ObservationProfile]:
    """Profile the observations' dimension values. The profile is only readable until the context exits."""
    spark = observations.sparkSession
    with temporary_folder(spark, "census") as folder:
        scans = (
            partial(
                materialize,
                describe(observations, *NON_TIME_DIMENSIONS),
                f"{folder}/descriptions",
            ),
            partial(_count_timestamps, observations, f"{folder}/instants"),
        )
        descriptions, (timestamp_counts, rows_by_year) = run_concurrently(spark, scans)
        yield ObservationProfile(folder, descriptions, timestamp_counts, rows_by_year)


def _count_timestamps(
    observations: DataFrame, path: str
) -> tuple[DataFrame, dict[int, int]]:
    timestamp_counts = materialize(describe(observations, DATETIME), path)
    return timestamp_counts, dict(
        timestamp_counts.groupBy("load_year").agg(F.sum("row_count")).dropna().collect()
    )
