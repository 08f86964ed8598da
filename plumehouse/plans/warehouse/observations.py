"""Cleanse readings into warehouse observations and compute each site's modal coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from plumehouse.functions.clock import gmt_timestamp
from plumehouse.functions.values import all_present, round_float
from plumehouse.operators.joins import broadcast_if_small, join_null_safe
from plumehouse.operators.ranking import select_most_frequent
from plumehouse.schemas import COORDINATE_COLUMNS, PLACE_NAME_COLUMNS, SITE_KEY
from plumehouse.sources.scratch import materialize

COORDINATE_DECIMALS = 5
SITE_YEAR_KEYS = ("load_year", *SITE_KEY)

_PASSTHROUGH_COLUMNS = (
    *SITE_KEY,
    "parameter_code",
    "parameter_name",
    "sample_measurement",
    "units_of_measure",
    "uncertainty",
    "method_type",
    "method_code",
    "method_name",
    *PLACE_NAME_COLUMNS,
)


def cleanse(readings: DataFrame, decimals: int = COORDINATE_DECIMALS) -> DataFrame:
    """Drop readings without a state code, round the coordinates, and add `load_year` and `combined_datetime`."""
    return readings.filter(all_present("state_code")).withColumns(
        {
            "load_year": col("extracted_year"),
            "combined_datetime": gmt_timestamp(),
            **{name: round_float(name, decimals) for name in COORDINATE_COLUMNS},
        }
    )


def get_dated_observations(readings: DataFrame) -> DataFrame:
    """Return the cleansed readings that have a date. Undated readings are excluded from every yearly load."""
    return cleanse(readings.filter(all_present("date_gmt")))


def count_coordinate_pairs(observations: DataFrame) -> DataFrame:
    """Count observations per site, year and rounded coordinate pair, as `row_count`."""
    return observations.groupBy(*SITE_YEAR_KEYS, *COORDINATE_COLUMNS).agg(
        count("*").alias("row_count")
    )


def select_modal_coordinates(counts: DataFrame) -> DataFrame:
    """Return the most frequent coordinate pair per site and year, weighted by `row_count`. Keeps all tied pairs."""
    pairs = counts.filter(all_present(*SITE_KEY)).groupBy(
        *SITE_YEAR_KEYS, *COORDINATE_COLUMNS
    )
    return select_most_frequent(
        pairs.agg(F.sum("row_count").alias("pair_rows")), SITE_YEAR_KEYS, "pair_rows"
    ).drop("pair_rows")


def with_modal_coordinates(readings: DataFrame) -> DataFrame:
    """Return observations with their coordinates replaced by the site's modal pair. Ties yield one row per pair."""
    observations = get_dated_observations(readings)
    modal_pairs = broadcast_if_small(
        materialize(select_modal_coordinates(count_coordinate_pairs(observations)))
    )
    enriched = observations.drop(*COORDINATE_COLUMNS).join(
        modal_pairs, list(SITE_YEAR_KEYS), "left"
    )
    return enriched.select(
        *_PASSTHROUGH_COLUMNS,
        "extracted_year",
        "combined_datetime",
        *COORDINATE_COLUMNS,
    )


def summarise_modal_coordinates(readings: DataFrame) -> DataFrame:
    """Report the modal coordinate pairs per site and year, with row counts and a `preferred` tie-break flag.

    Readings with a null county or site number are grouped too, so the report accounts for every observation.
    """
    pair_counts = count_coordinate_pairs(
        get_dated_observations(readings)
    ).withColumnRenamed("row_count", "pair_rows")
    nulls_last_key = struct(
        *(part for name in COORDINATE_COLUMNS for part in (isnull(name), col(name)))
    )
    # Aggregate twice to avoid skew: a window would send all the pairs of a noisy site to a single task.
    ties = pair_counts.groupBy(*SITE_YEAR_KEYS, "pair_rows").agg(
        count("*").alias("pairs"), F.min(nulls_last_key).alias("smallest")
    )
    site_stats = ties.groupBy(*SITE_YEAR_KEYS).agg(
        F.sum(col("pair_rows") * col("pairs")).alias("site_rows"),
        F.max(struct("pair_rows", "pairs", "smallest")).alias("top"),
    )
    modal_pairs = join_null_safe(
        pair_counts,
        site_stats.select(*SITE_YEAR_KEYS, "site_rows", "top.*"),
        [*SITE_YEAR_KEYS, "pair_rows"],
    )
    return modal_pairs.select(
        col("load_year").alias("extracted_year"),
        *SITE_KEY,
        *COORDINATE_COLUMNS,
        "pair_rows",
        "site_rows",
        col("pairs").cast("int").alias("tied_pairs"),
        nulls_last_key.eqNullSafe(col("smallest")).alias("preferred"),
    )
