"""Full rebuild of the star schema in one run, with generated integer keys and lower-precision coordinates.

Integer keys make the fact table much smaller, but they are only valid within the run that generated them, so
every run overwrites all seven tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from plumehouse.operators.joins import broadcast_if_small, repeat_rows
from plumehouse.plans.warehouse.dimensions import join_dimension_attributes
from plumehouse.plans.warehouse.members import ObservationProfile, take_census
from plumehouse.plans.warehouse.model import (
    DATETIME,
    DIMENSIONS,
    FACT_KEY,
    LOCATION,
    METHOD,
    PARAMETER,
    UNCERTAINTY,
    UNIT,
    Dimension,
    Warehouse,
)
from plumehouse.plans.warehouse.observations import cleanse
from plumehouse.schemas import PLACE_NAME_COLUMNS, SITE_KEY
from plumehouse.session import run_concurrently

COORDINATE_DECIMALS = 2

_RESOLVED_ATTRIBUTES = {
    LOCATION: tuple(LOCATION.attributes),
    **{
        dimension: dimension.identity
        for dimension in (PARAMETER, METHOD, UNIT, UNCERTAINTY, DATETIME)
    },
}


def get_rebuild_warehouse(
    spark: SparkSession, folder: str, schema: str | None = None
) -> Warehouse:
    """Return a warehouse with integer keys and an unpartitioned fact table."""
    return Warehouse(spark, folder, schema, key_type="bigint", fact_partitions={})


def rebuild(readings: DataFrame, folder: str, schema: str | None = None) -> Warehouse:
    """Rebuild the star schema in `folder` from `readings`, processed as a single batch regardless of date.

    Generated IDs can change when a plan is recomputed, so each dimension is written first and the facts look up
    their keys in the stored tables.
    """
    warehouse = get_rebuild_warehouse(readings.sparkSession, folder, schema)
    warehouse.require_own_layout()
    observations = cleanse(readings, COORDINATE_DECIMALS).withColumn(
        "load_year", lit(0)
    )

    with take_census(observations) as census:
        # Truncate first so that an interrupted run cannot leave old facts referencing regenerated dimension keys.
        if warehouse.fact.exists():
            warehouse.fact.truncate()
        lookups = run_concurrently(
            warehouse.spark,
            (partial(_store, warehouse, census, dim) for dim in DIMENSIONS),
        )
    facts = observations
    for dimension, lookup in zip(DIMENSIONS, lookups):
        facts = facts.join(lookup, list(dimension.lookup_on), "left")
    warehouse.fact.overwrite(facts.withColumn(FACT_KEY, monotonically_increasing_id()))
    warehouse.sync_catalog()
    return warehouse


def resolve_facts(warehouse: Warehouse) -> DataFrame:
    """Return every stored fact with its six foreign keys resolved to dimension attributes."""
    facts = join_dimension_attributes(
        warehouse, warehouse.fact.read(), _RESOLVED_ATTRIBUTES, "left"
    )
    attribute_columns = (
        name for attributes in _RESOLVED_ATTRIBUTES.values() for name in attributes
    )
    return facts.select(FACT_KEY, "sample_measurement", *attribute_columns)


def _store(
    warehouse: Warehouse, census: ObservationProfile, dimension: Dimension
) -> DataFrame:
    """Overwrite a dimension using newly generated surrogate keys, and return the key lookup to join readings to."""
    table = warehouse.dimension(dimension)
    generated_columns = {
        dimension.key: monotonically_increasing_id(),
        "load_year": lit(None),
    }
    table.overwrite(census.members(dimension).withColumns(generated_columns))
    members = table.read()
    if dimension is LOCATION:
        # A reading is repeated once per tied coordinate pair, and each copy joins to all of its site's locations.
        tied_pairs = count("*").over(Window.partitionBy(*SITE_KEY, *PLACE_NAME_COLUMNS))
        members = repeat_rows(
            members.withColumn("tied_pairs", tied_pairs), col("tied_pairs")
        )
    return broadcast_if_small(members.select(*dimension.lookup_on, dimension.key))
