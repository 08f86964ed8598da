"""File-level lineage for the wide mart, used to assess the impact of a bad raw file or trace a figure to its source."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from plumehouse.errors import IntegrityError
from plumehouse.functions.clock import gmt_month
from plumehouse.functions.values import all_present
from plumehouse.operators.joins import union_all
from plumehouse.plans.ingest.typed_feeds import read_feeds_with_file_path
from plumehouse.plans.warehouse.end_to_end import Layers, build_all_layers
from plumehouse.plans.warehouse.facts import (
    LOOKUP_DIMENSIONS,
    build_facts,
    build_key_lookups,
)
from plumehouse.plans.warehouse.marts import with_mart_columns
from plumehouse.plans.warehouse.members import take_census
from plumehouse.plans.warehouse.observations import get_dated_observations
from plumehouse.sources.tables import Table


def build_with_lineage(spark: SparkSession, raw_dir: str, out_dir: str) -> Table:
    """Build all layers in `out_dir`, along with the lineage links from raw files to wide mart partitions."""
    return write_lineage_links(
        build_all_layers(spark, raw_dir, out_dir, years_per_step=None)
    )


def write_lineage_links(layers: Layers) -> Table:
    """Write `source_lines` and `mart_rows` per file and partition. Fails unless they reconcile with the stored mart.

    Lines with the same file, month and lookup keys contribute the same number of rows to the same partitions, so
    only one representative per group goes through the load and mart joins, weighted by the group's line count.
    """
    mart = layers.marts.metrics
    links = layers.marts.file_links
    observations = get_dated_observations(read_feeds_with_file_path(layers.feeds))
    group_key = struct(
        "file_path",
        gmt_month(),
        *(name for dimension in LOOKUP_DIMENSIONS for name in dimension.lookup_on),
    )
    groups = observations.filter(all_present("combined_datetime")).groupBy(
        "load_year", group_key.alias("alike")
    )
    representatives = groups.agg(
        count("*").alias("lines"), F.min("combined_datetime").alias("combined_datetime")
    )
    representatives = representatives.selectExpr(
        "*",
        "alike.*",
        "string(NULL) AS units_of_measure",
        "string(NULL) AS uncertainty",
    )
    with take_census(observations) as census:
        facts = build_facts(
            representatives,
            census.years,
            build_key_lookups(census),
            carried=["alike", "lines"],
        )
        partition_counts = (
            with_mart_columns(layers.warehouse, facts)
            .groupBy("alike", "lines", *mart.partition_by)
            .count()
        )
        links.overwrite(
            partition_counts.groupBy("alike.file_path", *mart.partition_by).agg(
                F.sum("lines").alias("source_lines"),
                F.sum(col("lines") * col("count")).alias("mart_rows"),
            )
        )
    reconcile_lineage_links(links, mart)
    return links


def reconcile_lineage_links(links: Table, mart: Table) -> None:
    """Raise `IntegrityError` unless the links' `mart_rows` sum to the mart's row count in every partition."""
    signed_counts = union_all(
        [
            links.read(),
            mart.read().select(*mart.partition_by, lit(-1).alias("mart_rows")),
        ]
    )
    mismatch_count = (
        signed_counts.groupBy(*mart.partition_by)
        .agg(F.sum("mart_rows").alias("gap"))
        .filter("gap != 0")
        .count()
    )
    if mismatch_count:
        raise IntegrityError(
            f"the links to raw files do not add up in {mismatch_count} partitions of the wide mart"
        )
