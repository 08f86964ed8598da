"""Approximate distinct site-hour counts from persisted HyperLogLog sketches, mergeable in any combination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    xxhash64,
)

from plumehouse.functions.clock import gmt_hour
from plumehouse.plans.readings import filter_measured
from plumehouse.schemas import SITE_KEY
from plumehouse.sources.tables import Table

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

_SKETCH_KEYS = ("extracted_year", "state_code", "parameter_code")


def get_sketch_table(spark: SparkSession, folder: str) -> Table:
    """Return the table holding one site-hour sketch and exact reading count per year, state and parameter."""
    columns = {
        **dict.fromkeys(_SKETCH_KEYS, "int"),
        "readings": "bigint",
        "sketch": "binary",
    }
    return Table(spark, f"{folder}/site_hour_sketches", columns, ["extracted_year"])


def write_sketches(sketch_table: Table, readings: DataFrame) -> None:
    """Overwrite the sketch partitions for the years in `readings`, leaving other years unchanged."""
    sketches = (
        filter_measured(readings, *SITE_KEY, "parameter_code", "date_gmt", "time_gmt")
        .withColumn("site_hour", xxhash64(*SITE_KEY, gmt_hour()))
        .groupBy(*_SKETCH_KEYS)
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("site_hour", SKETCH_BITS).alias("sketch"),
        )
    )
    sketch_table.replace_partitions(sketch_table.clustered(sketches))


def estimate_coverage(sketch_table: Table) -> DataFrame:
    """Return reading counts and estimated site-hours, cubed by state and parameter. A null key means "all"."""
    merged = (
        sketch_table.read()
        .cube("state_code", "parameter_code")
        .agg(
            F.sum("readings").alias("readings"), hll_union_agg("sketch").alias("sketch")
        )
    )
    # An unmerged sketch's estimate depends on insertion order. Union each sketch with itself so that the
    # estimate depends only on the set of site-hours.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged.withColumn("site_hours", estimate).drop("sketch")
