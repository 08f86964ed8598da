"""Warehouse jobs that run on the tables in a data directory. Each job builds its own warehouse."""

import zlib
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plumehouse.operators.joins import union_all
from plumehouse.plans.ingest.typed_feeds import write_by_year
from plumehouse.plans.readings import of_years
from plumehouse.plans.warehouse import (
    history,
    observations,
    rebuild,
    serving,
    yearly_load,
)
from plumehouse.plans.warehouse.dimensions import maintain_dimension
from plumehouse.plans.warehouse.drills import run_reset_drill, run_restart_drill
from plumehouse.plans.warehouse.end_to_end import build_all_layers
from plumehouse.plans.warehouse.lineage import build_with_lineage
from plumehouse.plans.warehouse.model import (
    DATETIME,
    FACT_COLUMNS,
    LOCATION,
    METHOD,
    PARAMETER,
    UNCERTAINTY,
    UNIT,
    Dimension,
    Marts,
    Warehouse,
)
from plumehouse.plans.warehouse.publishing import profile_published_columns, publish
from plumehouse.plans.warehouse.reconciliation import (
    count_mart_outcomes,
    reconcile_load,
)
from plumehouse.session import run_concurrently
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.line_archive import restored_files, with_archived_paths
from plumehouse.sources.scratch import new_folder


def observations_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed readings of both feeds, each with its timestamp and its site's modal coordinates."""
    return observations.with_modal_coordinates(Dataset(spark, data_dir).readings())


def site_coordinate_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent coordinate pairs per site and year."""
    return observations.summarise_modal_coordinates(Dataset(spark, data_dir).readings())


def dim_location_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after all yearly merges. A site keeps its first year's coordinates and names."""
    return _build_dimension(spark, data_dir, LOCATION)


def dim_parameter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter dimension after all yearly merges. A code keeps its first year's names."""
    return _build_dimension(spark, data_dir, PARAMETER)


def dim_method_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the method dimension after all yearly merges: each distinct combination of type, code and name."""
    return _build_dimension(spark, data_dir, METHOD)


def dim_datetime_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension after all yearly merges: each distinct timestamp with its calendar fields."""
    return _build_dimension(spark, data_dir, DATETIME)


def dim_unit_uncertainty_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the unit and uncertainty dimensions after all yearly merges."""

    def build_labelled_dimension(dimension: Dimension) -> DataFrame:
        members = _build_dimension(spark, data_dir, dimension).toDF(
            "surr_key", "member_value", "load_year"
        )
        return members.select(lit(dimension.name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark,
            (
                partial(build_labelled_dimension, dimension)
                for dimension in (UNIT, UNCERTAINTY)
            ),
        )
    )


def star_load_year(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Write one year to the year-partitioned feeds, load it into an empty warehouse, and return its facts."""
    feeds = write_by_year(
        Dataset(spark, data_dir), new_folder(spark, "typed-feeds"), [year]
    )
    warehouse = _create_warehouse(spark)
    yearly_load.load_year(warehouse, feeds.readings(), year)
    return warehouse.fact.read().select(*FACT_COLUMNS)


def star_load_resume(
    spark: SparkSession, data_dir: str, stop_in_year: int = 2021
) -> DataFrame:
    """Recovery drill: interrupt a backfill between a year's dimension merge and fact write, then rerun it twice."""
    return run_restart_drill(
        _create_warehouse(spark), Dataset(spark, data_dir).readings(), stop_in_year
    )


def warehouse_reset_and_reload(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Set up, load a year, set up again and reload it; return each table's row count after each of the four stages."""
    warehouse = Warehouse(
        spark,
        new_folder(spark, "warehouse"),
        _get_schema_name("drill_warehouse", data_dir),
    )
    marts = Marts(
        spark, new_folder(spark, "marts"), _get_schema_name("drill_marts", data_dir)
    )
    return run_reset_drill(warehouse, marts, Dataset(spark, data_dir).readings(), year)


def star_rebuild_generated_keys(
    spark: SparkSession, data_dir: str, gas_year: int = 2020
) -> DataFrame:
    """Rebuild the schema with integer keys from one year of gases and all weather, and return the resolved facts."""
    return rebuild.resolve_facts(_rebuild_warehouse(spark, data_dir, gas_year))


def csv_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer from the archived CSV files and return a per-county overview of the marts."""
    with restored_files(Dataset(spark, data_dir).feed_lines()) as raw_dir:
        return serving.get_county_overview(
            build_all_layers(spark, raw_dir, new_folder(spark, "layers")).marts
        )


def raw_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer from the archived CSV files and return the lineage from files to mart partitions."""
    lines = Dataset(spark, data_dir).feed_lines()
    with restored_files(lines) as raw_dir:
        lineage_table = build_with_lineage(spark, raw_dir, new_folder(spark, "layers"))
    *group_keys, source_lines_col, mart_rows_col = lineage_table.columns
    totals = (F.sum(name).alias(name) for name in (source_lines_col, mart_rows_col))
    return (
        with_archived_paths(lineage_table.read(), lines)
        .groupBy(*group_keys)
        .agg(*totals)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's source row count with its fact row count, step by step."""
    return reconcile_load(Dataset(spark, data_dir).readings())


def mart_reading_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per year and parameter that reach the dashboards, and the rest by exclusion reason."""
    return count_mart_outcomes(Dataset(spark, data_dir).readings())


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all years into the versioned location dimension, and return it."""
    table = history.get_history_table(spark, new_folder(spark, "warehouse"))
    history.update_history(table, Dataset(spark, data_dir).readings())
    return table.read()


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_folder(spark, "warehouse"))


def _load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_warehouse(spark)
    yearly_load.backfill(
        warehouse, Dataset(spark, data_dir).readings(), years_per_step=None
    )
    return warehouse


def _rebuild_warehouse(spark: SparkSession, data_dir: str, gas_year: int) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    readings = of_years(dataset.gases(), [gas_year]).unionByName(dataset.weather())
    return rebuild.rebuild(readings, new_folder(spark, "warehouse"))


def _get_schema_name(layer: str, data_dir: str) -> str:
    """Return a deterministic schema name per layer and data directory, so that reruns add no catalog entries."""
    return f"{layer}_{zlib.crc32(data_dir.encode()):08x}"


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return maintain_dimension(
        _create_warehouse(spark), dimension, Dataset(spark, data_dir).readings()
    ).read()
