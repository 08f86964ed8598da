"""Incremental batch loading of the warehouse, with small-file compaction.

Each batch writes its own fact partition in each of its years, and replaying the batch overwrites those partitions.
Compacting a year leaves a single partition, marked `compacted` and labelled with the last batch ID it contains;
replaying any batch up to that ID skips the year.
"""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from plumehouse.functions.keys import strict_key
from plumehouse.functions.values import finite
from plumehouse.operators.dealing import plan_write_batches
from plumehouse.operators.joins import union_all
from plumehouse.plans.warehouse.facts import with_hashed_keys
from plumehouse.plans.warehouse.members import ObservationProfile, take_census
from plumehouse.plans.warehouse.model import (
    DATETIME,
    DIMENSIONS,
    FACT_TABLE,
    FACT_KEY,
    LOCATION,
    Dimension,
    Warehouse,
)
from plumehouse.plans.warehouse.strict_load import (
    STRICT_FACT_IDENTITY,
    merge_unseen_members,
    strict_keys,
    timed_observations,
)
from plumehouse.session import run_concurrently
from plumehouse.sources.compaction import Compaction, is_compact
from plumehouse.sources.filesystem import FileSystem

FILES_BEFORE_COMPACTING = 32

_PARTITION_COLUMNS = {
    "extracted_year": "int",
    "compacted": "boolean",
    "batch_id": "bigint",
}
_YEAR_PARTITION_PATTERN = r"/extracted_year=(-?\d+)"


def get_continuous_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder, fact_partitions=_PARTITION_COLUMNS)


def load_batch(warehouse: Warehouse, readings: DataFrame, batch_id: int) -> None:
    """Insert the batch's new dimension members, write one fact per reading, and compact small files where needed."""
    _finish_compactions(warehouse)
    skipped_years = [
        year
        for year, last_id in _get_last_batch_ids(warehouse, compacted="true").items()
        if last_id >= batch_id
    ]
    observations = timed_observations(readings).filter(
        ~col("extracted_year").isin(skipped_years)
    )
    with take_census(observations) as census:
        merge_unseen_members(warehouse, census)
        year_groups = plan_write_batches(warehouse.spark, census.rows_by_year)
        fact_dfs = (
            _build_batch_facts(observations, batch_id, years, census)
            for years in year_groups
        )
        run_concurrently(
            warehouse.spark,
            (partial(warehouse.fact.replace_partitions, df) for df in fact_dfs),
        )
    warehouse.fact.create_if_absent()
    compact(warehouse, FILES_BEFORE_COMPACTING)


def compact(warehouse: Warehouse, files_allowed: int = 1) -> None:
    """Compact each fact year and dimension that has too many small files. Must not run concurrently with a load."""
    warehouse.require_own_layout()
    _finish_compactions(warehouse)

    def compact_if_needed(compaction: Compaction, **partition_values: object) -> None:
        file_count, size_bytes = compaction.table.usage()
        if file_count > files_allowed and not is_compact(file_count, size_bytes):
            compaction.run(**partition_values)

    year_tasks = (
        partial(
            compact_if_needed,
            _get_year_compaction(warehouse, year),
            compacted=True,
            batch_id=last_id,
        )
        for year, last_id in _get_last_batch_ids(warehouse, compacted="false").items()
    )
    dimension_tasks = (
        partial(compact_if_needed, _get_dimension_compaction(warehouse, dimension))
        for dimension in DIMENSIONS
    )
    run_concurrently(warehouse.spark, [*year_tasks, *dimension_tasks])


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read all facts, even after an interrupted compaction."""
    unfinished_years = _find_unfinished_compaction_years(warehouse)
    unaffected = warehouse.fact.read().filter(
        ~col("extracted_year").isin(unfinished_years)
    )
    recovered = (
        _get_year_compaction(warehouse, year)
        .read()
        .withColumn("extracted_year", lit(year))
        for year in unfinished_years
    )
    return union_all([unaffected, *recovered]).drop("compacted", "batch_id")


def read_members(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Read all members of a dimension, even after an interrupted compaction."""
    return _get_dimension_compaction(warehouse, dimension).read()


def describe_years(warehouse: Warehouse) -> DataFrame:
    """Return summary statistics for each year's facts."""
    value = finite("sample_measurement")
    return (
        read_facts(warehouse)
        .groupBy("extracted_year")
        .agg(
            count("*").alias("facts"),
            count(value).alias("measured"),
            F.max(value).alias("max_value"),
            count_distinct(LOCATION.key).alias("locations"),
            count_distinct(DATETIME.key).alias("instants"),
        )
    )


def count_files_by_year(warehouse: Warehouse) -> DataFrame:
    """Return the number of fact `files` and their total size in `bytes` for each year."""
    files = warehouse.fact.files()
    return files.groupBy("extracted_year").agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def _build_batch_facts(
    observations: DataFrame, batch_id: int, years: list[int], census: ObservationProfile
) -> DataFrame:
    """Build the batch's facts for `years`. A single year uses literal partition values, which avoids a sort on write."""
    year = lit(years[0]) if len(years) == 1 else col("extracted_year")
    partition_values = {
        "extracted_year": year,
        "compacted": lit(False),
        "batch_id": lit(batch_id),
    }
    batch = observations.filter(col("extracted_year").isin(years)).withColumns(
        partition_values
    )
    key_exprs = {
        dimension: strict_key(*dimension.identity)
        for dimension in DIMENSIONS
        if dimension is not LOCATION
    }
    keyed = with_hashed_keys(batch, key_exprs, years, census)
    return keyed.withColumns(
        {FACT_KEY: strict_key(*STRICT_FACT_IDENTITY), **strict_keys(LOCATION)}
    )


def _get_year_compaction(warehouse: Warehouse, year: int) -> Compaction:
    return Compaction(
        warehouse.fact.partition(year),
        f"{warehouse.folder}/spare/{FACT_TABLE}/extracted_year={year}",
    )


def _get_dimension_compaction(warehouse: Warehouse, dimension: Dimension) -> Compaction:
    return Compaction(
        warehouse.dimension(dimension), f"{warehouse.folder}/spare/{dimension.name}"
    )


def _finish_compactions(warehouse: Warehouse) -> None:
    year_compactions = (
        _get_year_compaction(warehouse, year)
        for year in _find_unfinished_compaction_years(warehouse)
    )
    for compaction in (
        *year_compactions,
        *(_get_dimension_compaction(warehouse, dimension) for dimension in DIMENSIONS),
    ):
        compaction.finish()


def _find_unfinished_compaction_years(warehouse: Warehouse) -> list[int]:
    paths = FileSystem(warehouse.spark, warehouse.folder).glob(
        f"{warehouse.folder}/spare/{FACT_TABLE}/*/rows-*"
    )
    return [
        int(re.search(rf"{_YEAR_PARTITION_PATTERN}/rows-\d+$", path)[1])
        for path in paths
    ]


def _get_last_batch_ids(warehouse: Warehouse, compacted: str) -> dict[int, int]:
    """Return the highest batch ID per year among the partitions with the given `compacted` value."""
    folders = FileSystem(warehouse.spark, warehouse.folder).glob(
        f"{warehouse.fact.path}/*/compacted={compacted}/*=*"
    )
    matches = (
        re.search(rf"{_YEAR_PARTITION_PATTERN}/compacted=\w+/batch_id=(\d+)$", folder)
        for folder in folders
    )
    return dict(sorted((int(match[1]), int(match[2])) for match in matches))
