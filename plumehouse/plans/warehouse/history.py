"""Type 2 slowly changing location dimension, tracking the coordinate and name changes that `dim_location` ignores."""

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from plumehouse.functions.values import all_present
from plumehouse.operators.joins import union_all
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.plans.warehouse.members import describe
from plumehouse.plans.warehouse.model import LOCATION
from plumehouse.plans.warehouse.observations import (
    SITE_YEAR_KEYS,
    get_dated_observations,
)
from plumehouse.schemas import (
    COORDINATE_COLUMNS,
    PLACE_NAME_COLUMNS,
    SITE_KEY,
    get_feed_column_types,
)
from plumehouse.sources.keyed import KeyedTable
from plumehouse.sources.scratch import staged
from plumehouse.sources.tables import Table

TRACKED_COLUMNS = (*COORDINATE_COLUMNS, *PLACE_NAME_COLUMNS)


def get_history_table(spark: SparkSession, folder: str) -> Table:
    """Return the history table, which has one row per site and version.

    `valid_to_year` is the first year of the next version, or null for the current version.
    """
    columns = {
        **get_feed_column_types(*SITE_KEY),
        "version_no": "int",
        **get_feed_column_types(*TRACKED_COLUMNS),
        "valid_from_year": "int",
        "valid_to_year": "int",
    }
    return Table(spark, f"{folder}/location_history", columns, ["valid_from_year"])


def update_history(history: Table, readings: DataFrame) -> None:
    """Merge readings into the history, including late-arriving years. Each site-year in the input must be complete.

    Yearly snapshots of each site's attributes are stored alongside the history. A late-arriving year can change
    subsequent versions, so all years from the earliest in the readings onwards are merged again, in order.
    """
    location_counts = describe(
        get_dated_observations(readings).filter(all_present(*SITE_KEY)), LOCATION
    )
    most_frequent = top_n_per_group(
        location_counts,
        SITE_YEAR_KEYS,
        [desc("row_count"), *map(asc_nulls_last, TRACKED_COLUMNS)],
    )
    snapshot_table = _get_yearly_snapshot_table(history)
    with staged(
        most_frequent.withColumnRenamed("load_year", "valid_from_year")
    ) as updates:
        (earliest_year,) = updates.agg(F.min("valid_from_year")).first()
        snapshot_table.upsert(updates.withColumn("described_at", lit(time.time_ns())))
    with staged(
        snapshot_table.read().filter(col("valid_from_year") >= lit(earliest_year))
    ) as snapshots:
        for (year,) in sorted(snapshots.select("valid_from_year").distinct().collect()):
            _merge_year(history, snapshots, year)


def _get_yearly_snapshot_table(history: Table) -> KeyedTable:
    key = ("valid_from_year", *SITE_KEY)
    columns = {
        **get_feed_column_types(*SITE_KEY, *TRACKED_COLUMNS),
        "described_at": "bigint",
        "valid_from_year": "int",
    }
    table = Table(
        history.spark, f"{history.path}_descriptions", columns, ["valid_from_year"]
    )
    return KeyedTable(
        table, key, lambda df: top_n_per_group(df, key, [desc("described_at")])
    )


def _merge_year(history: Table, snapshots: DataFrame, year: int) -> None:
    """Open a version for each site that is new or has changed in `year`, and close its previous version.

    Versions from an earlier merge of the same year are recomputed, so any year can safely be merged again.
    """
    is_target_year = col("valid_from_year") == year
    candidates = union_all(
        [history.read().filter(~is_target_year), snapshots.filter(is_target_year)]
    )
    site_window = Window.partitionBy(*SITE_KEY).orderBy("valid_from_year")
    tracked_values = struct(*TRACKED_COLUMNS)
    versions = (
        candidates.withColumn(
            "is_unchanged",
            lag(tracked_values).over(site_window).eqNullSafe(tracked_values),
        )
        .filter(~col("is_unchanged"))
        .withColumn("version_no", row_number().over(site_window))
        .withColumn("valid_to_year", lead("valid_from_year").over(site_window))
    )
    history.replace_slices(versions, [year])
