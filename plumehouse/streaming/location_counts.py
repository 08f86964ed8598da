"""Incrementally update reading counts and site coordinates for the map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from plumehouse.functions.values import all_present, is_finite, round_float
from plumehouse.plans.warehouse.observations import COORDINATE_DECIMALS
from plumehouse.schemas import COORDINATE_COLUMNS, SITE_KEY, get_feed_column_types
from plumehouse.sources.dataset import GAS_READINGS, MET_READINGS
from plumehouse.sources.keyed import KeyedTable
from plumehouse.sources.tables import Table
from plumehouse.streaming.job import StreamJob, upsert_state


class LocationCounts(StreamJob):
    """Track each site's reading count, latest date and most frequently reported valid coordinates.

    The state store holds counts per site and per coordinate pair. Counts only increase, so the most frequent pair
    is either the one already stored or one updated by the current batch.
    """

    input_tables = (GAS_READINGS, MET_READINGS)
    input_columns = (*SITE_KEY, *COORDINATE_COLUMNS, "date_gmt")
    output_mode = "update"

    @property
    def sites(self) -> KeyedTable:
        metric_columns = {
            "pair_rows": "bigint",
            "total_readings": "bigint",
            "last_date": "date",
        }
        columns = {
            **get_feed_column_types(*SITE_KEY, *COORDINATE_COLUMNS),
            **metric_columns,
        }
        return KeyedTable(
            Table(self.spark, f"{self.folder}/site_counts", columns, ["state_code"]),
            SITE_KEY,
            _combine_counts,
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(all_present(*SITE_KEY))
            .withColumns(
                {
                    name: round_float(name, COORDINATE_DECIMALS)
                    for name in COORDINATE_COLUMNS
                }
            )
            .groupingSets(
                [[*SITE_KEY, *COORDINATE_COLUMNS], list(SITE_KEY)],
                *SITE_KEY,
                *COORDINATE_COLUMNS,
            )
            .agg(count("*").alias("rows"), F.max("date_gmt").alias("last_date"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        has_valid_coords = (
            is_finite("latitude")
            & is_finite("longitude")
            & expr("latitude != 0 AND longitude != 0")
        )
        updates = batch_df.withColumn("pair_rows", when(has_valid_coords, col("rows")))
        upsert_state(
            self.sites,
            _combine_counts(updates.withColumnRenamed("rows", "total_readings")),
        )

    def result(self) -> DataFrame:
        """Return the sites that have reported valid coordinates."""
        return self.sites.read().filter(all_present("pair_rows"))


def _combine_counts(counts: DataFrame) -> DataFrame:
    """Aggregate to one row per site. No coordinate pair's count exceeds its site's, so the maximum is the site total."""
    sort_key = when(
        all_present("pair_rows"), struct(-col("pair_rows"), *COORDINATE_COLUMNS)
    )
    return counts.groupBy(*SITE_KEY).agg(
        *(F.min(sort_key)[name].alias(name) for name in COORDINATE_COLUMNS),
        *(
            F.max(name).alias(name)
            for name in ("pair_rows", "total_readings", "last_date")
        ),
    )
