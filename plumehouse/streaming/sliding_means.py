"""24-hour sliding window aggregates of gas readings per state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, to_date, year

from plumehouse.functions.clock import (
    SECONDS_PER_HOUR,
    gmt_month,
    gmt_second,
    seconds_to_timestamp,
)
from plumehouse.plans.readings import filter_measured
from plumehouse.schemas import MONITOR_KEY, get_feed_column_types
from plumehouse.sources.dataset import GAS_READINGS
from plumehouse.sources.keyed import KeyedTable
from plumehouse.sources.scratch import staged
from plumehouse.sources.tables import Table
from plumehouse.streaming.job import (
    StreamJob,
    merge_batch_totals,
    last_batch,
    build_totals_table,
    idempotent_sum,
)

WINDOW_HOURS = 24
SLIDE_HOURS = 6

_SERIES_KEY = ("state_code", "parameter_code", "units_of_measure")
_WINDOW_KEY = ("window_start", *_SERIES_KEY)
_DEDUP_KEY = ("month_start", "date_gmt", *MONITOR_KEY, "second", "sample_measurement")


class SlidingMeans(StreamJob):
    """Compute the count, mean and maximum per gas and state over 24-hour windows that slide every six hours.

    Readings are deduplicated no matter how late a duplicate arrives. Each reading is stored by date with the ID of
    the first batch that contained it, and incoming readings are checked against those stored for the same dates.
    """

    input_tables = (GAS_READINGS,)
    input_columns = (*MONITOR_KEY, "date_gmt", "time_gmt", "sample_measurement")

    @property
    def seen(self) -> KeyedTable:
        reading_columns = {
            **get_feed_column_types(*MONITOR_KEY, "sample_measurement", "date_gmt"),
            "second": "bigint",
        }
        columns = {**reading_columns, "batch_id": "bigint", "month_start": "date"}
        table = Table(
            self.spark,
            f"{self.folder}/seen_readings",
            columns,
            ["month_start"],
            sort_by=["date_gmt"],
        )
        return KeyedTable(table, _DEDUP_KEY, _deduplicate_readings)

    @property
    def windows(self) -> KeyedTable:
        metric_columns = {
            "readings": "bigint",
            "total": "double",
            "max_value": "float",
            "last_batch": "bigint",
        }
        window_columns = {
            "window_start": "timestamp_ntz",
            "start_date": "date",
            "start_year": "int",
        }
        columns = {
            **window_columns,
            **get_feed_column_types(*_SERIES_KEY),
            **metric_columns,
        }
        table = Table(
            self.spark,
            f"{self.folder}/state_windows",
            columns,
            ["start_year"],
            sort_by=["start_date"],
        )
        return build_totals_table(table, _WINDOW_KEY)

    def prepare(self, rows: DataFrame) -> DataFrame:
        valid_df = filter_measured(rows, *_SERIES_KEY, "date_gmt", "time_gmt")
        return valid_df.withColumns(
            {"second": gmt_second(), "month_start": gmt_month()}
        ).select(*_DEDUP_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_aggregates(partial_aggs: DataFrame) -> DataFrame:
            return partial_aggs.groupBy("start_year", "start_date", *_WINDOW_KEY).agg(
                idempotent_sum("readings", batch_id),
                idempotent_sum("total", batch_id),
                F.max("max_value").alias("max_value"),
                last_batch(batch_id),
            )

        combined_df = self.seen.rows_for(batch_df).unionByName(
            batch_df.withColumn("batch_id", lit(batch_id))
        )
        with staged(
            _deduplicate_readings(combined_df).filter(col("batch_id") == batch_id)
        ) as new_readings:
            self.seen.upsert(new_readings)
            merge_batch_totals(
                self.windows,
                _compute_partial_window_aggregates(new_readings),
                merge_aggregates,
            )

    def result(self) -> DataFrame:
        mean = (col("total") / col("readings")).alias("mean_value")
        return self.windows.read().select(*_WINDOW_KEY, "readings", mean, "max_value")


def _deduplicate_readings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_DEDUP_KEY).agg(F.min("batch_id").alias("batch_id"))


def _compute_partial_window_aggregates(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per window. Pre-aggregate by slide so only the aggregates fan out to four windows."""
    slide_start = col("second") - pmod("second", lit(SLIDE_HOURS * SECONDS_PER_HOUR))
    slide_aggs = readings.groupBy(*_SERIES_KEY, slide_start.alias("slide_start")).agg(
        count("*").alias("readings"),
        F.sum("sample_measurement").alias("total"),
        F.max("sample_measurement").alias("max_value"),
    )
    window = F.window(
        seconds_to_timestamp(col("slide_start")),
        f"{WINDOW_HOURS} hours",
        f"{SLIDE_HOURS} hours",
    )
    partial_aggs = slide_aggs.withColumn("window_start", window["start"])
    return partial_aggs.withColumns(
        {"start_date": to_date("window_start"), "start_year": year("window_start")}
    )
