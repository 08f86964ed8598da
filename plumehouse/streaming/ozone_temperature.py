"""Join the streaming gas and weather feeds by site and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from plumehouse.functions.clock import gmt_hour, hours_to_timestamp
from plumehouse.functions.values import all_present
from plumehouse.plans.readings import filter_measured, ozone_ppb
from plumehouse.schemas import GASES, MET, SITE_KEY, TEMPERATURE, get_feed_column_types
from plumehouse.sources.dataset import GAS_READINGS, MET_READINGS
from plumehouse.sources.keyed import KeyedTable
from plumehouse.sources.tables import Table
from plumehouse.streaming.job import StreamJob

_SITE_HOUR_KEY = (*SITE_KEY, "hour_start")
_MEASURE_COLUMNS = ("max_ozone_ppb", "max_temperature")


class OzoneTemperaturePairs(StreamJob):
    """Track the maximum ozone and maximum temperature (degC) per site and hour.

    A stream-stream outer join requires a watermark and would drop late data. Instead, each feed updates its own
    column of a stored row, so readings can arrive in either order and with any delay.
    """

    input_tables = (GAS_READINGS, MET_READINGS)
    input_columns = (
        *SITE_KEY,
        "parameter_code",
        "units_of_measure",
        "date_gmt",
        "time_gmt",
        "sample_measurement",
    )

    @property
    def pairs(self) -> KeyedTable:
        key_columns = {
            **get_feed_column_types(*SITE_KEY),
            "hour_start": "timestamp_ntz",
        }
        columns = {
            **key_columns,
            **dict.fromkeys(_MEASURE_COLUMNS, "double"),
            "extracted_year": "int",
        }
        table = Table(
            self.spark, f"{self.folder}/ozone_temperature", columns, ["extracted_year"]
        )
        return KeyedTable(table, _SITE_HOUR_KEY, _aggregate_hourly_max)

    def prepare(self, rows: DataFrame) -> DataFrame:
        unit = col("units_of_measure")
        value = col("sample_measurement").cast("double")
        celsius = when(unit == "degC", value).when(unit == "degF", (value - 32) * 5 / 9)
        is_temperature = (col("feed") == MET) & (col("parameter_code") == TEMPERATURE)
        measurements = filter_measured(rows, *SITE_KEY, "date_gmt", "time_gmt").select(
            *SITE_KEY,
            hours_to_timestamp(gmt_hour()).alias("hour_start"),
            when(col("feed") == GASES, ozone_ppb()).alias("max_ozone_ppb"),
            when(is_temperature, celsius).alias("max_temperature"),
            "extracted_year",
        )
        return measurements.filter(coalesce(*_MEASURE_COLUMNS).isNotNull())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pairs.upsert(_aggregate_hourly_max(batch_df))

    def result(self) -> DataFrame:
        """Return the site-hours that have an ozone reading. Those with only a temperature so far are excluded."""
        return (
            self.pairs.read()
            .filter(all_present("max_ozone_ppb"))
            .drop("extracted_year")
        )


def _aggregate_hourly_max(rows: DataFrame) -> DataFrame:
    return rows.groupBy("extracted_year", *_SITE_HOUR_KEY).agg(
        *(F.max(name).alias(name) for name in _MEASURE_COLUMNS)
    )
