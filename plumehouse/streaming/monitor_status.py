"""Track the live status of each monitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct

from plumehouse.functions.clock import gmt_second, seconds_to_timestamp
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.plans.readings import filter_measured
from plumehouse.schemas import MONITOR_KEY, get_feed_column_types
from plumehouse.sources.dataset import GAS_READINGS, MET_READINGS
from plumehouse.sources.keyed import KeyedTable
from plumehouse.sources.tables import Table
from plumehouse.streaming.job import StreamJob, upsert_state

SILENT_AFTER_HOURS = 72


class MonitorStatus(StreamJob):
    """Track each monitor's latest timestamp, latest value and reading count in the state store."""

    input_tables = (GAS_READINGS, MET_READINGS)
    input_columns = (*MONITOR_KEY, "date_gmt", "time_gmt", "sample_measurement")
    output_mode = "update"

    @property
    def board(self) -> KeyedTable:
        status_columns = {
            "last_time": "timestamp_ntz",
            "latest_value": "float",
            "readings": "bigint",
        }
        columns = {**get_feed_column_types(*MONITOR_KEY), **status_columns}
        table = Table(
            self.spark, f"{self.folder}/monitor_status", columns, ["state_code"]
        )
        return KeyedTable(
            table,
            MONITOR_KEY,
            lambda df: top_n_per_group(df, MONITOR_KEY, [desc("readings")]),
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        latest = F.max(struct(gmt_second().alias("second"), "sample_measurement"))
        return (
            filter_measured(rows, *MONITOR_KEY, "date_gmt", "time_gmt")
            .groupBy(*MONITOR_KEY)
            .agg(
                seconds_to_timestamp(latest["second"]).alias("last_time"),
                latest["sample_measurement"].alias("latest_value"),
                count("*").alias("readings"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_state(self.board, batch_df)

    def result(self) -> DataFrame:
        """Return all monitors, flagging as `silent` those over `SILENT_AFTER_HOURS` behind the network's latest reading.

        The flag is computed at read time because silent monitors do not appear in incoming batches.
        """
        status_df = self.board.read()
        cutoff = status_df.agg(F.max("last_time")).scalar() - expr(
            f"INTERVAL {SILENT_AFTER_HOURS} HOURS"
        )
        return status_df.withColumn("silent", col("last_time") < cutoff)
