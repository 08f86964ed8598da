"""Streaming upsert of revised readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_date

from plumehouse.plans.revisions.current import (
    PRECEDENCE,
    VERSION_COLUMNS,
    versions_of,
    without_key,
)
from plumehouse.schemas import READING_KEY, REVISION_COLUMNS
from plumehouse.sources.dataset import REVISED_READINGS
from plumehouse.sources.keyed import KeyedTable
from plumehouse.sources.tables import Table
from plumehouse.streaming.job import (
    StreamJob,
    merge_batch_totals,
    last_batch,
    build_totals_table,
    idempotent_sum,
)

_LAYOUT_COLUMNS = {"date_gmt": "date", "extracted_year": "int"}


class RevisionUpsert(StreamJob):
    """Track the latest version and version count of each revised reading, regardless of arrival order."""

    input_tables = (REVISED_READINGS,)
    input_columns = tuple(REVISION_COLUMNS)

    @property
    def current(self) -> KeyedTable:
        columns = {
            **VERSION_COLUMNS,
            "versions_seen": "bigint",
            "last_batch": "bigint",
            **_LAYOUT_COLUMNS,
        }
        table = Table(
            self.spark,
            f"{self.folder}/current_revisions",
            columns,
            ["extracted_year"],
            sort_by=["date_gmt"],
        )
        return build_totals_table(table, READING_KEY)

    @property
    def quarantine(self) -> Table:
        columns = {**REVISION_COLUMNS, "batch_id": "bigint"}
        return Table(
            self.spark, f"{self.folder}/revisions_without_key", columns, ["batch_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_versions(versions: DataFrame) -> DataFrame:
            readings = versions.groupBy(*_LAYOUT_COLUMNS, *READING_KEY).agg(
                F.max(struct(*PRECEDENCE)).alias("winner"),
                idempotent_sum("versions_seen", batch_id),
                last_batch(batch_id),
            )
            return readings.select("*", "winner.*")

        self.quarantine.replace_partitions(
            without_key(batch_df).withColumn("batch_id", lit(batch_id))
        )
        new_versions = versions_of(batch_df).withColumn(
            "date_gmt", to_date("combined_datetime")
        )
        merge_batch_totals(
            self.current,
            new_versions.withColumn("versions_seen", lit(1)),
            merge_versions,
        )

    def result(self) -> DataFrame:
        version_cols = (
            "revision_id",
            "sample_measurement",
            "units_of_measure",
            "date_of_last_change",
        )
        return self.current.read().select(*READING_KEY, *version_cols, "versions_seen")
