"""Streaming load of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from plumehouse.operators.joins import union_all
from plumehouse.plans.warehouse import continuous
from plumehouse.plans.warehouse.model import DATETIME, DIMENSIONS, Dimension, Warehouse
from plumehouse.sources.dataset import GAS_READINGS, MET_READINGS
from plumehouse.streaming.job import StreamJob


class StarLoad(StreamJob):
    """Insert each micro-batch's new dimension members, then one fact per row, using the same keys as the strict load.

    Replaying a batch is idempotent, and small files are compacted as they accumulate.
    """

    input_tables = (GAS_READINGS, MET_READINGS)
    input_columns = (
        *(
            name
            for dimension in DIMENSIONS
            if dimension is not DATETIME
            for name in dimension.attributes
        ),
        "poc",
        "date_gmt",
        "time_gmt",
        "sample_measurement",
    )

    @property
    def warehouse(self) -> Warehouse:
        return continuous.get_continuous_warehouse(self.spark, self.folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        continuous.load_batch(self.warehouse, batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return every stored dimension member with the number of facts that reference it."""
        return union_all(map(self._usage, DIMENSIONS))

    def _usage(self, dimension: Dimension) -> DataFrame:
        fact_counts_df = (
            continuous.read_facts(self.warehouse).groupBy(dimension.key).count()
        )
        members_df = continuous.read_members(self.warehouse, dimension).join(
            fact_counts_df, dimension.key, "left"
        )
        return members_df.select(
            lit(dimension.name).alias("table_name"),
            col(dimension.key).alias("surr_key"),
            zeroifnull("count").alias("facts"),
        )
