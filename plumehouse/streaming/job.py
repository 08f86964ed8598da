"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumehouse.operators.joins import union_all
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.keyed import KeyedTable
from plumehouse.sources.scratch import staged
from plumehouse.sources.tables import Table


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that streams tables from `source` and stores its output tables and checkpoint in `folder`.

    On restart, it resumes from the checkpoint.
    """

    source: Dataset
    folder: str

    input_tables: ClassVar[tuple[str, ...]]
    input_columns: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return rows

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as Spark may replay the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        interval: str | None = None,
        files_per_batch: int | None = None,
        landing: Dataset | None = None,
    ) -> StreamingQuery:
        """Stream the input tables, triggering every `interval`. If unset, process all available files and stop.

        Input files are read from `landing` if given, otherwise from `source`.
        """
        dataset = landing or self.source
        stream_df = union_all(
            dataset.stream(table, self.input_columns, files_per_batch)
            for table in self.input_tables
        )
        return self.follow(stream_df, interval)

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Like `start`, but use a caller-supplied stream of the input tables."""
        writer = build_checkpointed_writer(
            self.prepare(stream_df), f"{self.folder}/checkpoint", interval
        )
        return writer.outputMode(self.output_mode).foreachBatch(self.apply).start()


def build_checkpointed_writer(
    stream_df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every `interval`, or uses `availableNow` if it is unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def upsert_state(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert one row per changed site or monitor, writing one file per partition.

    Spark does not rebalance stateful micro-batches, so without repartitioning each task would write to every partition.
    """
    table.upsert(table.settled.dealt_out(updates))


def build_totals_table(table: Table, key: Sequence[str]) -> KeyedTable:
    """Build a running totals table in which each key's current row is the one with the highest `last_batch`."""
    group_cols = [*table.partition_by, *key]
    return KeyedTable(
        table, key, lambda df: top_n_per_group(df, group_cols, [desc("last_batch")])
    )


def merge_batch_totals(
    totals: KeyedTable,
    updates: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Combine a batch's updates with the current rows for their keys using `aggregate_fn`, and upsert the result."""
    with staged(updates) as staged_updates:
        totals.upsert(
            aggregate_fn(union_all([totals.rows_for(staged_updates), staged_updates]))
        )


def idempotent_sum(column: str, batch_id: int) -> Column:
    """Return an aggregate that adds the batch's values to the stored total, unless the batch was already applied.

    On stored rows, `last_batch` is the ID of the batch that wrote them; on incoming rows it is null.
    """
    stored_total = F.sum(when(col("last_batch").isNotNull(), col(column)))
    return (
        when(F.max("last_batch") >= batch_id, stored_total)
        .otherwise(F.sum(column))
        .alias(column)
    )


def last_batch(batch_id: int) -> Column:
    """Return an aggregate that computes the new `last_batch` for a row updated by `idempotent_sum`."""
    return greatest(F.max("last_batch"), lit(batch_id)).alias("last_batch")
