"""Replay stored tables as micro-batches to test a streaming job on real readings."""

import math
from collections.abc import Callable, Mapping
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame

from plumehouse.operators.joins import union_all
from plumehouse.session import run_concurrently
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.filesystem import FileSystem
from plumehouse.sources.scratch import temporary_folder
from plumehouse.streaming.job import StreamJob

DEFAULT_BATCHES = 3

_SPLITS_PER_BATCH = 4

# The first micro-batch triggers immediately. This interval lets the query be stopped before a second one starts.
_SINGLE_BATCH_INTERVAL = "36500 days"


def replay(
    job: StreamJob,
    batches: int = DEFAULT_BATCHES,
    while_stopped: Callable[[], object] | None = None,
) -> None:
    """Replay the job's input tables in at least `batches` micro-batches, stopping and resuming the job halfway.

    Each table is streamed in place, unless it has too few files and must first be split into smaller ones.
    """
    with temporary_folder(job.spark, "replay") as temp_dir:
        stream_factories = (
            partial(_stream_in_batches, job, table, batches, temp_dir)
            for table in job.input_tables
        )
        stream_df = union_all(run_concurrently(job.spark, stream_factories))
        for _ in range(batches // 2):
            query = job.follow(stream_df, _SINGLE_BATCH_INTERVAL)
            while not (query.lastProgress or query.awaitTermination(timeout=0.05)):
                continue
            query.stop()
        if while_stopped:
            while_stopped()
        job.follow(stream_df).awaitTermination()


def deliver_files(
    fs: FileSystem,
    files: Mapping[str, str],
    num_batches: int,
    on_batch: Callable[[], None],
) -> None:
    """Move `files` (keyed by destination path) in evenly sized batches, calling `on_batch` after each batch."""
    for batch_index in range(num_batches):
        start, end = (
            math.ceil(len(files) * i / num_batches)
            for i in (batch_index, batch_index + 1)
        )
        fs.move_files(dict(islice(files.items(), start, end)))
        on_batch()


def _stream_in_batches(
    job: StreamJob, table: str, batches: int, spare_folder: str
) -> DataFrame:
    dataset = job.source
    if _count_files(dataset, table) < batches:
        df = job.source.table(table).select(*job.input_columns)
        dataset = Dataset(job.spark, spare_folder)
        rows_per_file = math.ceil(df.count() / (batches * _SPLITS_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(dataset.path(table))
    num_files = _count_files(dataset, table)
    # Split the files evenly, unless rounding up would leave the last batch empty.
    files_per_batch = min(
        math.ceil(num_files / batches), (num_files - 1) // max(1, batches - 1)
    )
    return dataset.stream(table, job.input_columns, max(1, files_per_batch))


def _count_files(dataset: Dataset, table: str) -> int:
    return FileSystem(dataset.spark, dataset.folder).usage(dataset.path(table))[0]
