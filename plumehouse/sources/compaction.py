"""Small-file compaction for tables without a key. An interruption at any point neither loses nor duplicates rows.

Compacted files are staged in a directory whose name includes the table's row count. A copy with exactly that many
rows is complete, and serves reads until the table has been overwritten with it. Any other copy is ignored.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plumehouse.errors import IntegrityError
from plumehouse.sources.filesystem import FileSystem
from plumehouse.sources.tables import Table, truncate_folders

SMALL_FILE_BYTES = 16_000_000
TARGET_FILE_BYTES = 256_000_000

# Keeps fact table files under 1 GB even if every key is distinct.
_FILE_LIMIT_OPTIONS = {"maxRecordsPerFile": "3000000"}


def is_compact(file_count: int, size_bytes: int) -> bool:
    """Return whether the file count is low enough, relative to total size, that a rewrite is not worth its cost."""
    return file_count <= 1 + size_bytes / SMALL_FILE_BYTES


@dataclass(frozen=True)
class Compaction:
    """Compacts a table, or one partition treated as a table, using `spare` as its exclusive staging directory."""

    table: Table
    spare: str

    def read(self) -> DataFrame:
        """Read the table, or the complete staged copy if an interrupted compaction left one."""
        return (self._complete_copy() or self.table).read()

    def run(self, **partition_values: object) -> None:
        """Compact the table, setting partition columns to `partition_values`. Finish any pending compaction first."""
        df = self.table.read()
        staged_copy = replace(self.table, path=f"{self.spare}/rows-{df.count()}")
        _write_compacted(self.table, staged_copy, partition_values)
        if not self.finish():
            raise IntegrityError(
                f"the compacted copy of {self.table.path} has another number of rows"
            )

    def finish(self) -> bool:
        """Overwrite the table with a complete staged copy and clear staging. Return whether such a copy existed."""
        staged_copy = self._complete_copy()
        if staged_copy:
            _write_compacted(
                staged_copy, self.table, _get_single_partition_values(staged_copy)
            )
            if self.table.read().count() != staged_copy.read().count():
                raise IntegrityError(
                    f"{self.table.path} did not get all rows of its compacted copy"
                )
        if self._copies():
            truncate_folders(self.table.spark, [self.spare])
        return staged_copy is not None

    def _copies(self) -> list[Table]:
        folders = FileSystem(self.table.spark, self.spare).glob(f"{self.spare}/rows-*")
        return [replace(self.table, path=folder) for folder in folders]

    def _complete_copy(self) -> Table | None:
        return next(
            (
                copy
                for copy in self._copies()
                if copy.path.endswith(f"-{copy.read().count()}")
            ),
            None,
        )


def _get_single_partition_values(table: Table) -> dict[str, object]:
    """Return the partition values if all rows share them. Passing them as literals lets the writer skip its sort."""
    partitions = (
        table.read().select(*table.partition_by).distinct().take(2)
        if table.partition_by
        else []
    )
    return partitions[0].asDict() if len(partitions) == 1 else {}


def _write_compacted(
    source: Table, target: Table, partition_values: dict[str, object]
) -> None:
    _, size_bytes = source.usage()
    df = source.read().withColumns(
        {name: lit(value) for name, value in partition_values.items()}
    )
    limited_target = replace(target, options={**target.options, **_FILE_LIMIT_OPTIONS})
    limited_target.recreate(
        df.coalesce(max(1, math.ceil(size_bytes / TARGET_FILE_BYTES)))
    )
