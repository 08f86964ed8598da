"""Merge-on-read tables with one current row per key, where update cost is proportional to the size of the change."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    xxhash64,
)

from plumehouse.operators.joins import (
    broadcast_if_small,
    broadcast_limit,
    join_null_safe,
)
from plumehouse.sources.compaction import is_compact
from plumehouse.sources.filesystem import FileSystem
from plumehouse.sources.scratch import staged
from plumehouse.sources.tables import NULL_PARTITION_VALUE, Table, truncate_folders

COMPACTION_FILE_THRESHOLD = 12

_COMPACTION_CHANGE_RATIO = 0.25
_BYTES_PER_BROADCAST_HASH = 64


@dataclass(frozen=True)
class KeyedTable:
    """A base table (`settled`) and an append-only change log, both stored as plain Parquet.

    `combine` reduces all versions of a key to its current row. It must return the same result for duplicate or
    already combined versions. This makes every step idempotent, and no step deletes the only copy of a row.

    The table must have a single numeric or date partition column, and each key must belong to exactly one partition.
    """

    settled: Table
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    @property
    def path(self) -> str:
        return self.settled.path

    @property
    def changes(self) -> Table:
        return replace(self.settled, path=f"{self.path}_changes")

    def read(self) -> DataFrame:
        """Return the current rows. If the changed keys can be broadcast, unchanged rows are read without a shuffle."""
        base = self.settled.read()
        changes = self.changes.read()
        if not self.changes.exists():
            return base
        if (
            not self.settled.exists()
            or changes.count() * _BYTES_PER_BROADCAST_HASH > broadcast_limit(changes)
        ):
            return self._current(base.union(changes))
        key_hash = xxhash64(*self.key)
        changed = broadcast(changes.select(key_hash.alias("_changed")))
        is_changed = key_hash == col("_changed")
        versions_to_merge = base.join(changed, is_changed, "left_semi").union(changes)
        return base.join(changed, is_changed, "left_anti").union(
            self._current(versions_to_merge)
        )

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions and duplicates."""
        return self.settled.read().union(self.changes.read())

    def versions_near(self, df: DataFrame) -> DataFrame:
        """Return versions whose partition and sort column values occur in `df` or are null. Other files are skipped."""
        columns = [*self.settled.partition_by, *self.settled.sort_by]
        candidates = self.versions()
        for name, values in zip(columns, df.agg(*map(collect_set, columns)).first()):
            candidates = candidates.filter(
                build_in_filter(name, self.settled.columns[name], values) | isnull(name)
            )
        return candidates

    def rows_for(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `df`, which should already be materialized."""
        keys = broadcast_if_small(df.select(*self.key))
        return self._current(
            join_null_safe(self.versions_near(df), keys, self.key, "left_semi")
        )

    def overwrite(self, df: DataFrame) -> None:
        """Clear the change log and overwrite the base table with `df`, which must have unique keys."""
        if self.changes.exists():
            self.changes.truncate()
        self.settled.overwrite(self.settled.clustered(df))

    def upsert(self, df: DataFrame) -> None:
        """Append versions of new or existing keys. Rows are only rewritten when a partition is due for compaction."""
        self.changes.append(self.changes.clustered(df.select(*self.settled.columns)))
        self.fold(only_if_due=True)

    def fold(self, only_if_due: bool = False) -> None:
        """Compact changes into the base table; if `only_if_due`, only in partitions that meet the compaction thresholds.

        The merged rows are appended to the change log first, so a second copy exists while the partition is replaced.
        """
        folders = self._due_folders() if only_if_due else self._change_folders()
        if not folders:
            return
        (partition_col,) = self.settled.partition_by
        values = {folder.rpartition("=")[2] for folder in folders}
        is_due = build_in_filter(
            partition_col,
            self.settled.columns[partition_col],
            values - {NULL_PARTITION_VALUE},
        )
        is_due |= isnull(partition_col) & lit(NULL_PARTITION_VALUE in values)
        with staged(
            self.settled.clustered(self._current(self.versions().filter(is_due)))
        ) as merged:
            self.changes.append(merged)
            self.settled.replace_partitions(merged)
        truncate_folders(self.settled.spark, folders)

    def _current(self, versions: DataFrame) -> DataFrame:
        return self.combine(versions).select(*self.settled.columns)

    def _change_folders(self) -> list[str]:
        return FileSystem(self.settled.spark, self.path).glob(
            f"{self.changes.path}/*=*"
        )

    def _due_folders(self) -> list[str]:
        fs = FileSystem(self.settled.spark, self.path)

        def needs_compaction(folder: str) -> bool:
            file_count, log_size = fs.usage(folder)
            if file_count < COMPACTION_FILE_THRESHOLD:
                return False
            _, base_size = fs.usage(f"{self.path}/{folder.rpartition('/')[2]}")
            return log_size >= _COMPACTION_CHANGE_RATIO * base_size or not is_compact(
                file_count, log_size + base_size
            )

        folders = self._change_folders()
        return [
            folder
            for folder, is_due in zip(folders, fs.for_each(needs_compaction, folders))
            if is_due
        ]


def build_in_filter(column: str, sql_type: str, values: Collection[object]) -> Column:
    """Build an IN filter for numbers or dates. One SQL string passes to Spark much faster than thousands of literals."""
    in_list = ", ".join(f"CAST('{value}' AS {sql_type})" for value in values)
    return expr(f"{column} IN ({in_list})") if values else lit(False)
