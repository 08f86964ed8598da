"""Parquet tables with a declared schema and partitioning.

Writes resolve columns by name and use Spark's commit protocol, so files from a failed job are never visible.
Concurrent writers are only supported when they overwrite different partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from plumehouse.schemas import Columns, to_ddl
from plumehouse.session import in_background
from plumehouse.sources.filesystem import FileSystem

WRITE_OPTIONS = {
    # Hex keys make up most of the warehouse. The fastest zstd level halves their size; snappy does not compress them.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.size.statistics.enabled": "false",
    "maxRecordsPerFile": "10000000",
}

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Spark writes both the empty string and a literal NULL_PARTITION_VALUE to the null partition.
# Escape partition values that are empty or start with an underscore by prefixing an underscore, so they round-trip.
_ESCAPE_TEXT = (
    "IF(`{0}` = '' OR startswith(`{0}`, '_'), concat('_', `{0}`), `{0}`) AS `{0}`"
)
_UNESCAPE_TEXT = "IF(startswith(`{0}`, '_'), substring(`{0}`, 2), `{0}`) AS `{0}`"

_MAX_CONCURRENT_TRUNCATES = 16


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, partitioned by the `partition_by` columns."""

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    """Table-specific Parquet options that extend or override `WRITE_OPTIONS`."""
    sort_by: Sequence[str] = ()
    """Sort order within each file, which enables data skipping."""

    @classmethod
    def like(cls, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table with the same schema as `df`."""
        return cls(df.sparkSession, path, dict(df.dtypes), partition_by)

    @property
    def escapes_text(self) -> bool:
        return any(map(self._is_text_partition, self.partition_by))

    def exists(self) -> bool:
        return FileSystem(self.spark, self.path).exists(self.path)

    def create_if_absent(self) -> None:
        if not self.exists():
            self.append(self._no_rows())

    def truncate(self) -> None:
        """Replace the table with an empty one."""
        self.recreate(self._no_rows())

    def read(self) -> DataFrame:
        """Read the table in declared column order, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return self._no_rows()
        return (
            self._stored().selectExpr(*self.cells_as_read())
            if self.partition_by
            else self._stored()
        )

    def cells_as_read(self) -> list[str]:
        """Return SQL expressions that select every column and unescape string partition values."""
        return [
            (
                _UNESCAPE_TEXT.format(name)
                if self._is_text_partition(name)
                else f"`{name}`"
            )
            for name in self.columns
        ]

    def files(self) -> DataFrame:
        """Return the `file_path`, `file_size` and partition values of each non-empty data file."""
        self.create_if_absent()
        return (
            self._stored()
            .select("_metadata.file_path", "_metadata.file_size", *self.partition_by)
            .distinct()
        )

    def usage(self) -> tuple[int, int]:
        """Return the number of data files and their total size in bytes."""
        return FileSystem(self.spark, self.path).usage(self.path)

    def partition(self, value: int) -> Table:
        """Return one top-level partition as a table without the first partition column."""
        first_col, *other_cols = self.partition_by
        columns = {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name != first_col
        }
        return replace(
            self,
            path=f"{self.path}/{first_col}={value}",
            columns=columns,
            partition_by=other_cols,
        )

    def clustered(
        self, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Rebalance `df` to write fewer, evenly sized files, coalescing small partitions and splitting large ones."""
        rebalanced_df = df.hint("rebalance", *self.partition_by)
        return (
            rebalanced_df.sortWithinPartitions(*self.partition_by, *order_by)
            if order_by
            else rebalanced_df
        )

    def dealt_out(self, df: DataFrame) -> DataFrame:
        """Repartition `df` across all cores, for small writes to many partitions where file-open overhead dominates."""
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, *self.partition_by
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. `df` must not read from this table.

        A partitioned table stays readable while the new files are written, and is unchanged if the write fails.
        """
        existing_files = (
            self._one_file_per_partition("*")
            if self.partition_by and not self._is_stream_sink()
            else {}
        )
        if existing_files:
            self._replace_or_empty(existing_files, df)
        else:
            self.recreate(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

        New files are staged and committed after all tasks succeed, so `df` may read from
        this table, and a failed job leaves the table unchanged.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_slices(self, df: DataFrame, values: Iterable[int]) -> None:
        """Like `replace_partitions`, but also truncate stale partitions under these top-level partition values.

        Reloading a year must remove all data from the previous load, even for a state that no longer has rows.
        """
        self._replace_or_empty(
            self._one_file_per_partition("{" + ",".join(map(str, values)) + "}"), df
        )

    def recreate(self, df: DataFrame) -> None:
        """Overwrite the table directory. The table is empty during the write and after a failure."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.columns)).parquet(self.path)

    def _one_file_per_partition(self, value_glob: str) -> dict[str, str]:
        """Map each partition directory whose top-level value matches `value_glob` to one of its data files."""
        first_col, *other_cols = self.partition_by
        fs = FileSystem(self.spark, self.path)
        folders = fs.glob(
            "/".join(
                [
                    self.path,
                    f"{first_col}={value_glob}",
                    *(f"{name}=*" for name in other_cols),
                ]
            )
        )
        files = fs.for_each(partial(fs.any_file, suffix=".parquet"), folders)
        return {folder: file for folder, file in zip(folders, files) if file}

    def _replace_or_empty(
        self, existing_files: Mapping[str, str], df: DataFrame
    ) -> None:
        """Overwrite the partitions in `df`, then truncate those whose old file remains, as they received no rows."""
        self.replace_partitions(df)
        fs = FileSystem(self.spark, self.path)
        stale_flags = fs.for_each(fs.exists, existing_files.values())
        truncate_folders(
            self.spark,
            [
                folder
                for folder, is_stale in zip(existing_files, stale_flags)
                if is_stale
            ],
        )

    def _is_stream_sink(self) -> bool:
        """Return whether readers use a file sink metadata log, which would not reflect partition overwrites."""
        return FileSystem(self.spark, self.path).exists(f"{self.path}/_spark_metadata")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        select_exprs = (
            (
                _ESCAPE_TEXT.format(name)
                if self._is_text_partition(name)
                else self._conformed(name)
            )
            for name in self.columns
        )
        output_df = df.selectExpr(*select_exprs)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        return output_df.write.options(**{**WRITE_OPTIONS, **self.options}).partitionBy(
            *self.partition_by
        )

    def _conformed(self, name: str) -> str:
        return f"CAST(`{name}` AS {self.columns[name]})"

    def _is_text_partition(self, name: str) -> bool:
        return name in self.partition_by and self.columns[name] == "string"

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def truncate_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    """Remove all data files from each directory by overwriting it with an empty partitioned table."""
    with in_background(spark, _MAX_CONCURRENT_TRUNCATES) as submit:
        for folder in folders:
            submit(
                Table(spark, folder, {"cell": "int", "part": "int"}, ["part"]).truncate
            )


def publish(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Create or overwrite a partitioned table at `path` with `df`, and read it back."""
    table = Table.like(df, path, partition_by)
    table.overwrite(table.clustered(df))
    return table.read()
