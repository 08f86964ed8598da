"""Test helpers for inspecting Spark results, query plans and files."""

import io
import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from plumehouse.sources.tables import Table


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore: Sequence[str] = (),
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = (
        _sort_table(table.drop_columns(list(ignore))) for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            tol = 1e-9 if pa.types.is_float64(actual_col.type) else 0
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tol,
                atol=tol,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples, nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files currently on disk for this local session."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def inject_failure(
    rows: DataFrame, value: float, column: str = "sample_measurement"
) -> DataFrame:
    """Return the same rows, but fail any task that evaluates `column` on a row where it equals `value`."""
    failure = raise_error(lit("made-up task failure"))
    return rows.withColumn(
        column, when(col(column) == value, failure).otherwise(col(column))
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """List the Parquet files under a local directory. Spark never reuses file names, so rewrites are detectable."""
    return set(Path(directory).rglob("*.parquet"))


def count_parquet_rows(files: set[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def killed_in_swap(table: Table, rows: DataFrame) -> None:
    """Simulate a table write that crashes after deleting the old files but before committing the new ones."""
    for file in list_data_files(table.path.removeprefix("file:")):
        file.unlink()
    raise RuntimeError("made-up kill")


def haversine_km(point_a: Sequence[float], point_b: Sequence[float]) -> float:
    """Return the great-circle distance in km between two (latitude, longitude) points."""
    hav_lat, hav_lon = (
        math.sin(math.radians(end - start) / 2) ** 2
        for start, end in zip(point_a, point_b)
    )
    hav_angle = (
        hav_lat
        + math.cos(math.radians(point_a[0]))
        * math.cos(math.radians(point_b[0]))
        * hav_lon
    )
    return 2 * 6371 * math.asin(math.sqrt(min(hav_angle, 1)))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_doubles_last])
