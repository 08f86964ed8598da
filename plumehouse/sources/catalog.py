"""Registration of stored tables in the Spark catalog, for access from SQL and dashboard tools."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from plumehouse.errors import InputError
from plumehouse.schemas import to_ddl
from plumehouse.session import run_concurrently
from plumehouse.sources.tables import Table


def register_tables(
    spark: SparkSession, schema: str, location: str, tables: Mapping[str, Table]
) -> None:
    """Create the schema if it does not exist, and register or refresh each table under its given name.

    Some string values are escaped in partition paths. A table partitioned by a string column is therefore
    registered as `stored_NAME`, and NAME is a view that unescapes the values.
    """
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {_quote_literal(location)}"
    )

    def register(name: str, table: Table) -> None:
        if not table.escapes_text:
            _register_external_table(qualified_name(schema, name), table)
            return
        stored_name = qualified_name(schema, f"stored_{name}")
        _register_external_table(stored_name, table)
        select_list = ", ".join(table.cells_as_read())
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(schema, name)} AS SELECT {select_list} FROM {stored_name}"
        )

    run_concurrently(
        spark, (partial(register, name, table) for name, table in tables.items())
    )


def qualified_name(schema: str, name: str) -> str:
    return f"{_quote_identifier(schema)}.{_quote_identifier(name)}"


def _register_external_table(name: str, table: Table) -> None:
    """Register an external table. An entry with a different path or schema is replaced without deleting its files."""
    spark = table.spark
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    comment = f"{table.path} ({to_ddl(table.columns)})"
    if (
        spark.catalog.tableExists(name)
        and (existing := spark.catalog.getTable(name)).description != comment
    ):
        if existing.tableType != "EXTERNAL":
            raise InputError(
                f"the catalog already has a {existing.tableType.lower()} table {name}"
            )
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.columns)}) "
        f"USING parquet {partition_clause} LOCATION {_quote_literal(table.path)} COMMENT {_quote_literal(comment)}"
    )
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
