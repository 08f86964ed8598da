"""Publish the stored layers to the Spark catalog and profile the published tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit

from plumehouse.errors import InputError
from plumehouse.operators.joins import union_all
from plumehouse.plans.warehouse.model import Marts, Warehouse
from plumehouse.sources.catalog import qualified_name


def publish(layers: Iterable[Warehouse | Marts]) -> None:
    """Register each layer's tables under its schema, creating it at the layer's folder if missing. Idempotent."""
    layers = list(layers)
    for layer in layers:
        if not layer.schema or not all(
            table.exists() for table in layer.tables.values()
        ):
            raise InputError(
                f"{layer.folder} needs a schema name and all its tables to be published"
            )
    for layer in layers:
        layer.sync_catalog()


def profile_published_columns(layers: Mapping[str, Warehouse | Marts]) -> DataFrame:
    """Return each published column's row count, null count and total string length, read through the catalog."""
    return union_all(
        _compute_column_stats(
            layer.spark.table(qualified_name(layer.schema, table_name)).drop(
                "load_year"
            )
        ).select(
            lit(layer_name).alias("layer"), lit(table_name).alias("table_name"), "*"
        )
        for layer_name, layer in layers.items()
        for table_name in layer.tables
    )


def _compute_column_stats(df: DataFrame) -> DataFrame:
    def build_stats_struct(name: str, sql_type: str) -> Column:
        text_length = (
            f"coalesce(sum(length({name})), 0)"
            if sql_type == "string"
            else "bigint(NULL)"
        )
        return expr(
            f"struct('{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count, "
            f"{text_length} AS text_length)"
        )

    return df.agg(
        array(*(build_stats_struct(*column) for column in df.dtypes)).alias("columns")
    ).select(inline("columns"))
