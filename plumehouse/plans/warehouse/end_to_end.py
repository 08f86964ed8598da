"""End-to-end pipeline from raw files through typed feeds and the star schema to the marts."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from plumehouse.plans.ingest.typed_feeds import ingest_raw_files
from plumehouse.plans.warehouse.marts import refresh_marts
from plumehouse.plans.warehouse.model import Marts, Warehouse, set_up
from plumehouse.plans.warehouse.yearly_load import backfill
from plumehouse.sources.dataset import Dataset


@dataclass(frozen=True)
class Layers:
    feeds: Dataset
    warehouse: Warehouse
    marts: Marts


def build_all_layers(
    spark: SparkSession, raw_dir: str, out_dir: str, years_per_step: int | None = 1
) -> Layers:
    """Build `feeds`, `warehouse` and `marts` under `out_dir`. Each layer reads the previous layer's stored output."""
    feeds = ingest_raw_files(spark, raw_dir, f"{out_dir}/feeds")
    warehouse = Warehouse(spark, f"{out_dir}/warehouse")
    marts = Marts(spark, f"{out_dir}/marts")
    set_up(warehouse, marts)
    backfill(warehouse, feeds.readings(), years_per_step=years_per_step)
    refresh_marts(warehouse, marts)
    return Layers(feeds, warehouse, marts)
