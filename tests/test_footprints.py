"""Tests for sort overhead and for the storage and shuffle size of fact keys."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit
from plumehouse.plans.warehouse import serving
from plumehouse.plans.warehouse.model import FACT_KEY, Marts, Warehouse
from plumehouse.plans.warehouse.rebuild import get_rebuild_warehouse
from plumehouse.sources.compaction import Compaction
from plumehouse.sources.tables import Table
from tests.support import get_physical_plan, collect_sorted_rows, list_shuffle_files

HASHED_ID = "sha2(string(id), 256)"


def bytes_per_key(table, key_expr, num_rows=40_000):
    """Write fact keys derived from `id`, assert that they round-trip, and return the compressed bytes per key."""
    keys_df = table.spark.range(num_rows, numPartitions=1).select(
        expr(key_expr).alias(FACT_KEY)
    )
    table.overwrite(
        keys_df.withColumns(
            {
                name: lit(None).cast("string")
                for name in table.columns
                if name != FACT_KEY
            }
        )
    )
    assert sorted(table.read().select(FACT_KEY).collect()) == sorted(keys_df.collect())
    (file,) = Path(table.path).rglob("*.parquet")
    return (
        pq.read_metadata(file).row_group(0).column(0).total_compressed_size / num_rows
    )


def test_compaction_avoids_sort_in_staging_and_final_writes(
    monkeypatch, spark, tmp_path
):
    df = spark.range(6).withColumn("batch", col("id") % 3)
    table = Table.like(df, str(tmp_path / "table"), ["batch"])
    plans = []
    original_recreate = Table.recreate
    table.append(df)

    def capture_plan_and_recreate(target, output_df):
        plans.append(
            get_physical_plan(output_df.sortWithinPartitions(*target.partition_by))
        )
        original_recreate(target, output_df)

    monkeypatch.setattr(Table, "recreate", capture_plan_and_recreate)
    Compaction(table, str(tmp_path / "spare")).run(batch=2)

    assert ["Sort" in plan for plan in plans[:2]] == [False, False]
    assert collect_sorted_rows(table.read()) == [(row_id, 2) for row_id in range(6)]


def test_generated_fact_keys_use_negligible_storage(spark, tmp_path):
    assert bytes_per_key(get_rebuild_warehouse(spark, str(tmp_path)).fact, "id") < 0.1


def test_state_mart_keys_compress_to_near_digest_size(spark, tmp_path):
    assert bytes_per_key(Marts(spark, str(tmp_path)).metrics_by_state, HASHED_ID) < 33


def test_fact_table_and_metrics_mart_keys_compress_to_near_digest_size(spark, tmp_path):
    for table in (
        Warehouse(spark, str(tmp_path)).fact,
        Marts(spark, str(tmp_path)).metrics,
    ):
        assert bytes_per_key(table, HASHED_ID) < 33


def test_drilldown_shuffles_less_than_hex_key_size_and_counts_distinct_keys_exactly(
    spark, tmp_path
):
    marts = Marts(spark, str(tmp_path))
    edge_case_keys = (
        f"array({HASHED_ID}, {HASHED_ID}, upper({HASHED_ID}), 'no hash', '', NULL)"
    )
    keys_df = spark.range(20_000).select(
        expr(f"explode(IF(id = 0, {edge_case_keys}, array({HASHED_ID})))").alias(
            FACT_KEY
        )
    )
    filter_values = {
        "extracted_year": "2020",
        "extracted_month": "7",
        "parameter_name": "Ozone",
    }
    non_key_columns = {
        name: lit(filter_values.get(name)).cast("string")
        for name in marts.metrics.columns
        if name != FACT_KEY
    }
    marts.metrics.overwrite(keys_df.withColumns(non_key_columns))
    existing_shuffle_files = list_shuffle_files(spark)

    drilldown_df = serving.get_month_drilldown(marts, 2020, 7, "Ozone")

    assert [(row.mart_rows, row.distinct_facts) for row in drilldown_df.collect()] == [
        (20_005, 20_003)
    ]
    new_shuffle_files = list_shuffle_files(spark) - existing_shuffle_files
    assert 32 <= sum(file.stat().st_size for file in new_shuffle_files) / 20_000 < 50
