"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plumehouse.errors import InputError, IntegrityError
from plumehouse.operators.joins import BROADCAST_LIMIT_SETTING
from plumehouse.session import run_concurrently
from plumehouse.sources import scratch
from plumehouse.sources.catalog import register_tables
from plumehouse.sources.compaction import Compaction
from plumehouse.sources.dataset import Dataset
from plumehouse.sources.filesystem import FileSystem
from plumehouse.sources.keyed import COMPACTION_FILE_THRESHOLD, KeyedTable
from plumehouse.sources.tables import Table
from tests.support import (
    assert_same_rows,
    list_data_files,
    inject_failure,
    killed_in_swap,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "table"),
        {"key": "string", "value": "bigint", "year": "int"},
        ["year"],
    )


def make_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int, year int").coalesce(2)


def test_empty_table_has_full_schema(table):
    table.create_if_absent()

    assert table.read().dtypes == list(table.columns.items())
    assert table.read().isEmpty()


def test_writes_resolve_columns_by_name(spark, table):
    table.append(
        make_df(spark, ("a", 1, 2020)).select(
            "year", lit(0).alias("extra"), "value", "key"
        )
    )

    assert collect_sorted_rows(table.read()) == [("a", 1, 2020)]


def test_string_partition_values_round_trip_and_overwrite_replaces_all_partitions(
    spark, tmp_path
):
    keys = [
        "",
        " ",
        "007",
        "_",
        "__HIVE_DEFAULT_PARTITION__",
        "a/b=c%20:*",
        "{x}[y]",
        "LAKE, O' ",
        "Ríos",
        None,
    ]
    table = Table(spark, str(tmp_path), {"key": "string", "value": "int"}, ["key"])

    table.overwrite(
        make_df(spark, *((key, index, 0) for index, key in enumerate(keys)))
    )

    assert collect_sorted_rows(table.read(), "value", "key") == list(enumerate(keys))

    table.overwrite(make_df(spark, ("007", 99, 0)))

    assert collect_sorted_rows(table.read()) == [("007", 99)]


@pytest.fixture
def keyed(spark, table):
    """Return a keyed table that keeps the maximum value per key and year."""
    keyed_table = KeyedTable(
        table,
        ["key"],
        lambda df: df.groupBy("key", "year").agg(F.max("value").alias("value")),
    )
    keyed_table.overwrite(
        make_df(spark, ("a", 1, 2020), ("b", 2, 2020), (None, 3, None), ("a", 4, 2021))
    )
    return keyed_table


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_upsert_rewrites_no_files_and_compaction_rewrites_only_affected_partitions(
    spark, settings, keyed, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    files_before = list_data_files(keyed.path)
    files_2021 = list_data_files(f"{keyed.path}/year=2021")
    expected = [
        ("a", 4, 2021),
        ("a", 10, 2020),
        ("b", 2, 2020),
        ("c", 20, 2020),
        (None, 30, None),
    ]

    keyed.upsert(make_df(spark, ("a", 10, 2020), ("c", 20, 2020), (None, 30, None)))
    assert (collect_sorted_rows(keyed.read()), list_data_files(keyed.path)) == (
        expected,
        files_before,
    )

    keyed.fold()
    assert (
        collect_sorted_rows(keyed.read())
        == collect_sorted_rows(keyed.settled.read())
        == expected
    )
    assert (
        list_data_files(keyed.changes.path),
        list_data_files(keyed.path) & files_before,
    ) == (set(), files_2021)


def test_crash_while_compacting_changes_loses_no_data(spark, monkeypatch, table):
    keyed_table = KeyedTable(table, ["key"], lambda df: df.distinct())
    keyed_table.overwrite(make_df(spark, ("a", 1, 2020)))
    keyed_table.upsert(make_df(spark, ("b", 2, 2020)))

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up kill"
    ):
        patch.setattr(Table, "replace_partitions", killed_in_swap)
        keyed_table.fold()

    assert collect_sorted_rows(keyed_table.read()) == [("a", 1, 2020), ("b", 2, 2020)]
    keyed_table.fold()
    assert collect_sorted_rows(keyed_table.versions()) == [
        ("a", 1, 2020),
        ("b", 2, 2020),
    ]


def test_repeated_upserts_keep_change_file_count_bounded(spark, keyed):
    for value in range(COMPACTION_FILE_THRESHOLD + 2):
        keyed.upsert(make_df(spark, ("b", value, 2020)))

    assert len(list_data_files(keyed.changes.path)) == 2
    assert collect_sorted_rows(keyed.read().filter("key = 'b'"), "value") == [
        (COMPACTION_FILE_THRESHOLD + 1,)
    ]


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, tmp_path, monkeypatch, table
):
    table.append(make_df(spark, ("a", 1, 2020), ("b", 2, 2020)))
    files_before = list_data_files(table.path)
    original_recreate = Table.recreate
    monkeypatch.setattr(
        Table, "recreate", lambda target, df: original_recreate(target, df.limit(1))
    )

    with pytest.raises(IntegrityError, match="another number of rows"):
        Compaction(table, f"{tmp_path}/spare").run()

    assert list_data_files(tmp_path) == files_before


def test_catalog_registration_preserves_partition_values_and_updates_table_location(
    spark, tmp_path
):
    for folder, keys in {
        "first": ["old"],
        "second": ["", "_x", "007", "__HIVE_DEFAULT_PARTITION__", None],
    }.items():
        table = Table(
            spark, f"{tmp_path}/{folder}", {"key": "string", "value": "int"}, ["key"]
        )
        table.overwrite(make_df(spark, *((key, 1, 0) for key in keys)))

        register_tables(spark, "moving", str(tmp_path), {"names": table})

        assert_same_rows(spark.table("moving.names"), table.read())
    assert list_data_files(tmp_path / "first")


def test_catalog_registration_never_replaces_managed_table(spark, table):
    spark.range(3).write.saveAsTable("default.managed")

    with pytest.raises(InputError, match="managed table"):
        register_tables(spark, "default", table.path, {"managed": table})

    assert spark.table("default.managed").count() == 3


def test_opening_dataset_leaves_session_config_unchanged(spark, odd_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    conf_before = session.conf.getAll

    Dataset(session, odd_dir).readings()

    assert session.conf.getAll == conf_before


@pytest.mark.parametrize(
    "write", [Table.append, Table.overwrite, Table.replace_partitions]
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(make_df(spark, ("a", 1, 2020)))

    with pytest.raises(Exception, match="made-up task failure"):
        write(
            table,
            inject_failure(
                make_df(spark, *(("b", value, 2020) for value in range(40))),
                39,
                "value",
            ),
        )

    assert collect_sorted_rows(table.read()) == [("a", 1, 2020)]


def test_replace_slices_clears_target_partitions_without_new_rows(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        {"key": "string", "value": "int", "year": "int"},
        ["year", "key"],
    )
    table.append(
        make_df(spark, ("a", 1, 2020), ("b", 2, 2020), ("b", 3, 2021), ("b", 4, 2022))
    )

    table.replace_slices(make_df(spark, ("a", 5, 2020)), [2020, 2022])

    assert collect_sorted_rows(table.read()) == [("a", 5, 2020), ("b", 3, 2021)]


def test_move_never_overwrites_existing_file(spark, tmp_path):
    for name in ("source", "target"):
        (tmp_path / name).write_text(name)

    with pytest.raises(OSError, match="could not move"):
        FileSystem(spark, str(tmp_path)).move_files(
            {f"{tmp_path}/target": f"{tmp_path}/source"}
        )

    assert (tmp_path / "target").read_text() == "target"


def test_scratch_scope_removes_only_its_own_tables_from_shared_folder(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    unscoped_df = scratch.materialize(spark.range(3))
    files_before = list_data_files(shared_folder)

    with scratch.scratch_scope(spark):
        scratch.materialize(spark.range(5))
        assert list_data_files(shared_folder) > files_before

    assert list_data_files(shared_folder) == files_before
    assert unscoped_df.count() == 3


def test_cluster_without_shared_folder_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []

    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(9).count())]
        )

    assert counts == [9]
