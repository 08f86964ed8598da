"""End-to-end CLI tests, from raw files to marts."""

import re

import pytest

from plumehouse.cli import main
from plumehouse.plans.warehouse.model import Marts
from plumehouse.queries import QUERIES
from tests.builders import (
    HEADER,
    csv_line,
    make_hourly_readings,
    make_reading,
    make_revision,
    write_raw_files,
)
from tests.support import list_data_files, collect_sorted_rows


def run(command):
    return main(command.split())


@pytest.fixture
def raw(tmp_path):
    """Write raw files with three readings for one site across two years, plus one duplicate."""
    files = {
        "2020/gases/a.csv": [HEADER, csv_line(), csv_line()],
        "2021/met/a.csv": [
            HEADER,
            *map(csv_line, make_hourly_readings([1, 2], "2021-01-01 00:00")),
        ],
    }
    return write_raw_files(tmp_path / "raw", files)


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0

    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_check_raw_passes_valid_files_and_fails_on_shifted_columns(
    spark, tmp_path, raw, capsys
):
    assert run(f"check-raw --raw {raw} --out {tmp_path}/checked") == 0
    write_raw_files(
        tmp_path / "raw",
        {"2021/met/shifted.csv": [f"Extra,{HEADER}", f"x,{csv_line()}"]},
    )
    assert run(f"check-raw --raw {raw} --out {tmp_path}/checked") == 1

    output = capsys.readouterr()
    assert output.out.splitlines() == ["quarantined lines: 0", "quarantined lines: 1"]
    assert "2021/met/shifted.csv" in output.err


def test_store_by_state_output_is_readable_by_other_commands(spark, tmp_path, dataset):
    data = dataset(
        make_hourly_readings([2, 1]), make_hourly_readings([3], "2019-01-01 00:00")
    ).folder

    assert run(f"store-by-state --data {data} --out {tmp_path}/feeds") == 0
    assert run(f"export --data {tmp_path}/feeds --out {tmp_path}") == 0
    assert run(f"update-history --data {tmp_path}/feeds --warehouse {tmp_path}") == 0

    exported_df = spark.read.parquet(f"{tmp_path}/readings_in_time_order")
    assert collect_sorted_rows(exported_df, "row_no", "sample_measurement") == [
        (1, 3.0),
        (2, 2.0),
        (3, 1.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/location_history"), "valid_from_year"
    ) == [(2019,)]


def test_builds_layers_incrementally_and_reports_primary_key_violation(
    spark, tmp_path, raw, capsys
):
    data, warehouse, marts = (
        f"--{name} {tmp_path}/{name}" for name in ("data", "warehouse", "marts")
    )

    assert run(f"ingest --raw {raw} --out {tmp_path}/data") == 0
    assert run(f"setup {warehouse} {marts}") == 0
    assert run(f"load-year {data} {warehouse} --year 2020") == 0
    assert run(f"backfill {data} {warehouse}") == 0
    assert run(f"refresh {warehouse} {marts}") == 0
    assert run(f"check-keys {warehouse}") == 1

    output = capsys.readouterr()
    assert "loaded years: 2021" in output.out
    assert "primary key" in output.err
    assert collect_sorted_rows(
        Marts(spark, f"{tmp_path}/marts").location_counts.read(), "total_readings"
    ) == [(4,)]


@pytest.mark.parametrize(
    "command",
    [
        "ingest --raw {root}/mistyped --out {data}",
        "store-by-state --data {data} --out file://{data}/",
        "refresh --warehouse {root}/mistyped --marts {root}/marts --full",
        "check-keys --warehouse {root}/mistyped",
        "compact --warehouse {root}/yearly",
        "serve --marts {root}/mistyped --dashboard trend",
        "extract-state --marts {root}/mistyped --state Northland",
        "load-strict --data {data} --warehouse {root}/yearly",
        "rebuild-all --data {data} --warehouse {root}/yearly",
    ],
)
def test_rejects_invalid_directory_before_writing(spark, tmp_path, dataset, command):
    data = dataset([make_reading()]).folder
    (tmp_path / "yearly/fact/load_year=2020").mkdir(parents=True)
    paths_before = set(tmp_path.rglob("*"))

    assert run(command.format(root=tmp_path, data=data)) == 1

    assert set(tmp_path.rglob("*")) == paths_before


def test_strict_warehouse_marts_count_each_reading_once(spark, tmp_path, dataset):
    data = dataset([make_reading(), make_reading()]).folder
    warehouse = f"--warehouse {tmp_path}/warehouse"

    assert run(f"load-strict --data {data} {warehouse}") == 0
    assert run(f"check-keys {warehouse}") == 0
    assert run(f"refresh {warehouse} --marts {tmp_path}/marts --strict") == 0

    marts = Marts(spark, f"{tmp_path}/marts")
    assert collect_sorted_rows(marts.location_counts.read(), "total_readings") == [(1,)]
    assert collect_sorted_rows(
        marts.metrics.read(), "extracted_year", "parameter_name"
    ) == [(2020, "Ozone")]


def test_query_writes_result(spark, tmp_path, dataset):
    data = dataset(make_hourly_readings([1, 2, 6])).folder

    assert (
        run(
            f"query --name dashboard_parameter_comparison --data {data} --out {tmp_path}/out"
        )
        == 0
    )

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "mean_value", "median_value"
    ) == [(3.0, 2.0)]


def test_late_arriving_rows_propagate_to_marts_dashboards_and_state_extract(
    spark, tmp_path, dataset
):
    data_dir = dataset(
        make_hourly_readings([1, 2]),
        revisions=[
            make_revision(1, value=9.0),
            make_revision(2, "2020-06-01 05:00", 6.0),
        ],
    ).folder
    data = f"--data {data_dir}"
    warehouse = f"--warehouse {tmp_path}/warehouse"
    marts = f"--marts {tmp_path}/marts"
    for command in (
        f"backfill {data}",
        f"refresh {marts}",
        f"summarise {marts}",
        f"keep-by-state {marts}",
    ):
        assert run(f"{command} {warehouse}") == 0

    assert run(f"restate-year {data} {warehouse} --year 2020") == 0
    assert run(f"refresh {warehouse} {marts}") == 0

    assert run(f"serve {marts} --dashboard parameter --out {tmp_path}/served") == 0
    assert run(f"extract-state {marts} --state Northland --out {tmp_path}/extract") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/served"), "mart_rows", "mean_value"
    ) == [(3, 3.0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/extract"), "sample_measurement"
    ) == [(1.0,), (2.0,), (6.0,)]


def test_build_all_supports_lineage_publish_and_refresh_year(spark, tmp_path, raw):
    layer_args = f"--warehouse {tmp_path}/warehouse --marts {tmp_path}/marts"
    publish_cmd = f"publish {layer_args} --rebuilt {tmp_path}/rebuilt --schema a --rebuilt-schema b --marts-schema c"
    assert (
        run(f"build-all --raw {raw} --out {tmp_path} --years-per-step 0 --lineage") == 0
    )
    assert run(publish_cmd) == 1

    assert (
        run(f"rebuild-all --data {tmp_path}/feeds --warehouse {tmp_path}/rebuilt") == 0
    )
    assert run(f"refresh-year {layer_args} --year 2021 --out {tmp_path}/changes") == 0
    assert run(publish_cmd) == 0

    lineage = collect_sorted_rows(
        Marts(spark, f"{tmp_path}/marts").file_links.read(), "file_path", "mart_rows"
    )
    assert lineage == [("2020/gases/a.csv", 2), ("2021/met/a.csv", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/changes"), "rows_after", "rows_added"
    ) == [(2, 0), (2, 0)]
    assert [
        spark.table(name).count()
        for name in ("a.fact", "b.fact", "c.combined_metrics_with_date")
    ] == [4, 4, 4]


def test_compacts_incrementally_loaded_warehouse(spark, tmp_path, raw):
    assert run(f"follow-raw --raw {raw} --out {tmp_path}/feeds") == 0
    write_raw_files(tmp_path / "raw", {"2020/gases/late.csv": [HEADER, csv_line()]})
    assert run(f"follow-raw --raw {raw} --out {tmp_path}/feeds") == 0
    assert (
        run(
            f"follow --job star-load --data {tmp_path}/feeds --out {tmp_path}/warehouse"
        )
        == 0
    )

    assert run(f"compact --warehouse {tmp_path}/warehouse") == 0

    assert len(list_data_files(tmp_path / "warehouse/fact")) == 2
    assert spark.read.parquet(f"{tmp_path}/warehouse/fact").count() == 5
