"""Builders for small test inputs. All sites, names and measurements are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plumehouse import schemas
from plumehouse.sources.dataset import TABLES

HEADER = ",".join(f'"{name}"' for name in schemas.RAW_COLUMNS)
OZONE_LIMIT_PPB = 60.0

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The date part of `time_gmt` is a placeholder. On this date the test time zone has a DST gap from 02:00 to 03:00.
_IMPORT_DATE = date(2025, 3, 9)

_RULE_TABLES = {
    "unit_conversions": [
        *(
            (unit, unit, 0.0, 1.0)
            for unit in ("ppb", "degC", "m/s", "degrees", "percent")
        ),
        ("ppm", "ppb", 0.0, 1000.0),
        ("degF", "degC", -32.0, 5 / 9),
    ],
    "gas_limits": [
        (schemas.OZONE, "ppb", OZONE_LIMIT_PPB),
        (schemas.OZONE, "ppm", OZONE_LIMIT_PPB / 1000),
        (schemas.NITROGEN_DIOXIDE, "ppb", 45.0),
        (schemas.SULFUR_DIOXIDE, "ppb", 0.0),
    ],
    "index_bands": [
        (schemas.OZONE, "ppb", 0.0, 50.0, 0, 40, "good"),
        (schemas.OZONE, "ppb", 50.0, 200.0, 40, 100, "poor"),
        (schemas.NITROGEN_DIOXIDE, "ppb", 0.0, 50.0, 0, 40, "good"),
        (schemas.NITROGEN_DIOXIDE, "ppb", 40.0, 90.0, 30, 100, "overlapping"),
    ],
}


def make_reading(
    timestamp: str | datetime = "2020-06-01 00:00",
    value: float | None = 30.0,
    **columns: object,
) -> dict:
    """Build an ozone reading for site 1 at a GMT timestamp, with optional column overrides."""
    gmt_time = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    local_time = gmt_time - timedelta(hours=5)
    defaults = {
        "state_code": 1,
        "county_code": 1,
        "site_num": 1,
        "parameter_code": schemas.OZONE,
        "poc": "1",
        "latitude": 40.0,
        "longitude": -100.0,
        "datum": "GEO-A",
        "parameter_name": "Ozone",
        "date_local": local_time.date().isoformat(),
        "time_local": f"{local_time:%H:%M}",
        "date_gmt": gmt_time.date(),
        "time_gmt": datetime.combine(_IMPORT_DATE, gmt_time.time()),
        "sample_measurement": value,
        "units_of_measure": "ppb",
        "mdl": "0.5",
        "uncertainty": None,
        "qualifier": None,
        "method_type": "Primary",
        "method_code": "011",
        "method_name": "Optical cell",
        "state_name": "Northland",
        "county_name": "Lake",
        "date_of_last_change": "2024-01-01",
    }
    return {**defaults, **columns}


def make_hourly_readings(
    values: Iterable[float | None], start: str = "2020-06-01 00:00", **columns: object
) -> list[dict]:
    """Build one reading per hour from `start`, skipping hours whose value is None."""
    start_time = datetime.fromisoformat(start)
    hourly_values = (
        (hour, value) for hour, value in enumerate(values) if value is not None
    )
    return [
        make_reading(start_time + timedelta(hours=hour), float(value), **columns)
        for hour, value in hourly_values
    ]


def make_revision(
    revision_id: int, *args: object, feed: str = schemas.GASES, **columns: object
) -> dict:
    """Build a revised reading with its revision ID and feed."""
    return {"revision_id": revision_id, "feed": feed, **make_reading(*args, **columns)}


def csv_line(row: Mapping[str, object] | None = None, **cells: str) -> str:
    """Serialize a reading as a raw CSV line. `cells` overrides the text of individual fields."""
    row = dict(row or make_reading())
    row["time_gmt"] = row["time_gmt"] and f"{row['time_gmt']:%H:%M:%S}".removesuffix(
        ":00"
    )
    fields = ("" if cell is None else str(cell) for cell in {**row, **cells}.values())
    return ",".join('"' + field.replace('"', '""') + '"' for field in fields)


def write_table(
    path: Path, table_name: str, rows: Sequence[Mapping[str, object]]
) -> None:
    """Write rows to a single Parquet file using the schema of the given input table."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in TABLES[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_dataset(
    folder: Path,
    gases: Sequence[dict] = (),
    weather: Sequence[dict] = (),
    revisions: Sequence[dict] = (),
    files: Mapping[str, Sequence[str]] | None = None,
) -> str:
    """Write all input tables to `folder`. `files` maps each raw file path to its lines."""
    lines = [
        (path, line_number, text)
        for path, texts in (files or {}).items()
        for line_number, text in enumerate(texts, 1)
    ]
    tables = {
        "gas_readings": gases,
        "met_readings": weather,
        "revised_readings": revisions,
    }
    for name, rows in {**_RULE_TABLES, "feed_lines": lines}.items():
        tables[name] = [dict(zip(TABLES[name], row)) for row in rows]
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_raw_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write raw files under `folder`. `files` maps each relative path to its lines."""
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)
