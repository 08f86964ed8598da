"""Synthetic monitoring network data, deliberately corrupted in every way the input schemas allow."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from plumehouse import schemas
from tests.builders import (
    HEADER,
    csv_line,
    make_hourly_readings,
    make_reading,
    write_dataset,
)

# Coordinates by site key: a chain of nearby sites, two co-located sites, the date line, a pole, and a missing location.
SITES = {
    (1, 1, 1): (40.0, -100.0),
    (1, 1, 2): (40.006, -100.0),
    (1, 2, 1): (40.012, -100.001),
    (2, 1, 5_000_000_000): (40.3, -100.2),
    (2, 1, 7): (40.3, -100.2),
    (3, 1, 1): (-17.01, 179.998),
    (3, 2, 1): (-17.012, -179.999),
    (-4, 0, 0): (89.9, 10.0),
    (5, 1, 1): (0.0, 0.0),
}

# Start times of periods that span a leap day, the start of daylight saving time, and month and year boundaries.
PERIOD_STARTS = (
    "2019-12-31 10:00",
    "2020-02-29 12:00",
    "2020-03-08 00:00",
    "2020-07-31 08:00",
    "2021-07-30 20:00",
)
LATER_PERIOD_STARTS = ("2022-07-01 00:00", "2022-12-31 00:00")

GASES = {
    schemas.OZONE: ("Ozone", "ppb", 50),
    schemas.NITROGEN_DIOXIDE: ("Nitrogen dioxide", "ppb", 35),
}
WEATHER = {
    schemas.TEMPERATURE: ("Temperature", "degF", 60),
    schemas.WIND_SPEED: ("Wind speed", "m/s", 25),
    schemas.WIND_DIRECTION: ("Wind direction", "degrees", 340),
    schemas.HUMIDITY: ("Humidity", "percent", 60),
    schemas.DEW_POINT: ("Dew point", "degF", 48),
}

EDGE_CASE_VALUES = {
    "state_code": [None],
    "county_code": [None],
    "site_num": [None],
    "parameter_code": [
        None,
        schemas.OZONE,
        schemas.TEMPERATURE,
        schemas.SULFUR_DIOXIDE,
    ],
    "poc": [None, "", "10", "2", "NULL"],
    "latitude": [None, 0.0, -0.0, math.nan, math.inf, 91.0, 40.015625, -0.000001],
    "longitude": [None, 0.0, 100.0, -math.inf, -100.125],
    "datum": [None, "", "😀"],
    "date_local": [None, "06/01/2020", "2021-02-30", "2020-6-1", " 2020-06-01"],
    "time_local": [None, "24:00", "7:00", "07:00\n", "07:00:00"],
    "date_gmt": [None, date(1969, 12, 31)],
    "time_gmt": [
        None,
        datetime(1960, 1, 1, 2, 30, 15, 999_999),
        datetime(2020, 1, 1, 23, 59, 59, 500_000),
    ],
    "sample_measurement": [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -3.5, 900.0],
    "units_of_measure": [None, "", "PPM", "ppb ", "ppm", "degC"],
    "mdl": [None, "n/a", "", "45", "1e3"],
    "uncertainty": ["NULL", "0.1", "0.10", ""],
    "qualifier": ["SU", "EV", "MT", ""],
    "method_code": [None, "11", "011_1"],
    "date_of_last_change": [None, "", "2025-01-01"],
}

# Each of these causes fact rows to fan out, so each is used only once per year.
EDGE_CASE_LABELS = [
    {"parameter_name": None},
    {"parameter_name": "", "parameter_code": 1},
    {"parameter_name": "O₃ a/b=c%20:*", "parameter_code": 2},
    {"method_type": None, "method_name": "long " * 300},
    {"state_name": None, "site_num": 2},
    {"county_name": "__HIVE_DEFAULT_PARTITION__", "county_code": 7},
    {"county_name": "", "county_code": 8},
    {"county_name": "007", "state_name": "_1.50", "county_code": 9},
    {"county_name": "LAKE, O' ", "county_code": 10},
]

MALFORMED_VALUES = {
    "state_code": ["CC", "", "99999999999"],
    "site_num": ["1x"],
    "latitude": ["north", ""],
    "date_gmt": ["2020-13-01", "2021-02-29", "someday"],
    "time_gmt": ["25:00", "12:60", "noon", ""],
    "sample_measurement": ["n/a"],
}


def write_edge_case_dataset(output_dir: Path) -> str:
    """Write all input tables for the synthetic network. The output is deterministic."""
    rng = random.Random(7)
    gases, weather = _generate_feed(rng, GASES, list(SITES)), _generate_feed(
        rng, WEATHER, list(SITES)[::3]
    )
    files = _generate_raw_files(rng, gases, weather)
    gases, weather = _corrupt_rows(rng, gases + _make_special_cases()), _corrupt_rows(
        rng, weather
    )
    resent = [
        {"feed": feed, **row}
        for feed, rows in zip(schemas.FEEDS, (gases, weather))
        for row in rows[::12]
    ]
    corrections = _corrupt_rows(rng, resent * 2, odd_share=0.8)
    revisions = [
        {"revision_id": revision_id, **row}
        for revision_id, row in enumerate(corrections)
    ]
    return write_dataset(output_dir, gases, weather, revisions, files)


def _generate_feed(
    rng: random.Random, parameters: dict, sites: list[tuple]
) -> list[dict]:
    rows = []
    for site in sites:
        site_fields = dict(
            zip((*schemas.SITE_KEY, *schemas.COORDINATE_COLUMNS), (*site, *SITES[site]))
        )
        for start in (*rng.sample(PERIOD_STARTS, 4), *LATER_PERIOD_STARTS):
            for code, (name, unit, baseline) in parameters.items():
                values = (
                    round(baseline + 15 * math.sin(hour / 4) + rng.gauss(0, 4), 1)
                    for hour in range(38)
                )
                with_gaps = (None if rng.random() < 0.06 else value for value in values)
                parameter = {
                    "parameter_code": code,
                    "parameter_name": name,
                    "units_of_measure": unit,
                }
                rows += make_hourly_readings(
                    with_gaps,
                    start,
                    **site_fields,
                    **parameter,
                    state_name=f"State {site[0]}",
                )
    return rows


def _make_special_cases() -> list[dict]:
    flatline_across_years = make_hourly_readings(
        [0.0, -0.0] * 9, "2020-12-31 17:00", poc="3"
    )
    second_instrument = make_hourly_readings(range(30, 70), "2022-07-01 00:00", poc="2")
    tie_then_relocation = [
        make_reading(f"{year}-07-0{day} 02:00", site_num=9, latitude=latitude)
        for year, latitudes in {
            2020: (41.0, 41.5, None),
            2021: (42.0,),
            2023: (41.0,),
        }.items()
        for latitude in latitudes
        for day in (1, 2)
    ]
    labels = [
        make_reading(f"{year}-07-04 12:00", **fields)
        for fields in EDGE_CASE_LABELS
        for year in (2020, 2021)
    ]
    may_readings = [
        row
        for year, baseline in {2018: 20, 2020: 31, 2021: 27, 2023: 40}.items()
        for row in make_hourly_readings(
            range(baseline, baseline + 36),
            f"{year}-05-10 00:00",
            site_num=2,
            latitude=40.006,
        )
    ]
    duplicates = [make_reading("2021-07-31 03:00", 75.0)] * 300
    return (
        flatline_across_years
        + second_instrument
        + tie_then_relocation
        + labels
        + may_readings
        + duplicates
    )


def _corrupt_rows(
    rng: random.Random, rows: list[dict], odd_share: float = 0.12
) -> list[dict]:
    """Return the rows shuffled, injecting edge-case values, duplicates and resent rows with a different measurement."""
    result = []
    for row in rows:
        if rng.random() < odd_share:
            column = rng.choice(list(EDGE_CASE_VALUES))
            row = {**row, column: rng.choice(EDGE_CASE_VALUES[column])}
        result += [row] * rng.choices((1, 2, 3), (95, 4, 1))[0]
        if rng.random() < 0.02 and row["time_gmt"]:
            resent_time = row["time_gmt"] + timedelta(minutes=rng.choice((0, 0, 20)))
            value = rng.choice(EDGE_CASE_VALUES["sample_measurement"])
            result.append({**row, "time_gmt": resent_time, "sample_measurement": value})
    rng.shuffle(result)
    return result


def _generate_raw_files(
    rng: random.Random, gases: list[dict], weather: list[dict]
) -> dict[str, list[str]]:
    def sample_lines(rows: list[dict]) -> list[str]:
        return [csv_line(row) for row in rng.sample(rows, 25)]

    unparseable = [
        csv_line(**{column: text})
        for column, texts in MALFORMED_VALUES.items()
        for text in texts
    ]
    malformed = [
        "",
        "   ",
        "not a reading",
        HEADER,
        csv_line() + ',"extra"',
        '"1","1","1"',
        "," * 23,
    ]
    quoted = [
        csv_line(
            county_name=' Lake, "Upper" ',
            site_num="0003",
            time_gmt="02:30:15",
            method_name="a\\b",
        )
    ]
    return {
        "2020/gases/plain.csv": [
            HEADER,
            *sample_lines(gases),
            *unparseable,
            *malformed,
            *quoted,
        ],
        "2020/met/marked.csv": ["\ufeff" + HEADER.lower(), *sample_lines(weather)],
        "2021/gases/no header.csv": sample_lines(gases),
        "2021/gases/_blank_start.csv": ["", *sample_lines(gases)],
        "2021/met/only_header.csv": [HEADER + ",Extra"],
        "2021/met/swapped.csv": [
            HEADER.replace('"Latitude","Longitude"', '"Longitude","Latitude"'),
            *sample_lines(weather),
        ],
        "2021/staging/copy.csv": [HEADER, *sample_lines(gases)],
        "2021/gases/deeper/copy.csv": [HEADER, *sample_lines(gases)],
    }
