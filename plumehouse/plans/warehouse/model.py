"""Table definitions and setup for the warehouse and the marts."""

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    dayofmonth,
    explode,
    hour,
    lit,
    minute,
    month,
    second,
    to_date,
    when,
    year,
)

from plumehouse.errors import InputError
from plumehouse.functions.keys import hash_key, strict_key
from plumehouse.functions.values import all_present
from plumehouse.schemas import (
    COORDINATE_COLUMNS,
    PLACE_NAME_COLUMNS,
    SITE_KEY,
    Columns,
    get_feed_column_types,
)
from plumehouse.session import run_concurrently
from plumehouse.sources.catalog import register_tables
from plumehouse.sources.filesystem import FileSystem
from plumehouse.sources.tables import Table


@dataclass(frozen=True, eq=False)
class Dimension:
    """Definition of a star schema dimension."""

    name: str
    key: str
    attributes: Columns
    identity: tuple[str, ...]
    """The attributes hashed into the surrogate key, in hashing order."""
    match_on: tuple[str, ...]
    """The merge key that the yearly load uses to detect existing members."""
    lookup_on: tuple[str, ...]
    """The join key between readings and members. A reading produces one fact per matching member."""


# Calendar attributes of the time dimension: name -> (SQL type, function that extracts it from the timestamp).
CALENDAR_FIELDS = {
    "extracted_date": ("date", to_date),
    "dayOfMonth": ("int", dayofmonth),
    "extracted_month": ("int", month),
    "extracted_year": ("int", year),
    "extracted_hour": ("int", hour),
    "extracted_minute": ("int", minute),
    "extracted_second": ("int", second),
}

UNIT = Dimension(
    "dim_unit",
    "unit_surr_key",
    get_feed_column_types("units_of_measure"),
    identity=("units_of_measure",),
    match_on=("units_of_measure",),
    lookup_on=("units_of_measure",),
)
UNCERTAINTY = Dimension(
    "dim_uncertainty",
    "uncert_surr_key",
    get_feed_column_types("uncertainty"),
    identity=("uncertainty",),
    match_on=("uncertainty",),
    lookup_on=("uncertainty",),
)
PARAMETER = Dimension(
    "dim_parameter",
    "parameter_surr_key",
    get_feed_column_types("parameter_code", "parameter_name"),
    identity=("parameter_code", "parameter_name"),
    match_on=("parameter_code",),
    lookup_on=("parameter_code",),
)
METHOD = Dimension(
    "dim_method",
    "method_surr_key",
    get_feed_column_types("method_code", "method_type", "method_name"),
    identity=("method_type", "method_code", "method_name"),
    match_on=("method_type", "method_code", "method_name"),
    lookup_on=("method_code",),
)
LOCATION = Dimension(
    "dim_location",
    "location_surr_key",
    get_feed_column_types(*SITE_KEY, *COORDINATE_COLUMNS, *PLACE_NAME_COLUMNS),
    identity=SITE_KEY,
    match_on=SITE_KEY,
    lookup_on=SITE_KEY,
)
DATETIME = Dimension(
    "dim_datetime",
    "date_surr_key",
    {
        "combined_datetime": "timestamp_ntz",
        **{name: sql_type for name, (sql_type, _) in CALENDAR_FIELDS.items()},
    },
    identity=("combined_datetime",),
    match_on=("combined_datetime",),
    lookup_on=("combined_datetime",),
)
DIMENSIONS = (UNIT, UNCERTAINTY, PARAMETER, METHOD, LOCATION, DATETIME)

FACT_TABLE = "fact"
FACT_KEY = "fact_surr_key"
FACT_COLUMNS = (
    FACT_KEY,
    "sample_measurement",
    *(dimension.key for dimension in DIMENSIONS),
)
PRIMARY_KEYS = {
    **{dimension.name: dimension.key for dimension in DIMENSIONS},
    FACT_TABLE: FACT_KEY,
}

_LOG_COLUMNS = {"load_year": "int", "finished_at": "timestamp"}

_MONTH_PARTITION_COLUMNS = {
    "extracted_year": "int",
    "extracted_month": "int",
    "parameter_name": "string",
}
_STATE_PARTITION_COLUMNS = {
    "extracted_year": "int",
    "state_name": "string",
    "parameter_name": "string",
}
_WIDE_COLUMNS = {
    FACT_KEY: "string",
    "sample_measurement": "float",
    "extracted_date": "date",
    **_MONTH_PARTITION_COLUMNS,
    **get_feed_column_types(*PLACE_NAME_COLUMNS),
}

# Parquet v2 pages use delta encoding, so consecutive numbers and the lengths of fixed-length strings take almost
# no space.
_DELTA_OPTIONS = {"parquet.writer.version": "v2"}

# Min/max statistics on hash keys never allow file skipping, and fact key cardinality is too high for a dictionary.
_HASH_KEY_OPTIONS = {
    **_DELTA_OPTIONS,
    **{
        f"parquet.column.statistics.enabled#{key}": "false"
        for key in PRIMARY_KEYS.values()
    },
    f"parquet.enable.dictionary#{FACT_KEY}": "false",
    # One year of time keys exceeds the default 1 MiB dictionary page, after which every row would store the full key.
    "parquet.dictionary.page.size": str(8 * 2**20),
    "parquet.block.size": str(32 * 2**20),
}


def member_key(dimension: Dimension) -> Column:
    """Build the yearly load's surrogate key. A null unit or time has no key; a null uncertainty uses the null marker."""
    if dimension is UNCERTAINTY:
        return strict_key("uncertainty")
    if len(dimension.identity) == 1:
        return when(all_present(*dimension.identity), hash_key(*dimension.identity))
    return hash_key(*dimension.identity)


@dataclass(frozen=True)
class Warehouse:
    """The star schema stored in `folder`, registered in the Spark catalog under `schema` if one is given."""

    spark: SparkSession
    folder: str
    schema: str | None = None
    key_type: str = "string"
    fact_partitions: Columns = field(default_factory=lambda: {"load_year": "int"})

    def dimension(self, dimension: Dimension) -> Table:
        """Return a dimension's table: surrogate key, attributes, and the load year that inserted each member."""
        columns = {
            dimension.key: self.key_type,
            **dimension.attributes,
            "load_year": "int",
        }
        return Table(self.spark, f"{self.folder}/{dimension.name}", columns)

    @property
    def fact(self) -> Table:
        columns = {
            **dict.fromkeys(FACT_COLUMNS, self.key_type),
            "sample_measurement": "float",
            **self.fact_partitions,
        }
        options = _HASH_KEY_OPTIONS if self.key_type == "string" else _DELTA_OPTIONS
        return Table(
            self.spark,
            f"{self.folder}/{FACT_TABLE}",
            columns,
            tuple(self.fact_partitions),
            options,
        )

    @property
    def tables(self) -> dict[str, Table]:
        return {
            **{dimension.name: self.dimension(dimension) for dimension in DIMENSIONS},
            FACT_TABLE: self.fact,
        }

    @property
    def load_log(self) -> Table:
        """The persistent log of finished years, written as the last step of a load."""
        return Table(self.spark, f"{self.folder}/load_log", _LOG_COLUMNS)

    def finished_years(self) -> set[int]:
        return {
            row.load_year
            for row in self.load_log.read().select("load_year").distinct().collect()
        }

    def mark_finished(self, years: Iterable[int]) -> None:
        year_col = explode(lit(list(years)).cast("array<int>")).alias("load_year")
        self.load_log.append(
            self.spark.sql("SELECT current_timestamp() AS finished_at").select(
                year_col, "*"
            )
        )
        self.sync_catalog()

    def require_stored(self) -> None:
        """Raise `InputError` if a table is missing, since it would otherwise be read as empty."""
        for name, table in self.tables.items():
            if not table.exists():
                raise InputError(f"there is no table {name} in {self.folder}")

    def require_own_layout(self) -> None:
        """Raise `InputError` if the existing fact table has the partition layout of a different load type."""
        partition_dirs = FileSystem(self.spark, self.folder).glob(
            f"{self.fact.path}/*=*"
        )
        if {
            posixpath.basename(path).partition("=")[0] for path in partition_dirs
        } - set(self.fact_partitions):
            raise InputError(
                f"the warehouse in {self.folder} was filled by another kind of load"
            )

    def create_if_absent(self) -> None:
        run_concurrently(
            self.spark, (table.create_if_absent for table in self.tables.values())
        )

    def sync_catalog(self) -> None:
        if self.schema:
            register_tables(self.spark, self.schema, self.folder, self.tables)


@dataclass(frozen=True)
class Marts:
    """The marts stored in `folder`, registered in the Spark catalog under `schema` if one is given."""

    spark: SparkSession
    folder: str
    schema: str | None = None

    @property
    def location_counts(self) -> Table:
        columns = {
            **get_feed_column_types(*PLACE_NAME_COLUMNS, *COORDINATE_COLUMNS),
            "total_readings": "bigint",
        }
        return Table(
            self.spark,
            f"{self.folder}/reading_location_counts",
            columns,
            PLACE_NAME_COLUMNS,
        )

    @property
    def metrics(self) -> Table:
        """The wide mart, partitioned by year, month and parameter, with each file sorted by state."""
        path = f"{self.folder}/combined_metrics_with_date"
        return Table(
            self.spark,
            path,
            _WIDE_COLUMNS,
            tuple(_MONTH_PARTITION_COLUMNS),
            _HASH_KEY_OPTIONS,
            sort_by=["state_name"],
        )

    @property
    def metrics_by_state(self) -> Table:
        """The same rows as `metrics`, partitioned by year, state and parameter for per-state extracts."""
        return Table(
            self.spark,
            f"{self.folder}/metrics_by_state",
            _WIDE_COLUMNS,
            tuple(_STATE_PARTITION_COLUMNS),
            _HASH_KEY_OPTIONS,
        )

    @property
    def summary(self) -> Table:
        """The wide mart aggregated by month, state, parameter and unit."""
        base_columns = {
            "extracted_month": "int",
            "units_of_measure": "string",
            "mart_rows": "bigint",
            "measured": "bigint",
        }
        columns = {
            **base_columns,
            "total": "double",
            "min_value": "float",
            "max_value": "float",
            **_STATE_PARTITION_COLUMNS,
        }
        return Table(
            self.spark,
            f"{self.folder}/gold_summary",
            columns,
            tuple(_STATE_PARTITION_COLUMNS),
        )

    @property
    def site_counts(self) -> Table:
        """Fact counts per location key and year, so that a map refresh only recounts the changed years."""
        columns = {LOCATION.key: "string", "facts": "bigint", "load_year": "int"}
        return Table(self.spark, f"{self.folder}/site_counts", columns, ["load_year"])

    @property
    def file_links(self) -> Table:
        """Lineage from raw files to wide mart partitions, with source line and mart row counts."""
        columns = {
            "file_path": "string",
            **_MONTH_PARTITION_COLUMNS,
            "source_lines": "bigint",
            "mart_rows": "bigint",
        }
        return Table(self.spark, f"{self.folder}/file_links", columns)

    @property
    def loads_shown(self) -> Table:
        """A snapshot of the warehouse's `load_log` as of the last mart refresh."""
        return Table(self.spark, f"{self.folder}/loads_shown", _LOG_COLUMNS)

    @property
    def tables(self) -> dict[str, Table]:
        return {
            "reading_location_counts": self.location_counts,
            "combined_metrics_with_date": self.metrics,
        }

    def sync_catalog(self) -> None:
        if self.schema:
            existing_tables = {
                name: table for name, table in self.tables.items() if table.exists()
            }
            register_tables(self.spark, self.schema, self.folder, existing_tables)


def set_up(warehouse: Warehouse, marts: Marts) -> None:
    """Create any missing schemas and tables, and truncate the fact table. Dimensions are preserved.

    The load log is truncated first, so that a backfill reloads every year if setup is interrupted.
    """
    warehouse.load_log.truncate()
    preserved_tables = [*map(warehouse.dimension, DIMENSIONS), *marts.tables.values()]
    run_concurrently(
        warehouse.spark,
        [
            warehouse.fact.truncate,
            *(table.create_if_absent for table in preserved_tables),
        ],
    )
    warehouse.sync_catalog()
    marts.sync_catalog()
