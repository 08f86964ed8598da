"""Readers for the input tables in a data directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from plumehouse import schemas
from plumehouse.operators.joins import broadcast_if_small
from plumehouse.schemas import GASES, MET, to_ddl
from plumehouse.sources.filesystem import FileSystem

GAS_READINGS = "gas_readings"
MET_READINGS = "met_readings"
REVISED_READINGS = "revised_readings"

FEED_TABLES = {GASES: GAS_READINGS, MET: MET_READINGS}
TABLES = {
    GAS_READINGS: schemas.READING_COLUMNS,
    MET_READINGS: schemas.READING_COLUMNS,
    REVISED_READINGS: schemas.REVISION_COLUMNS,
    "feed_lines": schemas.LINE_COLUMNS,
    "unit_conversions": schemas.UNIT_COLUMNS,
    "gas_limits": schemas.LIMIT_COLUMNS,
    "index_bands": schemas.BAND_COLUMNS,
}


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table as NAME.parquet, either a single file or a directory of files.

    The ingest jobs write their typed feeds in this layout, so their output directory is also a dataset.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return FileSystem(self.spark, self.folder).exists(self.path(table))

    def feed(self, feed: str) -> DataFrame:
        """Read a typed feed, with its name in `feed` and the year of `date_gmt` in `extracted_year`.

        If the feed is partitioned by year, `extracted_year` is its partition column and filters on it prune partitions.
        """
        return self.table(FEED_TABLES[feed])

    def gases(self) -> DataFrame:
        return self.feed(GASES)

    def weather(self) -> DataFrame:
        return self.feed(MET)

    def readings(self) -> DataFrame:
        """Return the union of both feeds, including duplicates."""
        return self.gases().unionByName(self.weather())

    def revisions(self) -> DataFrame:
        """Return the readings that the source later republished."""
        return self.table(REVISED_READINGS)

    def feed_lines(self) -> DataFrame:
        """Return the archive of raw CSV files, one row per line."""
        return self.table("feed_lines")

    def unit_conversions(self) -> DataFrame:
        """Return the shift and factor that convert each listed unit to its base unit."""
        return broadcast_if_small(self.table("unit_conversions"))

    def gas_limits(self) -> DataFrame:
        """Return the hourly alert threshold for each gas and unit."""
        return broadcast_if_small(self.table("gas_limits"))

    def index_bands(self) -> DataFrame:
        """Return the bands that map each gas's values to the air quality index."""
        return broadcast_if_small(self.table("index_bands"))

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return _with_feed_and_year(
            self.spark.read.schema(to_ddl(TABLES[name])).parquet(self.path(name)), name
        )

    def stream(
        self, name: str, columns: Sequence[str], files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the given columns of a table as a file stream. The table must be stored as a directory."""
        # Declaring the year column keeps the schema stable when an empty feed gets its first partition.
        schema = to_ddl(
            {
                **{column: TABLES[name][column] for column in columns},
                "extracted_year": "int",
            }
        )
        reader = self.spark.readStream.schema(schema).options(
            **file_stream_options(files_per_batch)
        )
        return _with_feed_and_year(
            reader.parquet(self.path(name)).drop("extracted_year"), name
        )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build file stream options. With the default `maxFileAge`, Spark skips files over a week older than the newest."""
    return {
        "maxFileAge": "36500d",
        **({"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}),
    }


def _with_feed_and_year(df: DataFrame, table: str) -> DataFrame:
    derived_columns = {
        "feed": lit(feed) for feed, name in FEED_TABLES.items() if name == table
    }
    if "extracted_year" in df.columns:
        derived_columns["extracted_year"] = col("extracted_year").cast("int")
    elif "date_gmt" in df.columns:
        derived_columns["extracted_year"] = year("date_gmt")
    return df.withColumns(derived_columns)
