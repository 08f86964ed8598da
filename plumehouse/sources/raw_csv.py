"""Readers for the raw feeds: CSV files with a header row, stored under ROOT/YEAR/FEED."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    octet_length,
    regexp_replace,
    when,
    year,
)

from plumehouse.errors import InputError
from plumehouse.schemas import RAW_COLUMNS, Columns, column_name, to_ddl
from plumehouse.sources.dataset import file_stream_options
from plumehouse.sources.filesystem import FileSystem

# CSV format of the feed files. Quotes inside quoted fields are doubled; backslash is not an escape character.
CSV_DIALECT = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "HH:mm[:ss]",
    "enableDateTimeParsingFallback": "false",
}

# Skip headers and blank lines, and read each remaining line as one field, since no line can contain this separator.
_WHOLE_LINE_OPTIONS = {"header": "true", "sep": "\r", "quote": "", "escape": ""}

_CSV_FIELD_PATTERN = r'(?:"[^"]*+"?+)*+[^,]*+,'
_LONG_LINE_THRESHOLD_BYTES = 2048


def list_feed_folders(spark: SparkSession, raw_dir: str, feed: str) -> list[str]:
    """List a feed's directories for all years. Raise if `raw_dir` is missing, so it is not mistaken for empty input."""
    fs = FileSystem(spark, raw_dir)
    if not fs.exists(raw_dir):
        raise InputError(f"there is no raw folder {raw_dir}")
    return fs.glob(f"{raw_dir}/*/{feed}")


def read_raw_feed(spark: SparkSession, raw_dir: str, feed: str) -> DataFrame:
    """Read a feed's files as typed rows. Fields map to columns by position, and unparseable values become null."""
    folders = list_feed_folders(spark, raw_dir, feed)
    return _parse_feed_lines(
        spark.read.schema("line string").options(**_WHOLE_LINE_OPTIONS).csv(folders)
    )


def stream_raw_feed(
    spark: SparkSession, raw_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's files, parsed as in `read_raw_feed`, regardless of their year or modification time."""
    reader = spark.readStream.schema("line string").options(**_WHOLE_LINE_OPTIONS)
    return _parse_feed_lines(
        reader.options(**file_stream_options(files_per_batch)).csv(
            f"{raw_dir}/*/{feed}"
        )
    )


def parse_csv_line(line: Column, columns: Columns, **options: str) -> Column:
    """Parse a CSV line with any number of fields into a struct.

    Spark's parser fails the job on lines with many thousands of fields. Long lines are therefore truncated after the
    comma that follows the last declared field, so they can still be detected as having too many fields.
    """
    truncated_line = regexp_replace(
        line, rf"(?s)\A((?:{_CSV_FIELD_PATTERN}){{{len(RAW_COLUMNS)}}}).+", "$1"
    )
    bounded_line = when(
        octet_length(line) > _LONG_LINE_THRESHOLD_BYTES, truncated_line
    ).otherwise(line)
    return from_csv(bounded_line, to_ddl(columns), {**CSV_DIALECT, **options})


def raw_file_path() -> Column:
    """Return each row's source file path as YEAR/FEED/NAME."""
    return expr(
        "url_decode(replace(substring_index(_metadata.file_path, '/', -3), '+', '%2B')) AS file_path"
    )


def _parse_feed_lines(lines: DataFrame) -> DataFrame:
    parsed = lines.select(
        parse_csv_line(col("line"), RAW_COLUMNS).alias("cells"), raw_file_path()
    )
    parsed = parsed.select("cells.*", "file_path")
    return parsed.toDF(*map(column_name, parsed.columns)).withColumn(
        "extracted_year", year("date_gmt")
    )
