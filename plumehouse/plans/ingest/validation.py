"""Validation of raw lines to catch errors that the permissive CSV reader silently ignores."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    nullifzero,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    when,
    year,
    zip_with,
)

from plumehouse.errors import IntegrityError
from plumehouse.functions.clock import CLOCK_PATTERN, DATE_PATTERN
from plumehouse.functions.text import matches
from plumehouse.schemas import READING_COLUMNS
from plumehouse.session import run_concurrently
from plumehouse.sources.line_archive import filter_feed_lines, is_data_line
from plumehouse.sources.raw_csv import parse_csv_line
from plumehouse.sources.tables import Table

# Columns that must be non-empty in every line.
REQUIRED_COLUMNS = (
    "state_code",
    "county_code",
    "site_num",
    "parameter_code",
    "latitude",
    "longitude",
    "parameter_name",
    "date_gmt",
    "time_gmt",
    "state_name",
    "county_name",
)

# The only accepted format for each SQL type.
TYPE_PATTERNS = {
    "int": r"[0-9]+",
    "bigint": r"[0-9]+",
    "float": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{CLOCK_PATTERN}(?::[0-5][0-9])?",
}

_SOURCE_COLUMNS = {"file_path": "string", "line_no": "bigint"}
_ERROR_COLUMNS = {"reason": "string", "bad_column": "string", "line_text": "string"}
_PARTITION_COLUMNS = {"feed": "string", "extracted_year": "int"}


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each feed file's header with the schema's columns, by position.

    Fields are mapped by position, so a file with swapped or missing columns would be misread without any error.
    """
    files = filter_feed_lines(
        lines.groupBy("file_path").agg(count_if(is_data_line()).alias("data_lines"))
    )
    headers = lines.filter(col("line_no") == 1).select("file_path", "line_text")
    cleaned_header = regexp_replace(coalesce("line_text", lit("")), r'\A\uFEFF|"', "")
    header_names = split(translate(lower(cleaned_header), " ", "_"), ",")
    name_matches = zip_with(
        header_names,
        lit(list(READING_COLUMNS)),
        lambda actual, expected: actual.eqNullSafe(expected),
    )
    first_mismatch = array_position(name_matches, False)
    return files.join(headers, "file_path", "left").select(
        "file_path",
        "feed",
        size(header_names).alias("header_cells"),
        nullifzero(first_mismatch).cast("int").alias("first_mismatch"),
        (first_mismatch == 0).alias("header_ok"),
        "data_lines",
    )


def require_declared_headers(lines: DataFrame) -> None:
    """Raise `IntegrityError` if any feed file fails `check_headers`."""
    invalid_count, example_path = (
        check_headers(lines)
        .filter(~col("header_ok"))
        .agg(count("*"), F.min("file_path"))
        .first()
    )
    if invalid_count:
        raise IntegrityError(
            f"the header is not as declared in {invalid_count} of the files, such as {example_path}"
        )


def validate_lines(data_lines: DataFrame) -> DataFrame:
    """Strictly parse lines into typed columns, setting `reason` and the first `bad_column` for invalid lines."""
    string_schema = dict.fromkeys([*READING_COLUMNS, "miscounted"], "string")
    raw_cells = parse_csv_line(
        col("line_text"), string_schema, columnNameOfCorruptRecord="miscounted"
    )
    typed_values = {
        name: _parse_cell(col("cells")[name], sql_type)
        for name, sql_type in READING_COLUMNS.items()
    }
    cell_count_error = when(
        col("cells.miscounted").isNotNull(), _error_struct("cell_count", None)
    )
    cols_to_validate = [
        name
        for name, sql_type in READING_COLUMNS.items()
        if name in REQUIRED_COLUMNS or sql_type != "string"
    ]
    return (
        data_lines.withColumn("cells", raw_cells)
        .withColumns(typed_values)
        .withColumn(
            "fault", coalesce(cell_count_error, *map(_cell_error, cols_to_validate))
        )
        .select(*data_lines.columns, *READING_COLUMNS, "fault.*")
    )


@dataclass(frozen=True)
class ValidationOutput:
    """Output tables of `validate_and_quarantine_lines`: accepted typed rows and quarantined lines."""

    accepted: Table
    quarantine: Table


def validate_and_quarantine_lines(lines: DataFrame, out_dir: str) -> ValidationOutput:
    """Write valid data lines as typed rows and quarantine the invalid ones.

    Both tables are partitions of a single write, so lines are parsed once and the tables are committed together.
    Raises `IntegrityError` if the accepted and rejected counts do not add up to the input count.
    """
    spark = lines.sparkSession
    data_lines = filter_feed_lines(lines).filter(is_data_line())
    is_valid = col("reason").isNull()
    validated_lines = validate_lines(data_lines).withColumns(
        {
            "verdict": when(is_valid, "accepted").otherwise("rejected"),
            "extracted_year": when(is_valid, year("date_gmt")),
            "line_text": when(~is_valid, col("line_text")),
        }
    )
    base_path = f"{out_dir}/checked_lines"
    Table.like(validated_lines, base_path, ("verdict", *_PARTITION_COLUMNS)).overwrite(
        validated_lines
    )

    accepted = Table(
        spark,
        f"{base_path}/verdict=accepted",
        {**_SOURCE_COLUMNS, **READING_COLUMNS, **_PARTITION_COLUMNS},
        tuple(_PARTITION_COLUMNS),
    )
    quarantine = Table(
        spark,
        f"{base_path}/verdict=rejected",
        {**_SOURCE_COLUMNS, **_ERROR_COLUMNS, **_PARTITION_COLUMNS},
        tuple(_PARTITION_COLUMNS),
    )
    total_count, accepted_count, rejected_count = run_concurrently(
        spark, (df.count for df in (data_lines, accepted.read(), quarantine.read()))
    )
    if accepted_count + rejected_count != total_count:
        raise IntegrityError(
            f"{total_count} lines were checked, but {accepted_count} accepted and {rejected_count} rejected"
        )
    return ValidationOutput(accepted, quarantine)


def _parse_cell(cell: Column, sql_type: str) -> Column:
    """Cast a cell to `sql_type`. Returns null if it is empty, has an unexpected format or fails the cast."""
    if sql_type == "string":
        return cell
    text = concat(lit("1970-01-01 "), cell) if sql_type == "timestamp_ntz" else cell
    return when(matches(cell, TYPE_PATTERNS[sql_type]), text.try_cast(sql_type))


def _cell_error(name: str) -> Column:
    missing_error = _error_struct("missing", name) if name in REQUIRED_COLUMNS else None
    return when(col("cells")[name].isNull(), missing_error).when(
        col(name).isNull(), _error_struct("unparsable", name)
    )


def _error_struct(reason: str, column: str | None) -> Column:
    return struct(
        lit(reason).alias("reason"), lit(column).cast("string").alias("bad_column")
    )
