"""Conversion between raw files and the line archive, a table of (file_path, line_no, line_text)."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    split_part,
    trim,
    when,
)

from plumehouse.functions.text import matches
from plumehouse.operators.joins import broadcast_if_small, join_skew_aware
from plumehouse.schemas import FEEDS
from plumehouse.sources.filesystem import FileSystem
from plumehouse.sources.raw_csv import list_feed_folders, raw_file_path
from plumehouse.sources.scratch import materialize, temporary_folder

# Bounds on lines per part. A file larger than one task's share of the archive is restored in multiple parts.
_MIN_PART_LINES = 20_000
_MAX_PART_LINES = 2_000_000

_FEED_FILE_PATTERN = rf"[^/]+/(?:{'|'.join(FEEDS)})/[^/]+"
_SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]{0,150}"
_STAGED_FILE_PATTERN = re.compile(r"/folder=([^/]+)/feed=([^/]+)/name=([^/]+)/[^/]+$")


def filter_feed_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose path matches FOLDER/FEED/NAME and add a `feed` column. Other files belong to no feed."""
    path = col("file_path")
    return lines.filter(matches(path, _FEED_FILE_PATTERN)).withColumn(
        "feed", _path_segment(path, 2)
    )


def is_data_line() -> Column:
    """Return a predicate that excludes the header and lines that are empty or contain only spaces."""
    return (col("line_no") != 1) & (trim("line_text") != "")


def read_raw_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read every line of the feed files in `raw_dir`, numbered from 1 within each file.

    Large files are read in blocks by multiple tasks, so each block is offset by the line count of preceding blocks.
    """
    text_df = spark.read.text(
        [folder for feed in FEEDS for folder in list_feed_folders(spark, raw_dir, feed)]
    )
    lines = materialize(
        text_df.select(
            raw_file_path(),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - col("lines")
    offsets = (
        lines.groupBy("file_path", "block")
        .agg(count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(
            "file_path",
            "block",
            (lines_before - col("first_place") + 1).alias("offset"),
        )
    )
    lines_with_offsets = lines.join(
        broadcast_if_small(materialize(offsets)), ["file_path", "block"]
    )
    return lines_with_offsets.select(
        "file_path", (col("place") + col("offset")).alias("line_no"), "line_text"
    )


@contextmanager
def restored_files(
    lines: DataFrame, lines_per_file: int | None = None
) -> Iterator[str]:
    """Restore the archived feed files to a temporary raw directory, laid out by year and feed, and yield its path."""
    with temporary_folder(lines.sparkSession, "raw-files") as temp_dir:
        staged_files = stage_files(lines, f"{temp_dir}/staged", lines_per_file)
        fs = FileSystem(lines.sparkSession, temp_dir)
        fs.make_folder(f"{temp_dir}/raw")
        fs.move_files(
            {f"{temp_dir}/raw/{path}": staged_files[path] for path in staged_files}
        )
        yield f"{temp_dir}/raw"


def stage_files(
    lines: DataFrame, staging_dir: str, lines_per_file: int | None = None
) -> dict[str, str]:
    """Write the archived feed files to a new staging directory, so each can be delivered with a single move.

    Return a mapping from target path (FOLDER/FEED/NAME) to staged path. When a large file is split, every part
    starts with that file's header line.
    """
    num_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines_per_file = lines_per_file or min(
        max(lines.count() // (2 * num_tasks), _MIN_PART_LINES), _MAX_PART_LINES
    )
    lines = filter_feed_lines(lines)
    part_index = floor(greatest(col("line_no") - 1, lit(0)) / lines_per_file).alias(
        "part"
    )
    first_lines = lines.filter(
        (col("line_no") == 1) & col("line_text").rlike(r"[^\x00-\x20]")
    )
    headers = (
        lines.select("file_path", "feed", part_index)
        .distinct()
        .join(first_lines.select("file_path", "line_text"), "file_path", "left")
        # The CSV reader treats the first non-blank line as the header, so add a placeholder if it is missing.
        .fillna({"line_text": "no header"})
    )
    body = lines.filter(col("line_no") != 1).withColumn("part", part_index)
    partition_cols = ("folder", "feed", "name")
    (
        body.unionByName(headers, allowMissingColumns=True)
        .withColumns(
            {
                "folder": _sanitize_folder_name(_path_segment(col("file_path"), 1)),
                "name": _file_name(),
            }
        )
        .repartition(num_tasks, *partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .select(*partition_cols, "line_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(staging_dir, compression="none")
    )
    staged_paths = FileSystem(lines.sparkSession, staging_dir).glob(
        f"{staging_dir}/*/*/*/part-*"
    )
    return {
        "/".join(_STAGED_FILE_PATTERN.search(path).groups()): path
        for path in staged_paths
    }


def with_archived_paths(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Map the `file_path` of each restored file or part back to its original path in the archive."""
    files = (
        filter_feed_lines(lines)
        .select("file_path", "feed", lit(0).alias("part"))
        .distinct()
    )
    restored_path = concat_ws(
        "/",
        _sanitize_folder_name(_path_segment(col("file_path"), 1)),
        "feed",
        _file_name(),
    )
    keyed_df = df.withColumn(
        "restored", regexp_replace("file_path", r"\.part[0-9]+\.csv$", "")
    )
    path_lookup = files.select("file_path", restored_path.alias("restored"))
    return join_skew_aware(
        keyed_df.drop("file_path"), path_lookup, ["restored"]
    ).select(*df.columns)


def _file_name() -> Column:
    """Return the archived file name, hashed if unsafe, with a part number suffix for every part after the first."""
    archived_name = _path_segment(col("file_path"), 3)
    is_safe = matches(
        archived_name, rf"(?!.*\.part[0-9]+\.csv){_SAFE_NAME_PATTERN}\.csv"
    )
    name = when(is_safe, archived_name).otherwise(
        concat(sha2(archived_name, 256), lit(".csv"))
    )
    return when(col("part") == 0, name).otherwise(
        format_string("%s.part%d.csv", name, "part")
    )


def _sanitize_folder_name(folder: Column) -> Column:
    """Hash unsafe directory names, such as those that readers would skip as hidden or that allow path traversal."""
    return when(matches(folder, _SAFE_NAME_PATTERN), folder).otherwise(
        sha2(folder, 256)
    )


def _path_segment(path: Column, position: int) -> Column:
    return split_part(path, lit("/"), lit(position))
