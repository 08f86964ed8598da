"""Streaming ingestion of raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from plumehouse.functions.values import finite
from plumehouse.schemas import FEEDS
from plumehouse.sources.dataset import FEED_TABLES, Dataset
from plumehouse.sources.raw_csv import stream_raw_feed
from plumehouse.sources.tables import WRITE_OPTIONS
from plumehouse.streaming.job import build_checkpointed_writer


def start_ingest(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start one query per feed that appends new files from any year to the feed's typed table in `out_dir`.

    Spark's file source tracks processed files and its file sink logs committed files, so
    each row is written exactly once, even across restarts.
    """
    typed_feeds = Dataset(spark, out_dir)

    def start_query(feed: str) -> StreamingQuery:
        stream_df = stream_raw_feed(spark, raw_dir, feed, files_per_batch)
        writer = build_checkpointed_writer(
            stream_df, f"{out_dir}/checkpoint/{feed}", interval
        ).partitionBy("extracted_year")
        return writer.start(
            typed_feeds.path(FEED_TABLES[feed]), format="parquet", **WRITE_OPTIONS
        )

    return [start_query(feed) for feed in FEEDS]


def summarise_daily_ingest(readings: DataFrame) -> DataFrame:
    """Return row counts and the maximum measurement per feed, day, state and parameter."""
    return readings.groupBy("feed", "date_gmt", "state_code", "parameter_code").agg(
        count("*").alias("row_count"),
        count(finite("sample_measurement")).alias("measured_rows"),
        F.max(finite("sample_measurement")).alias("max_value"),
    )
