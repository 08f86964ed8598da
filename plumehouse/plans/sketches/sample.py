"""Stratified sampling of readings with sampling weights, for dashboards that cannot load the full dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from plumehouse.functions.clock import gmt_timestamp
from plumehouse.functions.values import all_present
from plumehouse.operators.ranking import top_n_per_group
from plumehouse.schemas import MONITOR_KEY

STRATUM_KEYS = ("extracted_year", "state_code", "parameter_code")

_OUTPUT_COLUMNS = (
    "extracted_year",
    *MONITOR_KEY,
    "combined_datetime",
    "sample_measurement",
)


def draw_stratified_sample(
    readings: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` readings per year, state and parameter, weighted to represent the full stratum.

    Each row gets an exponentially distributed priority, and the lowest values are selected. Priorities come from a
    hash of the seed, the row's values and its index among duplicates, so the sample is deterministic regardless of
    row order, storage layout or partitioning.
    """
    eligible = readings.filter(
        all_present("state_code", "parameter_code", "date_gmt", "time_gmt")
    )
    # Cast the measurement to string so that grouping does not normalise -0.0 to 0.0.
    output_exprs = {
        "combined_datetime": gmt_timestamp(),
        "sample_measurement": col("sample_measurement").cast("string"),
    }
    row_counts = (
        eligible.withColumns(output_exprs)
        .groupBy(*_OUTPUT_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    candidates = row_counts.withColumn(
        "copy", explode(sequence(lit(0), least("copies", lit(per_stratum)) - 1))
    )
    sampled = top_n_per_group(
        candidates.withColumn("lot", _sampling_priority(seed)),
        STRATUM_KEYS,
        ["lot", *_OUTPUT_COLUMNS],
        per_stratum,
    )
    weight = count("*") / least(count("*"), lit(per_stratum))
    weights = eligible.groupBy(*STRATUM_KEYS).agg(weight.alias("sample_weight"))
    weighted = sampled.join(weights, list(STRATUM_KEYS)).select(
        *_OUTPUT_COLUMNS, "sample_weight"
    )
    return weighted.withColumn(
        "sample_measurement", col("sample_measurement").cast("float")
    )


def _sampling_priority(seed: int) -> Column:
    """Generate priorities for duplicate rows in ascending order, so only the first few copies need to be expanded.

    These are exponential order statistics: each adds an exponential variate divided by the number of remaining copies.
    """

    def add_increment(acc: Column, copy_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), copy_index, *_OUTPUT_COLUMNS), 11)
            + 1
        ) / 2.0**53
        return acc - log(uniform) / (col("copies") - copy_index)

    return aggregate(sequence(lit(0), "copy"), lit(0.0), add_increment)
