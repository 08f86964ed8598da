"""The daily air quality index, which normalizes all gases to a common scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, struct

from plumehouse.plans.readings import filter_measured

COUNTY_DAY_KEYS = ("state_code", "county_code", "date_gmt")


def compute_county_index(gases: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute each county's maximum daily score, with its gas and category and the number of gases scored.

    Scores are linearly interpolated within the band matching a reading's gas, unit and value. Readings that match
    no band are dropped.
    """
    value, value_low, value_high, index_low, index_high = (
        col(name).cast("double")
        for name in (
            "sample_measurement",
            "value_low",
            "value_high",
            "index_low",
            "index_high",
        )
    )
    score = index_low + (index_high - index_low) * (value - value_low) / (
        value_high - value_low
    )
    max_score_per_band = (
        filter_measured(gases, *COUNTY_DAY_KEYS)
        .join(bands, ["parameter_code", "units_of_measure"])
        .filter((value_low <= value) & (value < value_high))
        .groupBy(*COUNTY_DAY_KEYS, "parameter_code", "category")
        .agg(F.max(score).alias("score"))
    )
    daily_index = max_score_per_band.groupBy(*COUNTY_DAY_KEYS).agg(
        F.max("score").alias("index_value"),
        F.min(struct(-col("score"), "parameter_code", "category")).alias("worst"),
        size(collect_set("parameter_code")).alias("gases"),
    )
    return daily_index.select(
        *COUNTY_DAY_KEYS,
        "index_value",
        "worst.parameter_code",
        "worst.category",
        "gases"
    )
